"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of word stems that set toxic documents apart is learned from labelled
text.  Each document is described by the density of lexicon words, how often
they stand near a second-person pronoun, and rates of capitals, punctuation and
obfuscated spelling.  Boosted trees score the features, and isotonic regression
on rows that the trees have not seen turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospiq.llm.common import stored

FEATURES = ["lexicon_density", "lexicon_hits", "lexicon_entries", "densest_part", "second_person", "near_second_person",
            "capitals", "capital_words", "punctuation", "exclamations", "obfuscated", "hidden_hits", "words"]
SECOND_PERSON = frozenset("you your yours yourself ur u tu te toi ton ta tes vous votre vos du dich dir dein deine deinen "
                          "ihr euch euer usted ustedes ti tus vosotros os".split())
STEMS = (4, 5, 6)
_WORD = re.compile(r"[^\W_]+")
_HIDDEN = re.compile(r"(?<!\S)(?=\S*[^\W\d_])(?=\S*[\w*@$!][0134579@$*!|][^\W\d_])[\w@$*!|]{3,20}(?!\w)")
_SPACED = re.compile(r"(?<!\w)(?:[^\W\d_][ .\-_*]){3,}[^\W\d_](?!\w)")
_LOOKALIKE = str.maketrans("0134579@$!|", "oieastgasii")
NEAR = 5


@dataclass
class ToxicityModel:
    """The learned stems and the two fitted models, or only the share of toxic labels if one kind of label was missing."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def stems(word: str) -> list[str]:
    """The word and its beginnings of 4 to 6 letters; beginnings end in ``*``."""
    return [word] + [word[:n] + "*" for n in STEMS if len(word) > n]


def _is_listed(lexicon: frozenset[str]):
    memory: dict[str, bool] = {}

    def listed(word: str) -> bool:
        hit = memory.get(word)
        if hit is None:
            if len(memory) > 300_000:
                memory.clear()
            hit = memory[word] = any(s in lexicon for s in stems(word))
        return hit

    return listed


def features(text: str, listed) -> list[float]:
    """The values of ``FEATURES`` for one text."""
    words = _WORD.findall(text.lower())
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    hits = [i for i, hit in enumerate(map(listed, words)) if hit]
    persons = [i for i, hit in enumerate(map(SECOND_PERSON.__contains__, words)) if hit] if hits else []
    near = 0
    if hits and persons:
        p = np.array(persons)
        h = np.array(hits)
        at = np.searchsorted(p, h)
        gap = np.minimum(np.abs(p[np.minimum(at, len(p) - 1)] - h), np.abs(p[np.maximum(at - 1, 0)] - h))
        near = int((gap <= NEAR).sum())
    densest = 0
    if hits:
        h = np.array(hits)
        densest = int((np.searchsorted(h, h + 100) - np.arange(len(h))).max())
    size = len(text)
    letters = sum(map(str.isupper, words_in_case := _WORD.findall(text)))
    capitals = len(_CAPITAL.findall(text))
    marks = len(_MARK.findall(text))
    unusual = _HIDDEN.findall(text) + [re.sub(r"[\W_]", "", m) for m in _SPACED.findall(text)]
    hidden = sum(listed(w.translate(_LOOKALIKE).replace("*", "").lower()) for w in unusual)
    return [len(hits) / n, float(len(hits)), float(len({words[i] for i in hits})), float(densest), len(persons) / n,
            float(near), capitals / size, letters / max(1, len(words_in_case)), marks / size, text.count("!") / size,
            len(unusual) / n, float(hidden), float(np.log1p(n))]


_CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_MARK = re.compile(r"[^\w\s]")


def add_features(documents: DataFrame, lexicon: frozenset[str], text: str, kept: list[str]) -> DataFrame:
    """The columns ``kept`` and ``features array<double>`` of every document."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        listed = _is_listed(lexicon)
        for batch in batches:
            yield pd.Series([features(t if isinstance(t, str) else "", listed) for t in batch.array], dtype=object)

    return documents.select(*kept, F.pandas_udf(run, "array<double>")(F.col(text)).alias("features"))


def learn_lexicon(sample: DataFrame, text: str, label: str, most: int = 400, least_documents: int = 4,
                  least_ratio: float = 12.0) -> frozenset[str]:
    """Stems at least ``least_ratio`` times as frequent in toxic as in other documents, and beyond what chance explains."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for t, y in zip(batch["text"].array, batch["label"].array):
                for s in {s for w in set(_WORD.findall(t.lower())) if w.isalpha() for s in stems(w)}:
                    counts.setdefault(s, [0, 0])[int(y)] += 1
            yield pd.DataFrame([(s, a, b) for s, (a, b) in counts.items()], columns=["stem", "other", "toxic"])

    rows = sample.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    total = rows.groupBy("label").count().collect()
    n = {r["label"]: r["count"] for r in total}
    ratio = (F.col("toxic") / n.get(1, 1)) / ((F.col("other") + 0.5) / max(1, n.get(0, 1)))
    by_chance = (F.col("toxic") + F.col("other")) * (n.get(1, 0) / max(1, sum(n.values())))
    found = (rows.mapInPandas(run, "stem string, other long, toxic long").groupBy("stem")
             .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= least_documents) & (ratio >= least_ratio)
                    & (F.col("toxic") - by_chance >= 3 * F.sqrt(by_chance + 1)))
             .orderBy(F.desc(ratio * F.sqrt("toxic")), "stem").limit(most).collect())
    return frozenset(r["stem"] for r in found)


def fit_toxicity_model(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                       most_rows: int = 20_000, trees: int = 40, depth: int = 4, seed: int = 11) -> ToxicityModel:
    """Fit on at most about ``most_rows`` labelled documents, chosen pseudo-randomly by their key.

    Three quarters of them teach the lexicon and the trees, the rest the
    calibration.  Rows without a text or a label teach nothing.  If either label
    does not occur, every document will score the share of toxic labels (0 without any).
    """
    rows = (labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1))
            .select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"),
                    F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000)).alias("draw")))
    count = rows.count()
    rows = stored(rows.where(F.col("draw") < 1_000_000 * most_rows / max(count, most_rows)), "toxicity-sample")
    teach = F.pmod("draw", F.lit(4)) > 0
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if rows.where(teach).select("label").distinct().count() < 2 or not rows.where(~teach).head(1):
        return ToxicityModel(frozenset(), None, None, share)
    lexicon = learn_lexicon(rows.where(teach), "text", "label")
    ready = stored(add_features(rows, lexicon, "text", ["label", "draw"]).coalesce(4), "toxicity-features")
    ready = _vector(ready)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=5, seed=seed,
                          featuresCol="vector", labelCol="label").fit(ready.where(teach))
    scored = _raw_score(model, ready.where(~teach))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(scored)
    return ToxicityModel(lexicon, model, calibration, share)


def _vector(df: DataFrame) -> DataFrame:
    columns = [f"feature_{i}" for i in range(len(FEATURES))]
    df = df.select("*", *[F.col("features")[i].alias(c) for i, c in enumerate(columns)])
    return VectorAssembler(inputCols=columns, outputCol="vector").transform(df).drop("features", *columns)


def _raw_score(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("raw", vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction", "vector")


def score_toxicity(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score double`` for every document: the probability that it is toxic, from its whole text.

    A null text counts as empty; texts without a word have all features 0.
    Repeated rows and null keys are scored like any other row.
    """
    if model.trees is None:
        return documents.select(key, F.lit(model.share).alias("score"))
    ready = _vector(add_features(documents, model.lexicon, text, [key]))
    scored = model.calibration.transform(_raw_score(model.trees, ready))
    return scored.select(key, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
