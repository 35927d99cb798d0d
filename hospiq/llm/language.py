"""Language identification by cross-parsing entropy.

The suffix automaton of a language accepts every substring of its sample text.
A document is parsed greedily into the longest phrases that the automaton
accepts; text in the same language needs few phrases.  With ``c`` phrases over
``n`` letters and a sample of ``m`` letters, ``c * log2(m) / n`` estimates the
bits per letter, and the language with the fewest bits wins.

The automaton is compiled to a transition table that restarts on a mismatch, so
that a whole batch of text lines is parsed in step, one letter at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = 512
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Per language a transition table; ``codes`` maps code points to its columns (0: no letter)."""

    languages: list[str]
    codes: np.ndarray
    tables: list[np.ndarray]
    sample_bits: list[float]
    width: int


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the minimal automaton that accepts the substrings of ``symbols``; state 0 starts."""
    nxt, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        cur = len(nxt)
        nxt.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in nxt[p]:
            nxt[p][c] = cur
            p = link[p]
        if p >= 0:
            q = nxt[p][c]
            if length[q] == length[p] + 1:
                link[cur] = q
            else:
                clone = len(nxt)
                nxt.append(dict(nxt[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and nxt[p].get(c) == q:
                    nxt[p][c] = clone
                    p = link[p]
                link[q] = link[cur] = clone
        last = cur
    return nxt


def _parse_table(symbols: list[int], width: int) -> np.ndarray:
    """``table[state * width + symbol]``: the next state times ``2 * width``, plus 1 if a phrase ended.

    The last column pads short lines: it keeps the state and ends no phrase.
    """
    states = suffix_automaton(symbols)
    start = np.zeros(width, np.int32)
    for c, to in states[0].items():
        start[c] = to
    table = np.tile(start * (2 * width) + 1, (len(states), 1)).astype(np.int32)
    for s, moves in enumerate(states):
        for c, to in moves.items():
            table[s, c] = to * 2 * width
    table[:, width - 1] = np.arange(len(states)) * 2 * width
    return table.ravel()


def letters(text: str, codes: np.ndarray) -> np.ndarray:
    """The text as table columns, each run of other characters as a single 0."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = codes[points]
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0
    return symbols[keep]


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", excerpts: int = 250,
                       excerpt_chars: int = 256, max_letters: int = 60) -> LanguageModel:
    """Learn a model from labelled documents.

    The sample is bounded: per language at most ``excerpts`` excerpts of
    ``excerpt_chars`` characters, taken at pseudo-random places of
    pseudo-randomly chosen documents.  Copies of a text count once, so that they
    do not fill the sample with one excerpt.  Letters beyond the ``max_letters``
    most frequent share one column.  Rows without a text or a language teach nothing;
    without any that do, the model knows no language.
    """
    t = F.col(text)
    at = F.pmod(F.xxhash64(t, F.lit("place")), F.greatest(F.length(t) - excerpt_chars, F.lit(0)) + 1).cast("int") + 1
    rows = (labelled.where(t.isNotNull() & F.col(lang).isNotNull())
            .select(F.col(lang).cast("string").alias("lang"), t.substr(at, F.lit(excerpt_chars)).alias("excerpt"),
                    F.xxhash64(t, F.lit("choice")).alias("choice"))
            .distinct()
            # First within a sixty-fourth of each language, so that no task ranks a whole one.
            .withColumn("part", F.pmod("choice", F.lit(64)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy("choice", "excerpt")))
            .where(F.col("rank") <= excerpts)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("choice", "excerpt")))
            .where(F.col("rank") <= excerpts).orderBy("lang", "rank").collect())
    samples: dict[str, list[str]] = {}
    for r in rows:
        samples.setdefault(r["lang"], []).append(r["excerpt"].lower())
    samples = {k: v for k, v in samples.items() if any(c.isalpha() for x in v for c in x)}
    counts = Counter(c for texts in samples.values() for x in texts for c in x if c.isalpha())
    common = [c for c, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:max_letters]]
    width = len(common) + 3  # no letter, the common letters, any other letter, padding
    codes = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        if chr(i).isalpha():
            codes[i] = len(common) + 1
    for i, c in enumerate(common):
        codes[ord(c)] = i + 1
        if len(c.upper()) == 1:
            codes[ord(c.upper())] = i + 1
    languages = sorted(samples)
    coded = [letters(" ".join(samples[k]), codes).tolist() for k in languages]
    return LanguageModel(languages, codes, [_parse_table(s, width) for s in coded],
                         [float(np.log2(len(s) + 1)) for s in coded], width)


def phrases(lines: np.ndarray, table: np.ndarray, width: int) -> np.ndarray:
    """Phrases that each column of ``lines`` needs; the rows are the steps."""
    state = np.zeros(lines.shape[1], np.int32)
    count = np.ones(lines.shape[1], np.int32)
    for symbols in lines:
        state >>= 1
        state += symbols
        state = table.take(state)
        last = state & 1
        count += last
        state -= last
    return count


def _bits(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Bits per letter of each text (rows) in each language (columns), and the letters of each text."""
    coded = [letters(t, model.codes) for t in texts]
    sizes = np.array([len(c) for c in coded])
    n_letters = np.array([int(np.count_nonzero(c)) for c in coded])
    n_lines = np.maximum(1, -(-sizes // LINE))
    first = np.concatenate([[0], np.cumsum(n_lines)])
    lines = np.full((int(first[-1]), LINE), model.width - 1, np.int32)
    flat = lines.ravel()
    for c, at in zip(coded, first):
        flat[at * LINE:at * LINE + len(c)] = c
    lines = np.ascontiguousarray(lines.T)
    bits = np.empty((len(texts), len(model.languages)))
    for k, (table, sample) in enumerate(zip(model.tables, model.sample_bits)):
        c = np.add.reduceat(phrases(lines, table, model.width), first[:-1])
        bits[:, k] = c * sample / np.maximum(sizes, 1)
    return bits, n_letters


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred string, lang_score double, bits_per_letter double`` added.

    Whole texts are parsed, in lines of 512 letters.  ``lang_score`` is the
    probability of the winner among the languages, judged on at most 50
    letters; ties go to the first language in order.  A text that is null or
    has no letter gets ``und``, score 0 and null bits, and so does every text if the
    model knows no language.  Columns of these names are replaced; all others are kept.
    """
    if not model.languages:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0), "bits_per_letter": F.lit(None).cast("double")})
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(vars(model))
    added = "lang_pred string, lang_score double, bits_per_letter double"

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = LanguageModel(**shared.value)
        for batch in batches:
            out, at = [], 0
            texts = [t if isinstance(t, str) else "" for t in batch.array]
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars + len(texts[end]) <= 2_000_000):
                    chars += len(texts[end])
                    end += 1
                bits, n = _bits(texts[at:end], m)
                best = bits.argmin(axis=1)
                least = bits[np.arange(len(bits)), best]
                odds = np.exp2((least[:, None] - bits) * np.minimum(n, 50)[:, None])
                out.append(pd.DataFrame({
                    "lang_pred": np.where(n > 0, np.array(m.languages, object)[best], UNKNOWN),
                    "lang_score": np.where(n > 0, 1 / odds.sum(axis=1), 0.0),
                    "bits_per_letter": pd.array(np.where(n > 0, least, 0.0), "Float64")}))
                out[-1].loc[n == 0, "bits_per_letter"] = pd.NA
                at = end
            yield pd.concat(out, ignore_index=True) if out else pd.DataFrame(
                {"lang_pred": [], "lang_score": [], "bits_per_letter": []})

    found = F.pandas_udf(predict, added)(F.col(text))
    kept = [c for c in documents.columns if c not in ("lang_pred", "lang_score", "bits_per_letter")]
    return (documents.withColumn("_language", found)
            .select(*[F.col(f"`{c}`") for c in kept], "_language.lang_pred", "_language.lang_score",
                    "_language.bits_per_letter"))
