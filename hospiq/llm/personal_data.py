"""Find personal data by weak supervision.

Emails, IP addresses, card and phone numbers with a well-defined form are found
by patterns and checks.  Looser candidates (credentials, local phone numbers,
written-out emails) are put to several labelers that each vote for, against or
not at all: a pattern labeler, a gazetteer labeler, a context labeler and a
shape labeler.  Expectation-maximisation over the counted vote patterns estimates
how reliable each labeler is, and the resulting probabilities train a logistic
classifier that decides on every candidate.

Everything is expressed in DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospiq.llm.common import stored

# The patterns match what the plain forms in the comments match, in linear time.
BASE = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    # A name that holds a keyword, such as access_token or DB_PASSWORD, and its whole value; words like secretary are no such names.
    "secret": r"(?<!\w)(?i:(?>\w*?api-key|\w*?(?:password|passwd|pwd|token|secret|api_?key)(?!ar[iy]|io|i[sz]e|ive)))\w*+"
              r" ?[=:] ?[\"']?[^\s\"',;]{6,}+[\"']?"
              r"|\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\b(?:ghp|gho|sk|pk|xox[bp])[_-][0-9A-Za-z_-]{16,}+",
    "phone_local": r"(?=[0-9(])(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "email_written": r"(?i)[a-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{1,63}){1,8}",
}
# A text without any of these strings has no match of the kind, so its pattern is not tried.
NEEDED = {"email": ["@"], "phone": ["+"], "secret": ["=", ":", "AKIA", "ASIA", "ghp", "gho", "sk-", "sk_", "pk-", "pk_", "xox"],
          "email_written": ["at]", "at)", "AT]", "AT)", "At]", "At)", "aT]", "aT)"]}
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
LABELERS = ["pattern", "gazetteer", "context", "shape"]
# Cue words before a candidate, common top-level domains, and key prefixes and toll-free codes known to the gazetteer.
CUES = {"secret": r"(?i)(?:login|user|account|credential|access|auth|key|pass|config|export|env)",
        "phone_local": r"(?i)(?:tel|phone|call|fax|mobile|cell|contact|whatsapp|teléfono|telefon|appel)",
        "email_written": r"(?i)(?:mail|contact|write|reach|kontakt|escrib|écri)"}
GAZETTEER = {"secret": r"(?i)^(?:AKIA|ASIA|ghp|gho|sk|pk|xox|\w*(?:password|passwd|token|secret|api))",
             "phone_local": r"^\(?(?:2[0-9]{2}|[3-9][0-9]{2})",
             "email_written": r"(?i)(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$"}
STRICT = {"secret": r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]", "phone_local": r"[2-9][0-9]{2}\D{1,2}[2-9][0-9]{2}\D[0-9]{4}$",
          "email_written": r"(?i)[a-z0-9] ?[\[(]at[\])] ?[a-z0-9].*[a-z]{2,}$"}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True if the digits of ``value`` pass the Luhn check."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, most_before: int = 0) -> Column:
    """``array<struct<kind, start, end, value, before>>`` of the valid matches, left to right, in code points.

    ``before`` is the text of up to ``most_before`` characters that precedes the match.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        before = F.right(x["gap"], F.lit(most_before)) if most_before else F.lit("")
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"),
                        before.alias("before"))
        return F.struct(end.alias("at"), F.when(x["value"].isNotNull() & _valid(kind, x["value"]), F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(parts, zero, step)["spans"]


def base_spans(text: Column) -> Column:
    """Emails, IP addresses, cards and phones, in this order of kinds and then by start."""
    return F.concat(*[_needed_spans(text, k, p) for k, p in BASE.items()])


def _may_match(text: Column, kind: str) -> Column:
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(s)) for s in NEEDED[kind]]) if kind in NEEDED else F.lit(True)


def _needed_spans(text: Column, kind: str, pattern: str, most_before: int = 0) -> Column:
    none = F.array().cast(SPANS)
    spans = _spans(text, kind, pattern, most_before)
    return F.when(_may_match(text, kind), spans).otherwise(none) if kind in NEEDED else spans


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _outside(span: Column, base: Column) -> Column:
    """The parts of ``span`` that no base span covers, as spans."""
    inner = F.array_sort(F.transform(F.filter(base, lambda b: _overlap(b, span)),
                                     lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"))))
    stops = F.concat(inner, F.array(F.struct(span["end"].alias("start"), span["end"].alias("end"))))
    zero = F.struct(span["start"].alias("at"), F.array().cast(SPANS).alias("parts"))

    def step(a: Column, x: Column) -> Column:
        part = F.struct(span["kind"].alias("kind"), a["at"].alias("start"), x["start"].alias("end"),
                        F.substring(span["value"], a["at"] - span["start"] + 1, x["start"] - a["at"]).alias("value"),
                        span["before"].alias("before"))
        return F.struct(F.greatest(a["at"], x["end"]).alias("at"),
                        F.when(x["start"] > a["at"], F.concat(a["parts"], F.array(part))).otherwise(a["parts"]).alias("parts"))

    return F.aggregate(stops, zero, step)["parts"]


def loose_candidates(text: Column, base: Column) -> Column:
    """Candidates of the looser kinds that do not overlap a base span.

    A credential may overlap one, as a long token can hold an address or a
    number, if it is still a credential without it.
    """
    found = F.concat(*[_needed_spans(text, k, p, most_before=40) for k, p in LOOSE.items()])
    return F.filter(found, lambda c: ~F.exists(base, lambda b: _overlap(b, c)) | (
        (c["kind"] == "secret") & F.array_join(_outside(c, base)["value"], "").rlike(LOOSE["secret"])))


def votes(candidate: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 for, -1 against, 0 for none."""
    def by_kind(patterns: dict[str, str], subject: Column, no: int) -> Column:
        return reduce(lambda c, kv: c.when((candidate["kind"] == kv[0]) & subject.rlike(kv[1]), 1), patterns.items(),
                      F.when(F.lit(False), 1)).otherwise(no)

    value = candidate["value"]
    distinct = F.size(F.array_distinct(F.split(value, "")))
    return {"pattern": by_kind(STRICT, value, -1), "gazetteer": by_kind(GAZETTEER, value, -1),
            "context": by_kind(CUES, candidate["before"], 0),
            "shape": F.when(distinct >= 7, 1).when(distinct <= 3, -1).otherwise(0)}


def estimate_reliability(patterns: DataFrame, rounds: int = 12) -> DataFrame:
    """``patterns`` (votes and their count ``n``) with ``probability`` that such a candidate is personal data.

    Expectation-maximisation for independent labelers: given the probabilities,
    a labeler's accuracy is the share of its votes that agree with them; given
    the accuracies, the probabilities follow from Bayes' rule.
    """
    accuracy = {v: 0.8 for v in LABELERS}
    prior = 0.5

    def probability() -> Column:
        odds = reduce(lambda s, v: s + F.col(v) * F.log(F.lit(accuracy[v] / (1 - accuracy[v]))), LABELERS,
                      F.log(F.lit(prior / (1 - prior))))
        return 1 / (1 + F.exp(-odds))

    for _ in range(rounds):
        p = probability()
        right = {v: F.sum(F.when(F.col(v) == 1, p).when(F.col(v) == -1, 1 - p) * F.col("n")) for v in LABELERS}
        given = {v: F.sum(F.abs(F.col(v)) * F.col("n")) for v in LABELERS}
        # Two invented votes of each outcome keep the estimates inside (0, 1).
        row = patterns.agg(*[((F.coalesce(right[v], F.lit(0.0)) + 3) / (F.coalesce(given[v], F.lit(0)) + 4)).alias(v)
                             for v in LABELERS],
                           ((F.coalesce(F.sum(p * F.col("n")), F.lit(0.0)) + 1)
                            / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("prior")).first()
        changed = max(abs(row[v] - accuracy[v]) for v in LABELERS)
        accuracy = {v: min(max(row[v], 0.05), 0.99) for v in LABELERS}
        prior = min(max(row["prior"], 0.01), 0.99)
        if changed < 1e-4:
            break
    return patterns.withColumn("probability", probability())


def train_span_classifier(documents: DataFrame, text: str = "text") -> dict[str, float]:
    """Weights of the span classifier by feature, with ``bias``, learned from all candidates of ``documents``.

    Without any candidate the classifier rejects everything.
    """
    t = F.col(text)
    candidates = (documents.where(t.isNotNull()).select(t.alias("text"))
                  .where(reduce(lambda a, b: a | b, [_may_match(F.col("text"), k) & F.col("text").rlike(p) for k, p in LOOSE.items()]))
                  .select(F.explode(loose_candidates(F.col("text"), base_spans(F.col("text")))).alias("c")))
    patterns = stored(candidates.select(F.col("c.kind").alias("kind"), *[v.alias(k) for k, v in votes(F.col("c")).items()])
                      .groupBy("kind", *LABELERS).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    if not patterns.head(1):
        return {**{v: 0.0 for v in features()}, "bias": -1.0}
    judged = estimate_reliability(patterns)
    soft = judged.select("*", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("probability").alias("share")),
                                                F.struct(F.lit(0.0).alias("label"), (1 - F.col("probability")).alias("share"))))
                         .alias("soft"))
    rows = soft.select(*[F.when(F.col("kind") == k, 1.0).otherwise(0.0).alias(k) for k in LOOSE],
                       *[F.col(v).cast("double").alias(v) for v in LABELERS], "soft.label",
                       (F.col("soft.share") * F.col("n")).alias("weight"))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=1e-3).fit(
        VectorAssembler(inputCols=features(), outputCol="features").transform(rows))
    return {**dict(zip(features(), (float(x) for x in model.coefficients))), "bias": float(model.intercept)}


def features() -> list[str]:
    """Inputs of the span classifier: the kind of candidate and the votes."""
    return [*LOOSE, *LABELERS]


def _accepted(candidate: Column, weights: dict[str, float]) -> Column:
    score = F.lit(weights["bias"])
    for kind in LOOSE:
        score = score + F.when(candidate["kind"] == kind, weights[kind]).otherwise(0.0)
    for name, vote in votes(candidate).items():
        score = score + vote * weights[name]
    return score > 0


def find_personal_data(documents: DataFrame, weights: dict[str, float], text: str = "text") -> DataFrame:
    """``documents`` with ``base_spans`` and ``added_spans``, arrays of ``kind, start, end, value, before``.

    Positions are code points of the whole text, the end exclusive.  Added spans
    leave out what base spans cover.  A null or empty text has no spans.  Columns of these names are replaced; repeated
    rows are kept.
    """
    t, base = F.coalesce(F.col(text), F.lit("")), F.col("base_spans")
    accepted = F.filter(loose_candidates(t, base), lambda c: _accepted(c, weights))
    return (documents.withColumn("base_spans", base_spans(t))
            .withColumn("added_spans", F.flatten(F.transform(accepted, lambda c: _outside(c, base)))))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        new = F.concat(a["parts"], F.array(F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.concat(F.lit("<"), s["kind"], F.lit(">"))))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] >= a["at"], new).otherwise(a["parts"]).alias("parts"))

    return F.aggregate(order, zero, step, lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))))
