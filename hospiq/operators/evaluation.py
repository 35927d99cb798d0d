"""Model evaluation as plain aggregations over (label, prediction) tables.

Exact ROC AUC and ROC points need running sums in score order.  Scores are
first grouped (one row per distinct score), then split into buckets cut at
score quantiles, so that clustered scores spread over tasks; running sums are
taken inside each bucket and shifted by the totals of the lower buckets, which
come from a table with one row per bucket.  No window spans the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 1024


def regression_metrics(df: DataFrame, keys: Sequence[str], label: str, prediction: str) -> DataFrame:
    """n, RMSE, MAE and R² per series; R² is NULL when the labels are constant."""
    err = F.col(label) - F.col(prediction)
    rows = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    g = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.avg(err * err).alias("mse"),
                                F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("sse"),
                                F.var_pop(label).alias("var"))
    sst = F.col("var") * F.col("n")
    return g.select(*keys, "n", F.sqrt("mse").alias("rmse"), "mae",
                    F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def _score_table(df: DataFrame, label: str, score: str) -> tuple[DataFrame, int, int]:
    """One row per distinct score with its positives and negatives and those below it, and the two totals."""
    per_score = (df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
                 .groupBy(F.col(score).cast("double").alias("t"))
                 .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))
    probs = [i / SCORE_BUCKETS for i in range(1, SCORE_BUCKETS)]
    head = per_score.agg(F.percentile_approx("t", probs, 10 * SCORE_BUCKETS).alias("cuts"),
                         F.coalesce(F.sum("pos"), F.lit(0)).alias("pos"),
                         F.coalesce(F.sum("neg"), F.lit(0)).alias("neg")).first()
    cuts = sorted({c for c in head["cuts"] or [] if math.isfinite(c)}) or [0.0]
    with_b = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="t", outputCol="_b",
                        handleInvalid="keep").transform(per_score)
    totals = with_b.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"))
    inside = Window.partitionBy("_b").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    local = with_b.withColumns({"_lp": F.coalesce(F.sum("pos").over(inside), F.lit(0)),
                                "_ln": F.coalesce(F.sum("neg").over(inside), F.lit(0))})
    table = local.join(offsets, "_b").select("t", "pos", "neg", (F.col("_op") + F.col("_lp")).alias("pos_below"),
                                             (F.col("_on") + F.col("_ln")).alias("neg_below"))
    return table, head["pos"], head["neg"]


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """False- and true-positive rate at every distinct score threshold (score ≥ t is positive)."""
    s, pos, neg = _score_table(df, label, score)
    total_pos, total_neg = F.lit(pos), F.lit(neg)
    return s.select(F.col("t").alias("threshold"),
                    F.try_divide((total_neg - F.col("neg_below")).cast("double"), total_neg).alias("fpr"),
                    F.try_divide((total_pos - F.col("pos_below")).cast("double"), total_pos).alias("tpr"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: the probability that a positive outscores a negative, ties counting half."""
    s, _, _ = _score_table(df, label, score)
    won = F.sum(F.col("pos") * F.col("neg_below") + F.col("pos") * F.col("neg") / 2.0)
    g = s.agg(won.alias("won"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return g.select(F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("won") / (F.col("p") * F.col("n")))
                    .alias("auc_roc"))


def classifier_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """ROC AUC and accuracy of ``score > threshold`` against the label."""
    acc = df.agg(F.avg(F.when((F.col(score) > threshold).cast("int") == F.col(label), 1.0).otherwise(0.0))
                 .alias("accuracy"))
    return roc_auc(df, label, score).withColumn("accuracy", acc.scalar())


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row of the four cell counts tn, fp, fn, tp."""
    a, p = F.col(label), F.col(prediction)
    return df.agg(F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 0) & (p == 1)).alias("fp"),
                  F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 1) & (p == 1)).alias("tp"))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Exactly four rows (actual, predicted, count), empty cells included."""
    c = confusion_counts(df, label, prediction)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return c.select(F.inline(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                                                F.col(n).alias("count")) for a, p, n in cells])))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    c = confusion_counts(df, label, prediction)

    def safe(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))

    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    c = c.withColumns({"p0": p0, "r0": r0, "p1": p1, "r1": r1, "s0": tn + fp, "s1": fn + tp, "n": total,
                       "acc": safe(tp + tn, total)})
    c = c.withColumns({"f0": safe(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
                       "f1": safe(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))})

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    def wmean(a, b):
        return safe(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = [row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
            row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
            row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
            row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
                (F.col("f0") + F.col("f1")) / 2, F.col("n")),
            row("weighted avg", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f0", "f1"), F.col("n"))]
    return c.select(F.inline(F.array(*rows)))


def importance_matrix(importances: DataFrame, prefix: str = "sales_forest_") -> DataFrame:
    """Feature × service table of the per-service models' importances (0 where a model lacks a feature).

    ``importances`` has (model_name, feature, importance); models named
    ``prefix + service`` become one column each.
    """
    rows = (importances.filter(F.col("model_name").startswith(prefix))
            .withColumn("service_type", F.expr(f"substring(model_name, {len(prefix) + 1})")))
    services = sorted(r[0] for r in rows.select("service_type").distinct().collect())
    wide = rows.groupBy("feature").pivot("service_type", services).agg(F.first("importance"))
    return wide.select("feature", *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in services])
