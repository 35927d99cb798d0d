"""Feature engineering and dataset splits.

Time-series operators take ``keys``, the columns that identify a series, and
window by them, so one call covers any number of properties or services.  A
series is one row per day, so a series window holds at most a few thousand
rows whatever the size of the facts.  Lead features aggregate interactions
per lead before joining, and class-wise splits number rows in salted
sub-groups, because one class can hold most of the leads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hospiq.functions.calendar import calendar_columns
from hospiq.functions.quantiles import exact_percentile
from hospiq.functions.ranking import positions_within
from hospiq.sources.tables import utc_date

DAY_MICROS = 86_400_000_000
DEFAULT_BUDGET = 200000.0


def _series(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys)


def calendar_features(df: DataFrame, date_col: str, profile: str = "hotel") -> DataFrame:
    """Add the calendar features of ``profile`` for ``date_col``."""
    return df.withColumns(calendar_columns(date_col, profile))


def lag_features(df: DataFrame, keys: Sequence[str], date_col: str, value: str, lags: Sequence[int],
                 fill: str = "mean", prefix: str = "lag_") -> DataFrame:
    """The value k rows earlier within each series.

    ``fill='mean'`` gives rows with fewer than k predecessors the series mean;
    ``fill='none'`` leaves them NULL (drop them to get the complete rows).
    """
    order = _series(keys).orderBy(date_col)
    pos = F.row_number().over(order)
    mean = F.avg(value).over(_series(keys))
    cols = {}
    for k in lags:
        lagged = F.lag(value, k).over(order)
        cols[f"{prefix}{k}"] = F.when(pos > k, lagged).otherwise(mean if fill == "mean" else F.lit(None))
    return df.withColumns(cols)


def rolling_mean(keys: Sequence[str], date_col: str, value: str, size: int, include_current: bool = True,
                 full_only: bool = False) -> Column:
    """Moving mean over ``size`` rows: the current and previous rows, or the previous rows only."""
    frame = (-(size - 1), 0) if include_current else (-size, -1)
    w = _series(keys).orderBy(date_col).rowsBetween(*frame)
    mean = F.avg(value).over(w)
    if full_only:
        return F.when(F.count(value).over(w) == size, mean)
    return mean


def rolling_features(df: DataFrame, keys: Sequence[str], date_col: str, value: str, size: int = 7) -> DataFrame:
    """Moving means in the three forms: partial windows, full windows, previous rows only."""
    return df.withColumns({
        f"mean_{size}_partial": rolling_mean(keys, date_col, value, size),
        f"mean_{size}_full": rolling_mean(keys, date_col, value, size, full_only=True),
        f"mean_{size}_past": rolling_mean(keys, date_col, value, size, include_current=False, full_only=True),
    })


def max_normalize(df: DataFrame, keys: Sequence[str], cols: Sequence[str], suffix: str = "_norm") -> DataFrame:
    """x / max(x) over each series; NULL when the maximum is 0."""
    return df.withColumns({f"{c}{suffix}": F.try_divide(F.col(c), F.max(c).over(_series(keys))) for c in cols})


def chronological_split(df: DataFrame, keys: Sequence[str], date_col: str, test_fraction: str = "0.2",
                        train_fraction: str | None = None, out: str = "split") -> DataFrame:
    """Label the earliest rows of each series 'train' and the latest 'test'.

    With ``test_fraction`` the last ceil(f·n) rows test; with ``train_fraction``
    the first floor(f·n) rows train.  Fractions are exact decimals.
    """
    n = F.count("*").over(_series(keys))
    pos = F.row_number().over(_series(keys).orderBy(date_col))
    if train_fraction is not None:
        n_train = F.floor(n * F.lit(Decimal(train_fraction)))
    else:
        n_train = n - F.ceil(n * F.lit(Decimal(test_fraction)))
    return df.withColumn(out, F.when(pos <= n_train, F.lit("train")).otherwise(F.lit("test")))


def standardize(df: DataFrame, keys: Sequence[str], cols: Sequence[str], is_train: str = "is_train",
                prefix: str = "z_") -> DataFrame:
    """(x − train mean) / train population deviation per series (÷1 for a constant column)."""
    w = _series(keys)
    out = {}
    for c in cols:
        mean = F.avg(F.when(F.col(is_train), F.col(c))).over(w)
        sd = F.stddev_pop(F.when(F.col(is_train), F.col(c))).over(w)
        out[f"{prefix}{c}"] = (F.col(c) - mean) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return df.withColumns(out)


def _interaction_summary(interactions: DataFrame) -> DataFrame:
    return (interactions.filter(F.col("lead_id").isNotNull()).groupBy("lead_id")
            .agg(F.count("*").alias("n_interactions"),
                 F.count_if(F.col("interaction_type") == "showroom_visit").alias("n_visits"),
                 F.min("interaction_date").alias("first_interaction_at"),
                 F.max("interaction_date").alias("last_interaction_at")))


def converted_label(status: str = "status") -> Column:
    return F.when(F.col(status) == "converted", 1).otherwise(0)


def lead_activity_features(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per-lead activity features and label, from one row per interaction id."""
    s = _interaction_summary(interactions)
    j = leads.withColumnRenamed("id", "lead_id").join(s, "lead_id", "left")
    span = F.floor((F.unix_micros("last_interaction_at") - F.unix_micros("first_interaction_at")) / DAY_MICROS)
    return j.select(
        "lead_id", "source_channel", "interest_level", "unit_type_interest", "project_id",
        F.coalesce("n_interactions", F.lit(0)).alias("n_interactions"),
        F.coalesce("n_visits", F.lit(0)).alias("n_visits"),
        F.coalesce(span + 1, F.lit(0)).cast("bigint").alias("funnel_days"),
        F.coalesce(F.col("budget_max").cast("double"), F.lit(DEFAULT_BUDGET)).alias("budget_max"),
        converted_label().alias("converted"))


def lead_age_features(leads: DataFrame, interactions: DataFrame, as_of: dt.date) -> DataFrame:
    s = _interaction_summary(interactions)
    j = leads.withColumnRenamed("id", "lead_id").join(s, "lead_id", "left")
    return j.select("lead_id", F.coalesce("n_interactions", F.lit(0)).alias("interactions_count"),
                    F.coalesce("n_visits", F.lit(0)).alias("visits_count"),
                    F.datediff(F.lit(as_of), utc_date("created_at")).alias("days_in_funnel"),
                    converted_label().alias("converted"))


def lead_recency_features(leads: DataFrame, interactions: DataFrame, projects: DataFrame) -> DataFrame:
    """Counts and recency measured back from the newest lead's creation instant."""
    newest = leads.select(F.max("created_at")).scalar()
    s = _interaction_summary(interactions)
    names = F.broadcast(projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name")))
    j = leads.withColumnRenamed("id", "lead_id").join(s, "lead_id", "left").join(names, "project_id", "left")

    def days_since(c):
        return F.floor((F.unix_micros(newest) - F.unix_micros(c)) / DAY_MICROS).cast("bigint")

    return j.select("lead_id", F.coalesce("n_interactions", F.lit(0)).alias("interaction_count"),
                    "last_interaction_at", "project_name",
                    days_since(F.col("created_at")).alias("days_since_created"),
                    days_since(F.coalesce("last_interaction_at", "created_at")).alias("days_since_contact"))


def impute(df: DataFrame, constants: dict[str, object], medians: Sequence[str] = ()) -> DataFrame:
    """Fill NULLs with constants, or with the exact median of the column."""
    fills = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in constants.items()}
    for c in medians:
        m = exact_percentile(df, c, 0.5)
        fills[c] = F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
    return df.withColumns(fills)


UNKNOWN = "unknown"


def fit_label_encoders(train: DataFrame, cols: Sequence[str]):
    """Sorted-order string indexers fitted on ``train`` (NULL read as 'unknown')."""
    filled = train.select(*[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in cols])
    return [StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc",
                          handleInvalid="keep").fit(filled) for c in cols]


def apply_label_encoders(df: DataFrame, encoders, cols: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Codes from fitted indexers; a value unseen in training maps to 0, like the first value."""
    out = df.withColumns({f"_{c}_in": F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in cols})
    for c, enc in zip(cols, encoders):
        m = enc.copy()
        m.setInputCol(f"_{c}_in").setOutputCol(f"_{c}_idx")
        out = m.transform(out)
        n = len(enc.labelsArray[0])
        out = out.withColumn(f"{c}{suffix}",
                             F.when(F.col(f"_{c}_idx") >= n, F.lit(0)).otherwise(F.col(f"_{c}_idx")).cast("int"))
    return out.drop(*[f"_{c}_in" for c in cols], *[f"_{c}_idx" for c in cols])


def label_encode(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return apply_label_encoders(df, fit_label_encoders(train, cols), cols)


def describe_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, quartiles (interpolated) and max, to 3 decimals.

    Meant for marts of a bounded number of rows (days); the quartiles are exact.
    """
    long = df.select(F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c).cast("double"))])
                     .alias("feature", "x"))
    g = long.groupBy("feature").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.percentile("x", [0.25, 0.5, 0.75]).alias("q"), F.max("x").alias("max"))

    def r3(c):
        return F.round(F.col(c).cast("decimal(38,10)"), 3).cast("double")

    return g.select("feature", "count", r3("mean").alias("mean"), r3("std").alias("std"), r3("min").alias("min"),
                    F.round(F.col("q")[0].cast("decimal(38,10)"), 3).cast("double").alias("q25"),
                    F.round(F.col("q")[1].cast("decimal(38,10)"), 3).cast("double").alias("q50"),
                    F.round(F.col("q")[2].cast("decimal(38,10)"), 3).cast("double").alias("q75"),
                    r3("max").alias("max"))


def describe_approx(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Summary per feature of a long (feature, x) table with sketch quartiles.

    The quartiles come from a bounded-memory sketch whose rank error is at most
    count / accuracy; count, mean and extremes are exact.
    """
    g = long.groupBy("feature").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.min("x").alias("min"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q"), F.max("x").alias("max"))
    return g.select("feature", "count", "mean", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"), "max")


def stratified_split(df: DataFrame, label: str, id_col: str, test_size: str = "0.2", seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Seeded split with exactly round-half-up(test_size·n) test rows in each class.

    Rows are ordered by a hash of (id, seed); positions are numbered in salted
    sub-groups, so a large class never lands in one task.
    """
    h = df.withColumn("_h", F.xxhash64(F.col(id_col), F.lit(seed)))
    ranked = positions_within(h, [label], ["_h", id_col], name="_pos")
    sizes = df.groupBy(label).agg(F.count("*").alias("_n"))
    k = F.round(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(test_size)), 0)
    return (ranked.join(F.broadcast(sizes), label)
            .withColumn(out, F.when(F.col("_pos") <= k, F.lit("test")).otherwise(F.lit("train")))
            .drop("_h", "_pos", "_n"))


def stratified_folds(df: DataFrame, label: str, id_col: str, n_folds: int = 5, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Fold ids 0..n_folds−1 whose sizes within each class differ by at most one."""
    h = df.withColumn("_h", F.xxhash64(F.col(id_col), F.lit(seed)))
    ranked = positions_within(h, [label], ["_h", id_col], name="_pos")
    return ranked.withColumn(out, ((F.col("_pos") - 1) % n_folds).cast("int")).drop("_h", "_pos")


def balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Row weight n / (classes × class size); the class table is as small as the label's value set."""
    sizes = df.groupBy(label).agg(F.count("*").alias("_size"))
    everything = Window.partitionBy()
    sizes = sizes.select(label, (F.sum("_size").over(everything)
                                 / (F.count("*").over(everything) * F.col("_size"))).alias(out))
    return df.join(F.broadcast(sizes), label)
