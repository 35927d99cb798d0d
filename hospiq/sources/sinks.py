"""Writes that are safe to repeat.

Plain Parquet folders have no transactions, so every write here is either a
replacement of a whole table from other data, an append of rows proven absent
from the store, or a merge into new files that readers take up once it is finished.
No write replaces rows that it has read from the same folder, so a stop at any
point followed by a rerun loses nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.sources.tables import latest_version


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the folder ``path`` exists and holds files; an error while looking stops the job."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(folder) and any(f.getPath().getName()[0] not in "._" for f in files.listStatus(folder))


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the table at ``path`` by ``df``, partitioned by ``partition_col``.

    Partitions that ``df`` no longer has go too.

    Rows are rebalanced by partition value (adaptive execution splits a
    partition that holds many rows), so files stay evenly sized.
    """
    (df.hint("rebalance", partition_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).parquet(path))


def append_table(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Bulk append to a stored table, optionally partitioned (for example by month)."""
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def publish_mart(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """Store a daily mart partitioned by month, export it as CSV, read it back.

    The CSV is written from the stored table, so the mart is computed once;
    the returned DataFrame reads the stored rows, which cuts the lineage.
    """
    spark = df.sparkSession
    write_partitioned(df.withColumn("month", F.date_format(date_col, "yyyy-MM")), f"{path}/parquet", "month")
    stored = spark.read.parquet(f"{path}/parquet").select(*df.columns)
    export_csv(stored, f"{path}/csv")
    return stored


def insert_if_absent(spark: SparkSession, target: str, batch: DataFrame, key: str,
                     order: Sequence[str], row_id: Sequence[str]) -> int:
    """Append the rows of ``batch`` whose ``key`` is not stored yet; the stored row always wins.

    Within the batch the first row per key in ``order`` is the one loaded.
    Rows with a NULL key never conflict with each other, but a row identical
    in ``row_id`` to a stored one is not loaded again, so a second load of
    the same batch adds nothing.  Returns the number of rows appended.
    """
    cols = batch.columns
    keyed = batch.filter(F.col(key).isNotNull())
    first = (keyed.groupBy(key)
             .agg(F.min_by(F.struct(*[c for c in cols if c != key]), F.struct(*order)).alias("_r"))
             .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != key]))
    unkeyed = batch.filter(F.col(key).isNull()).dropDuplicates(list(row_id))
    if path_exists(spark, target):
        stored = spark.read.parquet(target)
        first = first.join(stored.select(key).filter(F.col(key).isNotNull()), key, "left_anti")
        unkeyed = unkeyed.join(stored.filter(F.col(key).isNull()).select(*row_id), list(row_id), "left_anti")
    new_rows = first.select(*cols).unionByName(unkeyed.select(*cols)).checkpoint()
    n = new_rows.count()
    if n:
        new_rows.write.mode("append").parquet(target)
    return n


def _merges(spark: SparkSession, target: str) -> list[tuple[int, bool]]:
    """Numbers of the merges at ``target``, and whether each was finished."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(target)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("merge=")]
    return [(int(p.getName()[6:]), files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))) for p in found]


def merge_latest(target: str, changes: DataFrame, key: str = "id", version: str = "updated_at", buckets: int = 64) -> None:
    """Merge change rows into the table at ``target``, which holds one row per ``key``: that with the greatest ``version``.

    Rows lie in ``buckets`` by key (the number must stay the same for a table).  A
    merge writes the buckets that it changes anew, into a folder of its own, and
    readers take each bucket from its newest finished merge.  A stop therefore
    leaves the table as it was, changes may come in any order and in any number of
    batches, and a replay writes nothing.
    """
    spark = changes.sparkSession
    rows = latest_version(changes, key, version).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    merges = _merges(spark, target)
    if any(done for _, done in merges):
        stored = _current_buckets(spark, target)
        held = stored.select(F.col(key).alias("_key"), F.col(version).alias("_held"))
        newer = F.col(version).isNotNull() & (F.col("_held").isNull() | (F.col(version) > F.col("_held")))
        rows = rows.join(held, (F.col(key) == F.col("_key")) & ~newer, "left_anti").checkpoint()
        if rows.isEmpty():
            return
        changed = F.broadcast(rows.select("bucket").distinct())
        rows = latest_version(stored.join(changed, "bucket", "left_semi").unionByName(rows), key, version)
    number = max((n for n, _ in merges), default=-1) + 1
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{target}/merge={number}")


def _current_buckets(spark: SparkSession, target: str) -> DataFrame:
    done = [f"{target}/merge={n}" for n, done in _merges(spark, target) if done]
    rows = spark.read.option("basePath", target).parquet(*done)
    newest = F.broadcast(rows.groupBy("bucket").agg(F.max("merge").alias("merge")))
    return rows.join(newest, ["bucket", "merge"], "left_semi").drop("merge")


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a table kept by ``merge_latest``, one per key."""
    return _current_buckets(spark, target).drop("bucket")


def reject_reasons(rules: Sequence[tuple[Column, str]]) -> Column:
    """The first matching rejection reason, or NULL for a row that passes every rule."""
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")
