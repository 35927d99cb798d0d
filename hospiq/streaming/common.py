"""Shared pieces of the streaming jobs.

Sources are folders of Parquet files read with the declared schema; each new
file is new data.  Rows can arrive in any order and repeat at any time (client
retries, reloads, backfills), so each micro-batch is compared with the ids that
are already stored instead of with a time-limited state: no row is ever too
late.  Results are computed from the stored rows, which makes a stop or a
replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hospiq.sources.schemas import SCHEMAS
from hospiq.sources.sinks import path_exists


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source``, a folder or a single ``.parquet`` file."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        # A single-file source: the stream needs its folder as base path, and only a glob
        # path keeps that option, so the last letter becomes a one-letter class.
        reader = reader.option("basePath", source.rsplit("/", 1)[0])
        source = source[:-1] + "[t]"
    return reader.parquet(source)


def store_new_rows(target: str, schema: str, key: str, time: str):
    """A ``foreachBatch`` function that adds the rows whose ``key`` is not stored yet.

    Each micro-batch is a partition of its own, which a replay replaces.  Copies
    of a row are identical, so only the stored ids of the same months are read.
    """
    def store(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        month = F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))
        rows = rows.dropDuplicates([key]).withColumn("month", month)
        if path_exists(spark, target):
            months = [r["month"] for r in rows.select("month").distinct().collect()]
            known = (read_stored(spark, target, schema)
                     .where((F.col("batch") != batch_id) & F.col("month").isin(months)).select(F.col(key).alias("_known")))
            rows = rows.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")
        rows.write.mode("overwrite").partitionBy("month").parquet(f"{target}/batch={batch_id}")

    return store


def read_stored(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The rows that ``store_new_rows`` has kept, with their ``batch`` and ``month``."""
    return spark.read.schema(f"{schema}, batch long, month string").parquet(target)


def run_available(query_builder) -> StreamingQuery:
    """Start a query that processes everything available, then wait for it to finish."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def keep_results(store, rows_at: str, schema: str, results_at: str, keys: list[str], compute):
    """A ``foreachBatch`` function that stores new rows and renews the results of the keys they touch.

    ``store`` is a function of ``store_new_rows`` for ``rows_at``.  After each
    micro-batch, ``compute`` gets all stored rows of the touched keys, and its result
    goes to a partition of that batch, which a replay replaces.  ``read_results``
    takes each key's rows from its newest batch, so older ones are corrected
    without being rewritten.
    """
    def update(rows: DataFrame, batch_id: int) -> None:
        store(rows, batch_id)
        if path_exists(rows.sparkSession, rows_at):
            kept = read_stored(rows.sparkSession, rows_at, schema)
            touched = kept.where(F.col("batch") == batch_id).select(*keys).distinct()
            compute(kept.join(touched, keys, "left_semi")).write.mode("overwrite").parquet(f"{results_at}/batch={batch_id}")

    return update


def read_results(spark: SparkSession, results_at: str, keys: list[str]) -> DataFrame:
    """The current results that ``keep_results`` has stored."""
    results = spark.read.parquet(results_at)
    newest = results.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return results.join(newest, [*keys, "batch"], "left_semi").drop("batch")
