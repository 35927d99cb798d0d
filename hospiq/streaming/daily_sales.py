"""Keep the daily sales mart current from bills arriving as a stream.

Bills can arrive days or months after their sale.  The columns that the mart
needs are stored once per bill, and each micro-batch renews the stored mart's
days that its bills touch, so the mart equals the batch mart over the same bills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospiq.operators.marts import daily_sales
from hospiq.sources.tables import utc_date
from hospiq.streaming.common import keep_results, read_results, read_stream, run_available, store_new_rows

BILL = "id long, sale_date date, sale_datetime timestamp, service_type string, covers int, total_amount decimal(10,2)"


def stream_daily_sales(spark: SparkSession, source: str, store: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Add all bills available in ``source`` to the bills and the mart at ``store``; return the mart."""
    rows = read_stream(spark, source, "sales_tickets", files_per_batch).select(
        "id", utc_date("sale_datetime").alias("sale_date"), "sale_datetime", "service_type", "covers", "total_amount")
    bills, mart = f"{store}/bills", f"{store}/mart"
    new = store_new_rows(bills, BILL, "id", "sale_datetime")
    run_available(rows.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(keep_results(new, bills, BILL, mart, ["sale_date"], daily_sales)))
    return read_results(spark, mart, ["sale_date"])
