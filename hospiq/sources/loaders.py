"""Loads of raw extracts into stored tables, with rejected rows set aside.

Each loader reads the raw files with their declared schema, reduces repeated
rows, tags every row that breaks a rule with the first reason it breaks, and
writes the accepted rows and the quarantined rows to their own tables.
Writes replace whole tables, so a rerun on the same input, or a restart
after a stop midway, leaves the same stored rows, none twice.  Reference
checks are anti-joins against the parents' id columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.sources.sinks import reject_reasons, write_partitioned
from hospiq.sources.tables import distinct_ids, latest_version, read_table, with_rows_without_id

STAY_COLUMNS = ["id", "reservation_code", "guest_id", "room_id", "checkin_date", "checkout_date", "nights",
                "adults", "children", "channel", "trip_purpose", "rate_per_night", "total_amount", "status",
                "special_requests", "created_at", "updated_at"]


# So many values that break a rule are looked up in memory; more of them meet the rows in a shuffle.
LOOKED_UP_VALUES = 500_000


def _with_broken(df: DataFrame, col: str, broken: DataFrame) -> DataFrame:
    """``df`` with the columns of ``broken``, which holds each value of ``col`` that breaks a rule once, as ``_value``.

    These values are stored first: as they are few as a rule, the rows look them
    up where they lie and are not dealt out by value, which would shuffle whole
    rows and put all rows with a NULL into one task.
    """
    broken = broken.checkpoint()
    if broken.count() <= LOOKED_UP_VALUES:
        broken = F.broadcast(broken)
    return df.join(broken, F.col(col) == F.col("_value"), "left").drop("_value")


def _missing(df: DataFrame, col: str, parents: DataFrame, flag: str, raw: DataFrame | None = None) -> DataFrame:
    """Flag rows whose non-NULL ``col`` has no row in ``parents``.

    Only the distinct values meet the parents, so a value (or NULL) that many
    rows share is one row there.  They are taken from ``raw``, if given: the rows
    that ``df`` was reduced from have all its values, and need no reduction here.
    """
    missing = ((df if raw is None else raw).select(F.col(col).alias("_value")).where("_value IS NOT NULL").distinct()
               .join(parents.select(F.col("id").alias("_value")), "_value", "left_anti").withColumn(flag, F.lit(True)))
    return _with_broken(df, col, missing).withColumn(flag, F.coalesce(flag, F.lit(False)))


def _held_by_smaller_id(df: DataFrame, code: str, flag: str) -> DataFrame:
    """Flag rows whose ``code`` belongs to a smaller id (NULL codes never conflict); ``df`` has one row per id.

    Only the codes that several ids have meet the rows again.
    """
    shared = (df.filter(F.col(code).isNotNull()).groupBy(F.col(code).alias("_value"))
              .agg(F.min("id").alias("_owner"), F.count("id").alias("_ids")).filter("_ids > 1").drop("_ids"))
    return (_with_broken(df, code, shared)
            .withColumn(flag, F.col("_owner").isNotNull() & (F.col("id") > F.col("_owner"))).drop("_owner"))


def _nulls(cols: list[str]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"missing_{c}") for c in cols]


def _store(df: DataFrame, store: str, name: str, month: Column) -> None:
    """Replace the stored table by the accepted rows, by month, and set rejected rows aside with their reason.

    The checked rows are computed once, for both tables.
    """
    df = df.withColumn("month", month)
    df = df.drop(*[c for c in df.columns if c.startswith("_")]).checkpoint()
    accepted = df.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = df.filter(F.col("reject_reason").isNotNull()).drop("month")
    write_partitioned(accepted, f"{store}/{name}", "month")
    rejected.write.mode("overwrite").parquet(f"{store}/quarantine/{name}")


def load_reservations(spark: SparkSession, raw_dir: str, store: str) -> DataFrame:
    """Stored stays: latest version per id, checked, channel normalised, with nights."""
    raw = read_table(spark, raw_dir, "reservations")
    stays = with_rows_without_id(latest_version(raw), raw)
    stays = _held_by_smaller_id(stays, "reservation_code", "_dup_code")
    stays = _missing(stays, "guest_id", read_table(spark, raw_dir, "guests"), "_no_guest", raw)
    stays = _missing(stays, "room_id", read_table(spark, raw_dir, "rooms"), "_no_room", raw)
    required = ["id", "reservation_code", "checkin_date", "checkout_date", "adults", "channel", "rate_per_night",
                "total_amount"]
    reason = reject_reasons(_nulls(required) + [
        (F.col("checkout_date") < F.col("checkin_date"), "checkout_before_checkin"),
        (F.col("_no_guest"), "unknown_guest"), (F.col("_no_room"), "unknown_room"),
        (F.col("_dup_code"), "duplicate_reservation_code")])
    out = stays.withColumns({"reject_reason": reason, "channel": F.lower(F.trim("channel")),
                             "nights": F.datediff("checkout_date", "checkin_date")})
    _store(out.select(*STAY_COLUMNS, "reject_reason"), store, "reservations",
           F.date_format("checkin_date", "yyyy-MM"))
    return spark.read.parquet(f"{store}/reservations").select(*STAY_COLUMNS)


BILL_COLUMNS = ["id", "ticket_number", "sale_datetime", "service_type", "table_number", "covers", "subtotal",
                "tax_amount", "tip_amount", "total_amount", "payment_method", "guest_id", "created_at"]


def load_restaurant_bills(spark: SparkSession, raw_dir: str, store: str) -> DataFrame:
    """Stored bills and lines, one row per id, with each bill's line count and line total."""
    raw = read_table(spark, raw_dir, "sales_tickets")
    bills = with_rows_without_id(distinct_ids(raw), raw)
    bills = _held_by_smaller_id(bills, "ticket_number", "_dup_number")
    bills = _missing(bills, "guest_id", read_table(spark, raw_dir, "guests"), "_no_guest", raw)
    reason = reject_reasons(_nulls(["id", "ticket_number", "sale_datetime", "service_type", "subtotal",
                                    "tax_amount", "total_amount"])
                            + [(F.col("_no_guest"), "unknown_guest"),
                               (F.col("_dup_number"), "duplicate_ticket_number")])
    bills = bills.withColumn("reject_reason", reason).select(*BILL_COLUMNS, "reject_reason")
    _store(bills, store, "sales_tickets", F.date_format("sale_datetime", "yyyy-MM"))
    stored_bills = spark.read.parquet(f"{store}/sales_tickets")

    raw = read_table(spark, raw_dir, "ticket_lines")
    lines = with_rows_without_id(distinct_ids(raw), raw)
    bill_months = stored_bills.select(F.col("id").alias("ticket_id"), F.col("month").alias("_bill_month"))
    lines = lines.join(bill_months, "ticket_id", "left").withColumn(
        "_no_bill", F.col("ticket_id").isNotNull() & F.col("_bill_month").isNull())
    lines = _missing(lines, "menu_item_id", read_table(spark, raw_dir, "menu_items"), "_no_item", raw)
    reason = reject_reasons(_nulls(["id", "quantity", "unit_price", "total_price"])
                            + [(F.col("_no_bill"), "unknown_bill"), (F.col("_no_item"), "unknown_menu_item")])
    lines = lines.withColumn("reject_reason", reason)
    line_cols = ["id", "ticket_id", "menu_item_id", "quantity", "unit_price", "total_price"]
    _store(lines.select(*line_cols, "reject_reason", "_bill_month"), store, "ticket_lines", F.col("_bill_month"))

    stored_lines = spark.read.parquet(f"{store}/ticket_lines")
    per_bill = (stored_lines.filter(F.col("ticket_id").isNotNull()).groupBy(F.col("ticket_id").alias("id"))
                .agg(F.count("*").alias("line_count"), F.sum("total_price").alias("line_total")))
    return (stored_bills.join(per_bill, "id", "left")
            .select(*BILL_COLUMNS, F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("line_total", F.lit(0)).cast("decimal(18,2)").alias("line_total")))


def load_sales_leads(spark: SparkSession, raw_dir: str, store: str) -> DataFrame:
    """Stored leads and interactions with each lead's activity summary."""
    leads = read_table(spark, raw_dir, "leads")
    leads = _missing(leads, "project_id", read_table(spark, raw_dir, "projects"), "_no_project")
    reason = reject_reasons(_nulls(["id", "first_name", "last_name", "source_channel"])
                            + [(F.col("_no_project"), "unknown_project")])
    lead_cols = read_table(spark, raw_dir, "leads").columns
    leads = leads.withColumn("reject_reason", reason).select(*lead_cols, "reject_reason")
    _store(leads, store, "leads", F.date_format("created_at", "yyyy-MM"))
    stored_leads = spark.read.parquet(f"{store}/leads")

    raw = read_table(spark, raw_dir, "interactions")
    inter = with_rows_without_id(distinct_ids(raw), raw)
    inter = _missing(inter, "lead_id", stored_leads.select("id"), "_no_lead", raw)
    reason = reject_reasons(_nulls(["id", "interaction_type", "interaction_date"])
                            + [(F.col("_no_lead"), "unknown_lead")])
    inter_cols = read_table(spark, raw_dir, "interactions").columns
    inter = inter.withColumn("reject_reason", reason).select(*inter_cols, "reject_reason")
    _store(inter, store, "interactions", F.date_format("interaction_date", "yyyy-MM"))
    stored_inter = spark.read.parquet(f"{store}/interactions")

    summary = (stored_inter.filter(F.col("lead_id").isNotNull()).groupBy(F.col("lead_id").alias("id"))
               .agg(F.count("*").alias("n_interactions"), F.max("interaction_date").alias("last_interaction_at")))
    return (stored_leads.join(summary, "id", "left")
            .select("id", F.lower(F.trim("source_channel")).alias("source_channel"), "status", "project_id",
                    F.coalesce("n_interactions", F.lit(0)).cast("bigint").alias("n_interactions"),
                    "last_interaction_at"))
