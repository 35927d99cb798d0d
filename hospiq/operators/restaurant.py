"""Restaurant reports over the daily sales mart, the bills and the menu.

The mart's money columns are 2-decimal doubles; they are summed and averaged
as exact decimals.  Means of ``avg_ticket`` are unweighted means of daily
values, which is the project's definition of the average ticket over a period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hospiq.functions.calendar import day_name
from hospiq.functions.numeric import dec, dec_mean, dec_sum, pct_change, ratio, to_double
from hospiq.operators.marts import margin_pct, valid_stays
from hospiq.sources.tables import utc_date

DAY = dt.timedelta(days=1)
SERVICES = ("breakfast", "lunch", "dinner", "bar", "room_service")


def _between(df: DataFrame, start: dt.date, end: dt.date, col: str = "sale_date") -> DataFrame:
    if end < start:
        raise ValueError("end date precedes start date")
    return df.filter(F.col(col).between(F.lit(start), F.lit(end)))


def sales_by_day(sales: DataFrame, sale_date: dt.date) -> DataFrame:
    """One day's sales per service with each service's share of the day."""
    rows = sales.filter(F.col("sale_date") == F.lit(sale_date))
    day_total = F.sum(dec("total_revenue")).over(Window.partitionBy("sale_date"))
    return (rows.select("service_type", "total_tickets", "total_covers", "total_revenue",
                        F.coalesce("avg_ticket", F.lit(0.0)).alias("avg_ticket"),
                        ratio(dec("total_revenue"), day_total, 1, times=100).alias("revenue_share_pct"),
                        to_double(day_total, 2).alias("day_total_revenue"))
            .orderBy(F.desc("total_revenue"), "service_type"))


def service_day_sheet(sales: DataFrame, sale_date: dt.date) -> DataFrame:
    """The mart's raw rows of one day, by service."""
    return (sales.filter(F.col("sale_date") == F.lit(sale_date))
            .select("sale_date", "service_type", "total_revenue", "total_covers", "avg_ticket")
            .orderBy("service_type"))


def sales_by_month(sales: DataFrame, year: int = 2024, service_type: str | None = None) -> DataFrame:
    rows = _between(sales, dt.date(year, 1, 1), dt.date(year, 12, 31))
    if service_type is not None:
        rows = rows.filter(F.col("service_type") == service_type)
    return (rows.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "service_type")
            .agg(F.sum("total_tickets").alias("total_tickets"), F.sum("total_covers").alias("total_covers"),
                 to_double(dec_sum("total_revenue"), 2).alias("total_revenue"),
                 to_double(dec_mean("avg_ticket"), 2).alias("avg_ticket"))
            .orderBy("year", "month", F.desc("total_revenue"), "service_type"))


def sales_summary(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Current 30 days against the previous 30, one row; an empty current window gives −100."""
    cur = F.col("sale_date").between(F.lit(as_of - 30 * DAY), F.lit(as_of - DAY))
    prev = F.col("sale_date").between(F.lit(as_of - 60 * DAY), F.lit(as_of - 31 * DAY))
    rows = sales.filter(F.col("sale_date").between(F.lit(as_of - 60 * DAY), F.lit(as_of - DAY)))
    w = rows.agg(F.coalesce(dec_sum(F.when(cur, F.col("total_revenue"))), F.lit(0)).alias("cur_rev"),
                 dec_sum(F.when(prev, F.col("total_revenue"))).alias("prev_rev"),
                 F.coalesce(F.sum(F.when(cur, F.col("total_tickets"))), F.lit(0)).alias("tickets"),
                 F.coalesce(F.sum(F.when(cur, F.col("total_covers"))), F.lit(0)).alias("covers"),
                 dec_mean(F.when(cur, F.col("avg_ticket"))).alias("avg_ticket"))
    return w.select(to_double("cur_rev", 2).alias("total_revenue"),
                    F.col("tickets").cast("bigint").alias("total_tickets"),
                    F.col("covers").cast("bigint").alias("total_covers"),
                    F.coalesce(to_double("avg_ticket", 2), F.lit(0.0)).alias("avg_ticket"),
                    F.when(F.col("prev_rev") > 0, pct_change("cur_rev", "prev_rev", 1))
                    .alias("revenue_vs_prev_period_pct"))


def sales_trend(sales: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    if not 1 <= days <= 180:
        raise ValueError("days must be within 1..180")
    rows = _between(sales, as_of - days * DAY, as_of - DAY)
    return (rows.groupBy("sale_date").agg(to_double(dec_sum("total_revenue"), 2).alias("total_revenue"))
            .orderBy("sale_date"))


def top_margin_products(menu_items: DataFrame, limit: int = 10) -> DataFrame:
    """Active items with the highest margin, in the top-products shape with zero sales."""
    return (menu_items.filter(F.col("active") == F.lit(True))
            .select("id", "name", "service_type", "sale_price", "cost_price", margin_pct().alias("margin_pct"),
                    F.lit(0).cast("bigint").alias("units_sold"), F.lit(0).cast("bigint").alias("quantity_sold"),
                    F.lit(0.0).alias("total_revenue"), F.lit(True).alias("is_fallback"))
            .orderBy(F.desc_nulls_last("margin_pct"), "id").limit(limit))


def top_products(lines: DataFrame, menu_items: DataFrame, bills: DataFrame, as_of: dt.datetime,
                 period_days: int = 30, service_type: str | None = None, limit: int = 10) -> DataFrame:
    """Best sellers by revenue of bills at or after ``as_of − period_days``.

    Lines are narrowed to the recent bills before their copies collapse, and
    aggregated per item before they meet the (broadcast, fixed-size) menu, so a
    best-selling item is one row per task in the shuffle.  When no line
    qualifies, the top-margin items are returned instead; the choice is made
    over the two short lists.
    """
    if not 1 <= limit <= 50:
        raise ValueError("limit must be within 1..50")
    cutoff = as_of - dt.timedelta(days=period_days)
    recent = bills.filter(F.col("sale_datetime") >= F.lit(cutoff)).select(F.col("id").alias("ticket_id"))
    per_item = (lines.join(recent, "ticket_id", "left_semi").dropDuplicates(["id"])
                .groupBy(F.col("menu_item_id").alias("id"))
                .agg(F.count("*").alias("units_sold"), F.sum("quantity").alias("quantity_sold"),
                     F.sum("total_price").alias("revenue")))
    menu = menu_items if service_type is None else menu_items.filter(F.col("service_type") == service_type)
    sold = (per_item.join(F.broadcast(menu), "id")
            .select("id", "name", "service_type", "sale_price", "cost_price",
                    F.coalesce(margin_pct(), F.lit(0.0)).alias("margin_pct"), "units_sold",
                    F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
                    to_double("revenue", 2).alias("total_revenue"), F.lit(False).alias("is_fallback"))
            .orderBy(F.desc("total_revenue"), "id").limit(limit))
    either = sold.unionByName(top_margin_products(menu_items, limit))
    return (either.withColumn("_chosen", F.min("is_fallback").over(Window.partitionBy()))
            .filter(F.col("is_fallback") == F.col("_chosen")).drop("_chosen")
            .orderBy(F.desc("total_revenue"), F.desc_nulls_last(F.when(F.col("is_fallback"), F.col("margin_pct"))), "id"))


def menu_catalog(menu_items: DataFrame) -> DataFrame:
    return (menu_items.filter(F.col("category_id").isNotNull())
            .select("id", "category_id", "name", "sale_price", "cost_price",
                    F.coalesce(margin_pct(), F.lit(0.0)).alias("margin_pct"), "service_type", "active")
            .orderBy("category_id", F.desc("margin_pct"), "id"))


def sales_by_week(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    rows = _between(sales, start, end)
    week = F.date_sub("sale_date", F.weekday("sale_date")).alias("week_start")
    return (rows.groupBy(week, "service_type")
            .agg(to_double(dec_sum("total_revenue"), 2).alias("revenue"),
                 F.sum("total_covers").alias("covers"),
                 to_double(dec_mean("avg_ticket"), 2).alias("avg_ticket"))
            .orderBy("week_start", "service_type"))


def sales_by_service(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    rows = _between(sales, start, end)
    return (rows.groupBy("service_type")
            .agg(to_double(dec_sum("total_revenue"), 2).alias("total_revenue"),
                 F.sum("total_covers").alias("total_covers"),
                 to_double(dec_mean("avg_ticket"), 2).alias("avg_ticket"),
                 F.count("*").alias("days"))
            .orderBy(F.desc("total_revenue"), "service_type"))


def sales_month_total(sales: DataFrame, year: int = 2024, month: int = 1) -> DataFrame:
    start = dt.date(year, month, 1)
    end = (dt.date(year + 1, 1, 1) if month == 12 else dt.date(year, month + 1, 1)) - DAY
    rows = _between(sales, start, end)
    return (rows.groupBy(F.trunc("sale_date", "month").alias("month_start"))
            .agg(to_double(dec_sum("total_revenue"), 2).alias("total_revenue"),
                 F.sum("total_covers").alias("total_covers"),
                 to_double(dec_mean("avg_ticket"), 2).alias("avg_ticket")))


def sales_by_weekday(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Mean revenue and covers per weekday (Sunday = 0), over day-and-service rows."""
    rows = _between(sales, start, end)
    return (rows.groupBy((F.dayofweek("sale_date") - 1).alias("dow"))
            .agg(F.first(day_name("sale_date")).alias("day_name"),
                 to_double(dec_mean("total_revenue"), 2).alias("avg_revenue"),
                 ratio(F.sum("total_covers"), F.count("total_covers"), 1).alias("avg_covers"))
            .select("day_name", "dow", "avg_revenue", "avg_covers").orderBy("dow"))


def revenue_pivot(sales: DataFrame, services: Sequence[str] = SERVICES) -> DataFrame:
    """One row per sale date, one revenue column per listed service, 0.0 for gaps."""
    wide = sales.groupBy("sale_date").pivot("service_type", list(services)).agg(F.avg("total_revenue"))
    return wide.select("sale_date", *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in services])


def service_profile(pivot: DataFrame, services: Sequence[str] = SERVICES) -> DataFrame:
    """Per service: revenue summed by month end and averaged by weekday, zeros kept."""
    long = pivot.select("sale_date", F.stack(F.lit(len(services)),
                                             *[x for s in services for x in (F.lit(s), F.col(s))])
                        .alias("service_type", "revenue"))
    by_month = (long.groupBy(F.last_day("sale_date").alias("month_end"), "service_type")
                .agg(F.sum("revenue").alias("revenue"))
                .select(F.lit("month").alias("grain"), "month_end", F.lit(None).cast("int").alias("weekday"),
                        "service_type", "revenue"))
    by_weekday = (long.groupBy(F.weekday("sale_date").alias("weekday"), "service_type")
                  .agg(F.avg("revenue").alias("revenue"))
                  .select(F.lit("weekday").alias("grain"), F.lit(None).cast("date").alias("month_end"),
                          "weekday", "service_type", "revenue"))
    return by_month.unionByName(by_weekday)


def sales_period_totals(by_service: DataFrame) -> DataFrame:
    """Second-level totals over the per-service rows of a period."""
    return by_service.agg(to_double(dec_sum("total_revenue"), 2).alias("total_revenue"),
                          F.sum("total_covers").alias("total_covers"),
                          to_double(dec_mean("avg_ticket"), 2).alias("avg_ticket"))


def best_sales_month(sales: DataFrame) -> DataFrame:
    """All-history totals with the best month (ties: the earliest)."""
    monthly = (sales.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"))
               .agg(dec_sum("total_revenue").alias("revenue"), F.sum("total_tickets").alias("tickets")))
    return monthly.agg(
        F.sum("revenue").alias("rev"), F.sum("tickets").alias("total_tickets"),
        F.min_by(F.struct(F.col("month"), F.col("revenue")), F.struct(-F.col("revenue"), F.col("month")))
        .alias("best")).select(
        to_double("rev", 2).alias("total_revenue"), "total_tickets",
        ratio("rev", "total_tickets", 2).alias("revenue_per_ticket"),
        F.col("best.month").alias("best_month"), to_double("best.revenue", 2).alias("best_month_revenue"))


def margin_by_category(menu_items: DataFrame) -> DataFrame:
    m = menu_items.select("category_id", margin_pct().alias("margin_pct"))
    g = (m.filter(F.col("category_id").isNotNull() & F.col("margin_pct").isNotNull())
         .groupBy("category_id").agg(F.count("*").alias("items"), F.avg("margin_pct").alias("avg_margin_pct")))
    return g.withColumn("overall_avg_margin_pct", F.avg("avg_margin_pct").over(Window.partitionBy()))


def guest_restaurant_spend(bills: DataFrame, stays: DataFrame) -> DataFrame:
    """Each service's revenue from guests in the house, other known guests and visitors.

    Bills are summed per guest, day and service, and stays reduced to the days
    on which a guest is in the house, before the two meet; a bill counts once
    and a house account adds at most one row per day and service.
    """
    spent = (bills.groupBy("service_type", "guest_id", utc_date("sale_datetime").alias("day"))
             .agg(F.count("*").alias("tickets"), F.sum("covers").alias("covers"), F.sum("total_amount").alias("revenue")))
    present = (valid_stays(stays).filter(F.col("checkout_date") >= F.col("checkin_date"))
               .select("guest_id", F.explode(F.sequence("checkin_date", "checkout_date")).alias("day"))
               .distinct().withColumn("here", F.lit(True)))
    kind = F.when(F.col("guest_id").isNull(), "visitor").when(F.col("here"), "in_house").otherwise("guest")
    total = (spent.join(present, ["guest_id", "day"], "left").groupBy("service_type", kind.alias("customer_type"))
             .agg(F.sum("tickets").alias("tickets"), F.coalesce(F.sum("covers"), F.lit(0)).alias("covers"),
                  F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")))
    of_service = F.sum("revenue").over(Window.partitionBy("service_type"))
    return total.select("service_type", "customer_type", "tickets", "covers", to_double("revenue", 2).alias("revenue"),
                        ratio("revenue", "tickets", 2).alias("avg_ticket"),
                        F.coalesce(ratio("revenue", of_service, 1, times=100), F.lit(0.0)).alias("revenue_share_pct"))
