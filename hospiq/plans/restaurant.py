"""Restaurant jobs: bill totals, the daily sales mart and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.operators import baskets, marts, restaurant
from hospiq.plans.common import AS_OF, REPORT_END, REPORT_START, REPORT_YEAR, run_dir, sales_mart, tables
from hospiq.sources.sinks import publish_mart
from hospiq.sources.tables import bills, current_stays

TOP_PRODUCTS_AS_OF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def build_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales mart, store it by month and export it as CSV."""
    return publish_mart(sales_mart(spark, data_dir), run_dir(spark, "daily_sales"), "sale_date")


def menu_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin percent of every menu item."""
    return marts.menu_margin(tables(spark, data_dir).menu_items)


def ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill totals from the lines; line copies collapse inside the operator's shuffle by bill."""
    t = tables(spark, data_dir)
    return marts.ticket_totals(bills(t), t.ticket_lines)


def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of 2024-12-31 per service with each service's share of the day."""
    return restaurant.sales_by_day(sales_mart(spark, data_dir), REPORT_END)


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 2024 sales per service with the unweighted mean ticket."""
    return restaurant.sales_by_month(sales_mart(spark, data_dir), REPORT_YEAR)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant totals of the last 30 days and the revenue change against the 30 before."""
    return restaurant.sales_summary(sales_mart(spark, data_dir), AS_OF)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily restaurant revenue over the last 30 days."""
    return restaurant.sales_trend(sales_mart(spark, data_dir), AS_OF, 30)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best sellers by revenue since 2024-11-01, or the top-margin items when nothing sold."""
    t = tables(spark, data_dir)
    return restaurant.top_products(t.ticket_lines, t.menu_items, t.sales_tickets, TOP_PRODUCTS_AS_OF, 30, None, 10)


def top_margin_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten active items with the highest margin, in the top-products shape."""
    return restaurant.top_margin_products(tables(spark, data_dir).menu_items, 10)


def menu_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every categorised menu item with its margin, by category then margin."""
    return restaurant.menu_catalog(tables(spark, data_dir).menu_items)


def sales_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly 2024 revenue, covers and mean ticket per service, weeks from Monday."""
    return restaurant.sales_by_week(sales_mart(spark, data_dir), REPORT_START, REPORT_END)


def sales_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 revenue, covers, mean ticket and trading days per service."""
    return restaurant.sales_by_service(sales_mart(spark, data_dir), REPORT_START, REPORT_END)


def sales_month_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of January 2024 over all services."""
    return restaurant.sales_month_total(sales_mart(spark, data_dir), REPORT_YEAR, 1)


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2024 revenue and covers per weekday (Sunday 0)."""
    return restaurant.sales_by_weekday(sales_mart(spark, data_dir), REPORT_START, REPORT_END)


def revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with one column per service, 0.0 where a service did not trade."""
    return restaurant.revenue_pivot(sales_mart(spark, data_dir))


def service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per service summed by month and averaged by weekday on the zero-filled pivot."""
    return restaurant.service_profile(restaurant.revenue_pivot(sales_mart(spark, data_dir)))


def sales_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row 2024 summary over the per-service rows."""
    by_service = restaurant.sales_by_service(sales_mart(spark, data_dir), REPORT_START, REPORT_END)
    return restaurant.sales_period_totals(by_service)


def best_sales_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-history revenue, tickets and revenue per ticket with the best month."""
    return restaurant.best_sales_month(sales_mart(spark, data_dir))


def margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean margin per menu category and the mean of those means."""
    return restaurant.margin_by_category(tables(spark, data_dir).menu_items)


def service_day_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales mart's rows of 2024-12-31 by service."""
    return restaurant.service_day_sheet(sales_mart(spark, data_dir), REPORT_END)


def baseline_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-rule revenue per service for the 14 days after the last sale date."""
    from hospiq.operators.baselines import baseline_sales_revenue
    sales = sales_mart(spark, data_dir)
    first = sales.select(F.date_add(F.max("sale_date"), 1)).scalar()
    grid = sales.select("service_type").distinct().select(
        "service_type", F.explode(F.sequence(first, F.date_add(first, 13))).alias("forecast_date"))
    return grid.withColumn("predicted_revenue", baseline_sales_revenue(F.col("service_type"), F.col("forecast_date")))


def guest_restaurant_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant revenue per service from guests in the house, other known guests and visitors."""
    t = tables(spark, data_dir)
    return restaurant.guest_restaurant_spend(bills(t), current_stays(t))


def items_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of menu items on the same bill, with how much more often than by chance."""
    t = tables(spark, data_dir)
    return baskets.items_sold_together(t.ticket_lines, t.menu_items)
