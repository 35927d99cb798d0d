"""Tagging, routing and bulk answering of KPI questions typed into the chat.

Each message is tagged with column expressions only (no Python per row).
Answers that depend on a message's date are computed once per distinct date
or period: a period is exploded into its days and equi-joined with the daily
mart, which replaces the range join, and the answers are joined back to the
messages on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospiq.functions.text import (DEFAULT_PERIOD, HOTEL_FORECAST, HOTEL_MONTH, HOTEL_TODAY, HOTEL_WORDS,
                                   HOTEL_YEAR, INTENT_RULES, PERIOD_RULES, REALESTATE_FUNNEL, REALESTATE_UNITS,
                                   REALESTATE_WORDS, RESTAURANT_TOP, RESTAURANT_WORDS, contains_any, first_match,
                                   normalized_text)
from hospiq.operators.baselines import baseline_occupancy_pct
from hospiq.sources.tables import utc_date


def tag_intents(messages: DataFrame, rules=INTENT_RULES) -> DataFrame:
    return messages.select("message_id", first_match(normalized_text(), rules).alias("intent"))


def _period_bounds() -> tuple:
    """(start, end) date expressions of the relative phrase in ``message``, counted from its UTC date."""
    text, d = normalized_text(), utc_date("sent_at")
    start = end = None
    for words, back_start, back_end in PERIOD_RULES:
        cond = contains_any(text, words)
        start = (F.when(cond, F.date_sub(d, back_start)) if start is None
                 else start.when(cond, F.date_sub(d, back_start)))
        end = F.when(cond, F.date_sub(d, back_end)) if end is None else end.when(cond, F.date_sub(d, back_end))
    return start.otherwise(F.date_sub(d, DEFAULT_PERIOD[0])), end.otherwise(F.date_sub(d, DEFAULT_PERIOD[1]))


def extract_periods(messages: DataFrame) -> DataFrame:
    """[start_date, end_date] of the relative phrase in each message, counted from its UTC date."""
    start, end = _period_bounds()
    return messages.select("message_id", utc_date("sent_at").alias("as_of"), start.alias("start_date"),
                           end.alias("end_date"))


def route_questions(messages: DataFrame) -> DataFrame:
    """Domain, then topic → one of seven reports, with its date arguments."""
    text, d = normalized_text(), utc_date("sent_at")
    no_date = F.lit(None).cast("date")
    prev_month_start = F.add_months(F.trunc(d, "month"), -1)
    year_start = F.trunc(d, "year")
    is_hotel, is_rest, is_re = (contains_any(text, HOTEL_WORDS), contains_any(text, RESTAURANT_WORDS),
                                contains_any(text, REALESTATE_WORDS))
    h_today, h_fc, h_month, h_year = (contains_any(text, w) for w in (HOTEL_TODAY, HOTEL_FORECAST, HOTEL_MONTH,
                                                                      HOTEL_YEAR))
    r_top = contains_any(text, RESTAURANT_TOP)
    re_funnel, re_units = contains_any(text, REALESTATE_FUNNEL), contains_any(text, REALESTATE_UNITS)

    report = (F.when(is_hotel, F.when(h_today, "hotel_kpis_daily").when(h_fc, "hotel_forecast")
                     .when(h_month | h_year, "hotel_kpis_summary").otherwise("hotel_kpis_daily"))
              .when(is_rest, F.when(r_top, "restaurant_top_products").otherwise("restaurant_by_service"))
              .when(is_re, F.when(re_funnel, "realestate_funnel").when(re_units, "realestate_units")
                    .otherwise("realestate_funnel"))
              .otherwise("unknown"))
    start = (F.when(is_hotel, F.when(h_today, d).when(h_fc, no_date).when(h_month, prev_month_start)
                    .when(h_year, year_start).otherwise(d))
             .when(is_rest, F.when(r_top, no_date).otherwise(F.date_sub(d, 30))))
    end = (F.when(is_hotel, F.when(h_today, d).when(h_fc, no_date).when(h_month, F.last_day(prev_month_start))
                  .when(h_year, d).otherwise(d))
           .when(is_rest, F.when(r_top, no_date).otherwise(d)))
    return messages.select("message_id", report.alias("report"), start.alias("start_date"),
                           end.alias("end_date"))


def _metrics(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Unpivot named metric columns to (metric, value) rows."""
    return df.select(*keys, F.stack(F.lit(len(metrics)),
                                    *[x for m in metrics for x in (F.lit(m), F.col(m).cast("double"))])
                     .alias("metric", "value"))


def _no_date():
    """The answer key of date-free answers."""
    return F.lit("1970-01-01").cast("date")

ANSWER_COLUMNS = ["intent", "k_start", "k_end", "subject", "metric", "value"]


def answer_messages(messages: DataFrame, kpis: DataFrame, sales: DataFrame, units_summary: DataFrame,
                    funnel: DataFrame) -> DataFrame:
    """Figures each tagged question asks for → (message_id, intent, subject, metric, value).

    ``kpis`` is the daily KPI mart, ``sales`` the daily sales mart,
    ``units_summary`` and ``funnel`` the unit and funnel reports.  Each message
    gets its intent, date and period in one pass and an answer key: its
    period for occupancy, its date for the 30-day summaries and the rule
    forecast, none for the date-free reports.  Answers are computed once per
    distinct key into one table, bounded by calendar days times metrics plus
    projects times four, which is broadcast to the messages.
    """
    start, end = _period_bounds()
    d = utc_date("sent_at")
    intent = first_match(normalized_text(), INTENT_RULES)
    tagged = messages.select("message_id", intent.alias("intent"), d.alias("as_of"), start.alias("start_date"),
                             end.alias("end_date"))
    tagged = tagged.filter(~F.col("intent").isin("help", "unknown"))
    by_period = F.col("intent") == "hotel_occupancy"
    by_date = F.col("intent").isin("hotel_adr", "hotel_revenue", "hotel_forecast", "restaurant_sales")
    keyed = tagged.select("message_id", "intent",
                          F.when(by_period, F.col("start_date")).when(by_date, F.col("as_of"))
                          .otherwise(_no_date()).alias("k_start"),
                          F.when(by_period, F.col("end_date")).when(by_date, F.col("as_of"))
                          .otherwise(_no_date()).alias("k_end"))
    # The distinct keys feed five answer branches: materialise them once (a small table).
    keys = keyed.select("intent", "k_start", "k_end").distinct().checkpoint()

    # So do the days of the hotel mart, two of them.
    kpis = kpis.select("kpi_date", "occupancy_rate", "adr", "revpar", "total_revenue").checkpoint()

    # Occupancy over each distinct period: explode the period into days, equi-join the mart.
    periods = keys.filter(F.col("intent") == "hotel_occupancy")
    period_days = periods.select("k_start", "k_end", F.explode(F.sequence("k_start", "k_end")).alias("kpi_date"))
    occ = (period_days.join(kpis.select("kpi_date", "occupancy_rate"), "kpi_date")
           .groupBy("k_start", "k_end")
           .agg(F.round(F.avg(F.col("occupancy_rate").cast("decimal(12,2)")), 1).alias("avg_occupancy"),
                F.round(F.max("occupancy_rate"), 1).alias("max_occupancy"),
                F.round(F.min("occupancy_rate"), 1).alias("min_occupancy"),
                F.count("*").alias("days")))
    occ_rows = _metrics(occ, ["k_start", "k_end"], ["avg_occupancy", "max_occupancy", "min_occupancy", "days"])
    occ_rows = occ_rows.withColumns({"intent": F.lit("hotel_occupancy"), "subject": F.lit("hotel")})

    # 30-day hotel summaries per distinct date.
    hotel_dates = keys.filter(F.col("intent").isin("hotel_adr", "hotel_revenue")).select("k_start").distinct()
    cur_days = hotel_dates.select("k_start", F.explode(F.sequence(F.date_sub("k_start", 30),
                                                                  F.date_sub("k_start", 1))).alias("kpi_date"))
    summ = (cur_days.join(kpis.select("kpi_date", "adr", "revpar", "total_revenue"), "kpi_date")
            .groupBy("k_start")
            .agg(F.round(F.avg(F.col("adr").cast("decimal(12,2)")), 2).alias("adr"),
                 F.round(F.avg(F.col("revpar").cast("decimal(12,2)")), 2).alias("revpar"),
                 F.round(F.sum(F.col("total_revenue").cast("decimal(20,2)")), 2).alias("revenue")))
    hotel_rows = (_metrics(summ, ["k_start"], ["adr", "revpar"]).withColumn("intent", F.lit("hotel_adr"))
                  .unionByName(_metrics(summ, ["k_start"], ["revenue"]).withColumn("intent", F.lit("hotel_revenue")))
                  .withColumns({"k_end": F.col("k_start"), "subject": F.lit("hotel")}))

    # Rule forecast for the 7 days from each distinct date.
    fc = keys.filter(F.col("intent") == "hotel_forecast").select(
        "intent", "k_start", "k_end", F.explode(F.sequence("k_start", F.date_add("k_start", 6))).alias("fd"))
    fc_rows = fc.select("intent", "k_start", "k_end", F.date_format("fd", "yyyy-MM-dd").alias("subject"),
                        F.lit("predicted_occupancy_pct").alias("metric"),
                        F.round(baseline_occupancy_pct(F.col("fd")), 1).alias("value"))

    # Restaurant 30-day summary per distinct date.
    s_dates = keys.filter(F.col("intent") == "restaurant_sales").select("k_start")
    s_days = s_dates.select("k_start", F.explode(F.sequence(F.date_sub("k_start", 30), F.date_sub("k_start", 1)))
                            .alias("sale_date"))
    s_sum = (s_days.join(sales, "sale_date").groupBy("k_start")
             .agg(F.round(F.sum(F.col("total_revenue").cast("decimal(20,2)")), 2).alias("total_revenue"),
                  F.sum("total_tickets").alias("total_tickets"), F.sum("total_covers").alias("total_covers"),
                  F.round(F.avg(F.col("avg_ticket").cast("decimal(12,2)")), 2).alias("avg_ticket")))
    s_rows = _metrics(s_sum, ["k_start"], ["total_revenue", "total_tickets", "total_covers", "avg_ticket"])
    s_rows = s_rows.withColumns({"k_end": F.col("k_start"), "intent": F.lit("restaurant_sales"),
                                 "subject": F.lit("restaurant")})

    # Date-free answers.
    units_rows = _metrics(units_summary.withColumnRenamed("project_name", "subject"), ["subject"],
                          ["total", "available", "reserved", "sold"]).withColumn("intent", F.lit("realestate_units"))
    funnel_rows = funnel.select(F.lit("realestate_funnel").alias("intent"), F.col("stage").alias("subject"),
                                F.lit("lead_count").alias("metric"), F.col("lead_count").cast("double").alias("value"))
    fixed = units_rows.unionByName(funnel_rows).withColumns({"k_start": _no_date(), "k_end": _no_date()})

    answers = (occ_rows.select(*ANSWER_COLUMNS).unionByName(hotel_rows.select(*ANSWER_COLUMNS))
               .unionByName(fc_rows.select(*ANSWER_COLUMNS)).unionByName(s_rows.select(*ANSWER_COLUMNS))
               .unionByName(fixed.select(*ANSWER_COLUMNS)))
    return (keyed.join(F.broadcast(answers), ["intent", "k_start", "k_end"])
            .select("message_id", "intent", "subject", "metric", F.col("value").cast("double").alias("value")))
