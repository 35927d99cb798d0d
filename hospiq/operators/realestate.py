"""Real-estate reports: lead funnel, sources, contracts and unit inventory.

Projects are a fixed-size lookup and are broadcast.  Units and leads are
aggregated per project before any join, so a project that holds most of the
rows is one row per task by the time it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hospiq.functions.numeric import dec_mean, dec_sum, ratio, to_double
from hospiq.functions.ranking import positions_within
from hospiq.sources.tables import utc_date

STAGES = [(1, "Leads"), (2, "Contactados"), (3, "Calificados"), (4, "Visitas"), (5, "Contratos")]


def _project_filter(df: DataFrame, project_id: int | None, col: str = "project_id") -> DataFrame:
    return df if project_id is None else df.filter(F.col(col) == F.lit(project_id))


def normalized_source(c: str = "source_channel"):
    return F.lower(F.trim(F.col(c)))


def lead_funnel(leads: DataFrame, interactions: DataFrame, project_id: int | None = None) -> DataFrame:
    """Five non-nested stages, each rated against all leads, plus lost and overall conversion."""
    rows = _project_filter(leads, project_id)
    visitors = (interactions.filter(F.col("interaction_type") == "showroom_visit")
                .select(F.col("lead_id").alias("id")).distinct())
    visits = rows.join(visitors, "id", "left_semi").select(F.count("*")).scalar()
    s = F.col("status")
    counts = rows.agg(F.count("*").alias("n1"), F.count_if(s != "new").alias("n2"),
                      F.count_if(s.isin("qualified", "converted")).alias("n3"),
                      F.count_if(s == "converted").alias("n5"), F.count_if(s == "lost").alias("lost"))
    counts = counts.withColumn("n4", visits)
    stages = F.array(*[F.struct(F.lit(o).alias("stage_order"), F.lit(name).alias("stage"),
                                F.col(f"n{o}").alias("lead_count")) for o, name in STAGES])
    out = counts.select("n1", "n5", "lost", F.inline(stages))
    return out.select(
        "stage_order", "stage", "lead_count",
        F.coalesce(ratio("lead_count", "n1", 1, times=100), F.lit(0.0)).alias("conversion_rate"),
        F.col("lost").alias("leads_lost"),
        F.coalesce(ratio("n5", "n1", 2, times=100), F.lit(0.0)).alias("overall_conversion_pct"))


def lead_sources(leads: DataFrame, project_id: int | None = None) -> DataFrame:
    rows = _project_filter(leads, project_id)
    g = rows.groupBy(normalized_source().alias("source_channel")).agg(
        F.count("*").alias("total_leads"), F.count_if(F.col("status") == "converted").alias("converted"))
    return (g.withColumn("conversion_rate_pct", ratio("converted", "total_leads", 1, times=100))
            .orderBy(F.desc("conversion_rate_pct"), "source_channel"))


def price_contracts(leads: DataFrame, units: DataFrame, max_discount_pct: int = 8,
                    unit_statuses: tuple[str, ...] = ("sold", "reserved"), price_scale: int = -2) -> DataFrame:
    """Sale contracts: converted leads paired one-to-one with sold or reserved units of their project.

    Within a project, leads in order of conversion (updated_at, id) meet units
    in id order; pairing is an equi-join on (project, position), never all
    pairs.  Each contract gets a deterministic discount of 0 to
    ``max_discount_pct`` percent (two decimals) from a hash of lead and unit,
    and the final price is the discounted list price rounded to
    ``price_scale`` digits: the nearest 100 by default; the older rule pairs
    sold units only (``unit_statuses=("sold",)``) and prices to the cent
    (``price_scale=2``).
    """
    buyers = (leads.filter((F.col("status") == "converted") & F.col("project_id").isNotNull())
              .select(F.col("id").alias("lead_id"), "project_id",
                      F.coalesce("updated_at", "created_at").alias("signed_at")))
    stock = (units.filter(F.col("status").isin(*unit_statuses) & F.col("project_id").isNotNull())
             .select(F.col("id").alias("unit_id"), "project_id", "list_price"))
    b = positions_within(buyers, ["project_id"], ["signed_at", "lead_id"])
    u = positions_within(stock, ["project_id"], ["unit_id"])
    pairs = b.join(u, ["project_id", "position"])
    discount = (F.pmod(F.xxhash64("lead_id", "unit_id"), F.lit(max_discount_pct * 100 + 1)) / 100
                ).cast("decimal(5,2)")
    final = F.round(F.col("list_price") * (F.lit(1) - discount / 100), price_scale).cast("decimal(14,2)")
    return pairs.select(
        F.xxhash64("lead_id", "unit_id").alias("id"), "lead_id", "unit_id", "project_id", "list_price",
        discount.alias("discount_pct"), final.alias("final_price"),
        utc_date("signed_at").alias("signed_date"), F.lit("signed").alias("status"))


def _contract_aggs():
    return [F.count("*").alias("contracts"), to_double(dec_sum("final_price"), 2).alias("total_revenue"),
            to_double(dec_mean("final_price"), 2).alias("avg_price"),
            to_double(dec_mean("discount_pct"), 2).alias("avg_discount_pct")]


def contract_revenue(contracts: DataFrame, units: DataFrame, projects: DataFrame,
                     project_id: int | None = None) -> DataFrame:
    """Non-cancelled contracts per the unit's project, revenue descending."""
    live = contracts.filter(F.col("status").isNull() | (F.col("status") != "cancelled"))
    unit_project = units.select(F.col("id").alias("unit_id"), F.col("project_id").alias("unit_project"))
    c = live.select("unit_id", "final_price", "discount_pct").join(unit_project, "unit_id")
    c = _project_filter(c, project_id, "unit_project")
    g = c.groupBy("unit_project").agg(*_contract_aggs())
    p = F.broadcast(projects.select(F.col("id").alias("unit_project"), F.col("name").alias("project"), "city"))
    return (g.join(p, "unit_project")
            .select(F.col("unit_project").alias("project_id"), "project", "city", "contracts", "total_revenue",
                    "avg_price", "avg_discount_pct")
            .orderBy(F.desc("total_revenue"), "project_id"))


def contract_totals(contracts: DataFrame) -> DataFrame:
    live = contracts.filter(F.col("status").isNull() | (F.col("status") != "cancelled"))
    return live.agg(*_contract_aggs())


def unit_status_detail(units: DataFrame, projects: DataFrame, project_id: int | None = None) -> DataFrame:
    rows = _project_filter(units, project_id)
    g = rows.groupBy("project_id", "unit_type", "status").agg(
        F.count("*").alias("unit_count"), to_double(dec_mean("list_price"), 2).alias("avg_price"),
        to_double(dec_mean("area_sqm"), 1).alias("avg_area_sqm"))
    p = F.broadcast(projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"), "city"))
    return (g.join(p, "project_id")
            .select("project_id", "project_name", "city", "unit_type", "status", "unit_count", "avg_price",
                    "avg_area_sqm")
            .orderBy("project_name", "unit_type", "status", "project_id"))


def _status_counts(units: DataFrame) -> DataFrame:
    s = F.col("status")
    return units.groupBy("project_id").agg(
        F.count("*").alias("total"), F.count_if(s == "available").alias("available"),
        F.count_if(s == "reserved").alias("reserved"), F.count_if(s == "sold").alias("sold"))


def unit_status_summary(units: DataFrame, projects: DataFrame, project_id: int | None = None) -> DataFrame:
    g = _status_counts(_project_filter(units, project_id))
    p = F.broadcast(projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name")))
    return (g.join(p, "project_id")
            .select("project_id", "project_name", "total", "available", "reserved", "sold",
                    ratio("sold", "total", 1, times=100).alias("sold_pct")))


def project_catalog(projects: DataFrame) -> DataFrame:
    return projects.select("id", "name", "city", "zone", "project_type", "total_units", "status", "start_date",
                           "delivery_date").orderBy("id")


def project_inventory(projects: DataFrame, units: DataFrame, project_id: int | None = None) -> DataFrame:
    """Every project with planned and counted units; ``project_id`` gives a single project's row."""
    g = _status_counts(units.filter(F.col("project_id").isNotNull()))
    p = _project_filter(projects, project_id, "id")
    j = p.select("id", "name", F.col("total_units").alias("planned_units")).join(
        g.withColumnRenamed("project_id", "id"), "id", "left")
    return (j.select("id", "name", "planned_units",
                     *[F.coalesce(F.col(a), F.lit(0)).cast("bigint").alias(b)
                       for a, b in (("total", "total_units"), ("sold", "sold"), ("reserved", "reserved"),
                                    ("available", "available"))])
            .orderBy("id"))


def unit_type_matrix(units: DataFrame) -> DataFrame:
    """Unit counts by type and status, with an overall row from the same pass (rollup)."""
    s = F.col("status")
    g = units.rollup("unit_type").agg(
        F.grouping_id().alias("_gid"), F.count("*").alias("total"), F.count_if(s == "sold").alias("sold"),
        F.count_if(s == "reserved").alias("reserved"), F.count_if(s == "available").alias("available"))
    return g.select("unit_type", (F.col("_gid") == 1).alias("is_total"), "total", "sold", "reserved",
                    "available").orderBy("is_total", "unit_type")


def lead_status_distribution(leads: DataFrame) -> DataFrame:
    g = leads.groupBy("status").agg(F.count("*").alias("leads"))
    everything = Window.partitionBy()
    return (g.select("status", "leads",
                     ratio("leads", F.sum("leads").over(everything), 1, times=100).alias("pct_of_all"),
                     F.round(F.try_divide(F.col("leads").cast("decimal(20,0)") * 100,
                                          F.max("leads").over(everything)), 0).cast("int").alias("pct_of_largest"))
            .orderBy(F.desc("leads"), F.asc_nulls_first("status")))


def conversion_by_project(leads: DataFrame, projects: DataFrame) -> DataFrame:
    """Converted share per project name and overall, in one pass with a rollup.

    Leads without a known project fall in the detail group of a NULL name,
    which is dropped; they still count in the overall row.
    """
    names = F.broadcast(projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name")))
    j = leads.select("project_id", "status").join(names, "project_id", "left")
    g = j.rollup("project_name").agg(F.grouping_id().alias("_gid"), F.count("*").alias("leads"),
                                     F.count_if(F.col("status") == "converted").alias("converted"))
    g = g.filter((F.col("_gid") == 1) | F.col("project_name").isNotNull())
    return g.select("project_name", (F.col("_gid") == 1).alias("is_overall"), "leads", "converted",
                    (F.col("converted") / F.col("leads")).alias("conversion_share"))


def agent_results(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Leads, conversions, contacts and contact outcomes per sales agent; unnamed work is one row."""
    def agent(c: str):
        return F.nullif(F.trim(F.col(c)), F.lit("")).alias("agent")

    assigned = leads.groupBy(agent("assigned_to")).agg(
        F.count("*").alias("leads_assigned"), F.count_if(F.col("status") == "converted").alias("leads_converted"))
    work = interactions.select(agent("agent_name"), "lead_id", "outcome")
    reached = work.groupBy("agent").agg(F.count_distinct("lead_id").alias("leads_contacted"))
    ended = (work.groupBy("agent", "outcome").agg(F.count("*").alias("contacts")).groupBy("agent")
             .agg(F.sum("contacts").alias("contacts"),
                  F.array_sort(F.collect_list(F.when(F.col("outcome").isNotNull(), F.struct("outcome", "contacts"))))
                  .alias("outcomes")))
    counts = ("leads_assigned", "leads_converted", "contacts", "leads_contacted")
    rows = (assigned.unionByName(reached, allowMissingColumns=True).unionByName(ended, allowMissingColumns=True)
            .groupBy("agent").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
                                  F.flatten(F.collect_list("outcomes")).alias("outcomes")))
    return rows.select("agent", "leads_assigned", "leads_converted",
                       F.coalesce(ratio("leads_converted", "leads_assigned", 1, times=100), F.lit(0.0))
                       .alias("conversion_rate_pct"), "contacts", "leads_contacted", "outcomes")
