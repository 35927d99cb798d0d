"""Real-estate jobs: contracts, funnel, sources and unit inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospiq.operators import offers, realestate
from hospiq.plans.common import tables
from hospiq.sources.tables import interactions


def contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale contracts built from converted leads and sold or reserved units of their project."""
    t = tables(spark, data_dir)
    return realestate.price_contracts(t.leads, t.units)


def price_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale contracts of converted leads with their discount and final price."""
    return contracts(spark, data_dir)


def contract_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, count, mean price and mean discount of live contracts per project."""
    t = tables(spark, data_dir)
    return realestate.contract_revenue(contracts(spark, data_dir), t.units, t.projects)


def contract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row totals of live contracts."""
    return realestate.contract_totals(contracts(spark, data_dir))


def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-stage lead funnel with rates against all leads, lost leads and overall conversion."""
    t = tables(spark, data_dir)
    return realestate.lead_funnel(t.leads, t.interactions)


def lead_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and conversions per source channel, best converting first."""
    return realestate.lead_sources(tables(spark, data_dir).leads)


def unit_status_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per project, unit type and status with mean list price and area."""
    t = tables(spark, data_dir)
    return realestate.unit_status_detail(t.units, t.projects)


def unit_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project with units: total, available, reserved, sold and percent sold."""
    t = tables(spark, data_dir)
    return realestate.unit_status_summary(t.units, t.projects)


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every development project with location, type, planned size, status and dates."""
    return realestate.project_catalog(tables(spark, data_dir).projects)


def project_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project with planned units and counted units by status."""
    t = tables(spark, data_dir)
    return realestate.project_inventory(t.projects, t.units)


def unit_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit counts by type and status with an overall row."""
    return realestate.unit_type_matrix(tables(spark, data_dir).units)


def lead_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per status with percent of all and of the largest status."""
    return realestate.lead_status_distribution(tables(spark, data_dir).leads)


def conversion_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted share of leads per project name and overall."""
    t = tables(spark, data_dir)
    return realestate.conversion_by_project(t.leads, t.projects)


def project_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One project's row of the inventory (project 1)."""
    t = tables(spark, data_dir)
    return realestate.project_inventory(t.projects, t.units, project_id=1)


def agent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, conversions, contacts and contact outcomes per sales agent."""
    t = tables(spark, data_dir)
    return realestate.agent_results(t.leads, interactions(t))


def offer_units_to_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available units that meet each open lead's wishes, with the five cheapest to offer."""
    t = tables(spark, data_dir)
    return offers.offer_units(t.leads, t.units)
