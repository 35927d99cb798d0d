"""Conform a DataFrame to a table's declared shape.

Present columns are cast to their declared types (an explicit NULL stays
NULL); omitted columns take the table's declared default, or NULL; a missing
``id`` is derived from a hash of the natural key, so reloading the same rows
yields the same ids.  Defaults that mean "the load time" take the load time
passed by the caller, which keeps loads reproducible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from hospiq.sources.schemas import SCHEMAS

LOAD_TIME = object()

# Declared defaults of the source tables (LOAD_TIME stands for the load time).
DEFAULTS: dict[str, dict[str, object]] = {
    "room_types": {"capacity": 2, "amenities": [], "created_at": LOAD_TIME},
    "rooms": {"status": "available", "created_at": LOAD_TIME},
    "guests": {"loyalty_tier": "standard", "total_stays": 0, "created_at": LOAD_TIME},
    "reservations": {"adults": 2, "children": 0, "status": "confirmed", "created_at": LOAD_TIME,
                     "updated_at": LOAD_TIME},
    "menu_items": {"active": True, "created_at": LOAD_TIME},
    "sales_tickets": {"covers": 1, "tax_amount": 0, "tip_amount": 0, "created_at": LOAD_TIME},
    "ticket_lines": {"quantity": 1},
    "projects": {"status": "presale", "amenities": [], "created_at": LOAD_TIME},
    "units": {"status": "available", "bedrooms": 0, "bathrooms": 1, "parking_spots": 1, "created_at": LOAD_TIME},
    "leads": {"interest_level": "warm", "status": "new", "created_at": LOAD_TIME, "updated_at": LOAD_TIME},
    "interactions": {"created_at": LOAD_TIME},
    "chat_messages": {},
    "daily_kpis": {"created_at": LOAD_TIME},
    "daily_sales_summary": {"total_tickets": 0, "total_covers": 0, "total_revenue": 0},
}


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Stored marts in the shape of the source schema.
MART_SCHEMAS: dict[str, StructType] = {
    "daily_kpis": _struct(("id", LongType()), ("kpi_date", DateType()), ("total_rooms", IntegerType()),
                          ("occupied_rooms", IntegerType()), ("occupancy_rate", DecimalType(5, 2)),
                          ("adr", DecimalType(10, 2)), ("revpar", DecimalType(10, 2)),
                          ("total_revenue", DecimalType(12, 2)), ("adr_vs_lw", DecimalType(6, 2)),
                          ("occ_vs_lw", DecimalType(6, 2)), ("created_at", TimestampType())),
    "daily_sales_summary": _struct(("id", LongType()), ("sale_date", DateType()), ("service_type", StringType()),
                                   ("total_tickets", IntegerType()), ("total_covers", IntegerType()),
                                   ("total_revenue", DecimalType(12, 2)), ("avg_ticket", DecimalType(10, 2))),
}


def conform_table(df: DataFrame, name: str, load_time: dt.datetime,
                  natural_key: Sequence[str] | None = None) -> DataFrame:
    """``df`` in the declared column order and types of table ``name``, defaults filled."""
    schema = SCHEMAS.get(name) or MART_SCHEMAS.get(name)
    if schema is None:
        raise ValueError(f"unknown table {name!r}")
    defaults = DEFAULTS.get(name, {})
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.col(field.name)
        elif field.name == "id" and natural_key:
            value = F.xxhash64(*natural_key)
        elif field.name in defaults:
            d = defaults[field.name]
            value = F.lit(load_time) if d is LOAD_TIME else (F.array() if d == [] else F.lit(d))
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
