"""Declared schemas of the domain tables.

Raw extracts are always read with these schemas, never inferred, so a file
with a drifting type fails loudly at the scan instead of deep inside a job.
Money is ``decimal(p,2)``, ids are ``bigint``, times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T, B = StringType(), LongType(), IntegerType(), DateType(), TimestampType(), BooleanType()


def money(precision: int = 10) -> DecimalType:
    return DecimalType(precision, 2)


SCHEMAS: dict[str, StructType] = {
    "room_types": _schema(("id", L), ("code", S), ("name", S), ("capacity", I), ("base_rate", money()),
                          ("description", S), ("amenities", ArrayType(S)), ("created_at", T)),
    "rooms": _schema(("id", L), ("hotel_code", S), ("room_number", S), ("room_type_id", L), ("floor", I),
                     ("status", S), ("notes", S), ("created_at", T)),
    "guests": _schema(("id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
                      ("country_code", S), ("nationality", S), ("document_type", S), ("document_number", S),
                      ("loyalty_tier", S), ("total_stays", I), ("created_at", T)),
    "reservations": _schema(("id", L), ("reservation_code", S), ("guest_id", L), ("room_id", L),
                            ("checkin_date", D), ("checkout_date", D), ("adults", I), ("children", I),
                            ("channel", S), ("trip_purpose", S), ("rate_per_night", money()),
                            ("total_amount", money(12)), ("status", S), ("special_requests", S),
                            ("created_at", T), ("updated_at", T)),
    "menu_items": _schema(("id", L), ("category_id", L), ("name", S), ("description", S),
                          ("sale_price", money()), ("cost_price", money()), ("service_type", S),
                          ("active", B), ("created_at", T)),
    "sales_tickets": _schema(("id", L), ("ticket_number", S), ("sale_datetime", T), ("service_type", S),
                             ("table_number", S), ("covers", I), ("subtotal", money()), ("tax_amount", money()),
                             ("tip_amount", money()), ("total_amount", money()), ("payment_method", S),
                             ("guest_id", L), ("created_at", T)),
    "ticket_lines": _schema(("id", L), ("ticket_id", L), ("menu_item_id", L), ("quantity", I),
                            ("unit_price", money()), ("total_price", money())),
    "projects": _schema(("id", L), ("name", S), ("city", S), ("zone", S), ("project_type", S),
                        ("total_units", I), ("start_date", D), ("delivery_date", D), ("status", S),
                        ("description", S), ("amenities", ArrayType(S)), ("created_at", T)),
    "units": _schema(("id", L), ("project_id", L), ("unit_code", S), ("unit_type", S), ("floor", I),
                     ("area_sqm", DecimalType(8, 2)), ("list_price", money(14)), ("status", S),
                     ("bedrooms", I), ("bathrooms", DecimalType(3, 1)), ("parking_spots", I), ("notes", S),
                     ("created_at", T)),
    "leads": _schema(("id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
                     ("source_channel", S), ("interest_level", S), ("project_id", L),
                     ("unit_type_interest", S), ("budget_min", money(14)), ("budget_max", money(14)),
                     ("status", S), ("assigned_to", S), ("created_at", T), ("updated_at", T)),
    "interactions": _schema(("id", L), ("lead_id", L), ("interaction_type", S), ("interaction_date", T),
                            ("duration_minutes", I), ("notes", S), ("outcome", S), ("agent_name", S),
                            ("created_at", T)),
    "chat_messages": _schema(("message_id", L), ("session_id", S), ("message", S), ("sent_at", T)),
}

# Columns that the source schema declares NOT NULL, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "room_types": ("base_rate", "capacity", "code", "id", "name"),
    "rooms": ("floor", "hotel_code", "id", "room_number"),
    "guests": ("country_code", "first_name", "id", "last_name"),
    "reservations": ("adults", "channel", "checkin_date", "checkout_date", "id", "rate_per_night",
                     "reservation_code", "total_amount"),
    "menu_items": ("cost_price", "id", "name", "sale_price", "service_type"),
    "sales_tickets": ("id", "sale_datetime", "service_type", "subtotal", "tax_amount", "ticket_number",
                      "total_amount"),
    "ticket_lines": ("id", "quantity", "total_price", "unit_price"),
    "projects": ("city", "id", "name", "project_type", "total_units"),
    "units": ("area_sqm", "id", "list_price", "unit_code", "unit_type"),
    "leads": ("first_name", "id", "last_name", "source_channel"),
    "interactions": ("id", "interaction_date", "interaction_type"),
    "chat_messages": ("message", "message_id", "sent_at"),
}

# Primary key of each table: its first column.
PRIMARY_KEY: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# UNIQUE rules besides the primary key, compared exactly as stored.
UNIQUE: tuple[tuple[str, str], ...] = (
    ("room_types", "code"),
    ("rooms", "room_number"),
    ("guests", "email"),
    ("reservations", "reservation_code"),
    ("sales_tickets", "ticket_number"),
)

# Foreign keys as (child table, child column, parent table); the parent column is the parent's id.
# menu_items.category_id has no category table to point to, so it carries no rule.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("rooms", "room_type_id", "room_types"),
    ("reservations", "guest_id", "guests"),
    ("reservations", "room_id", "rooms"),
    ("sales_tickets", "guest_id", "guests"),
    ("ticket_lines", "ticket_id", "sales_tickets"),
    ("ticket_lines", "menu_item_id", "menu_items"),
    ("units", "project_id", "projects"),
    ("leads", "project_id", "projects"),
    ("interactions", "lead_id", "leads"),
)
