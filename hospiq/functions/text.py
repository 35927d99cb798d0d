"""Keyword rules for chat questions, as column expressions.

Matching is by substring on the lower-cased text and is accent-sensitive; the
first rule that hits wins.  Rules are data, so callers can pass their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intent rules of the KPI chat, in order: intent and its keywords.
INTENT_RULES: list[tuple[str, list[str]]] = [
    ("hotel_occupancy", ["ocupación", "ocupacion", "ocupado", "hotel", "habitaciones", "huespedes"]),
    ("hotel_adr", ["adr", "tarifa promedio", "precio por noche", "tarifa diaria"]),
    ("hotel_revenue", ["ingresos hotel", "revenue hotel", "facturacion hotel"]),
    ("hotel_forecast", ["forecast hotel", "prediccion hotel", "pronóstico hotel", "ocupación futura",
                        "proximos dias"]),
    ("restaurant_sales", ["ventas restaurante", "restaurante", "cena", "almuerzo", "desayuno", "bar"]),
    ("realestate_units", ["unidades", "departamentos", "disponibles", "vendidas", "inmobiliaria", "proyecto"]),
    ("realestate_funnel", ["leads", "funnel", "conversión", "clientes inmobiliaria"]),
    ("help", ["ayuda", "help", "que puedes", "comandos", "preguntar"]),
]

# Relative period phrases, in order: keywords, days back to the start, days back to the end.
PERIOD_RULES: list[tuple[list[str], int, int]] = [
    (["hoy", "today"], 0, 0),
    (["ayer", "yesterday"], 1, 1),
    (["último mes", "ultimo mes", "last month"], 30, 0),
    (["última semana", "ultima semana", "last week", "últimos 7"], 7, 0),
]
DEFAULT_PERIOD = (30, 0)

# Report routing: domain keywords, then topic keywords within the domain.
HOTEL_WORDS = ["hotel", "ocupación", "habitación", "adr", "revpar"]
HOTEL_TODAY = ["hoy", "actual"]
HOTEL_FORECAST = ["forecast", "predicción", "próximos", "futuro"]
HOTEL_MONTH = ["mes", "mensual"]
HOTEL_YEAR = ["resumen", "promedio", "año", "anual"]
RESTAURANT_WORDS = ["restaurante", "comida", "ventas", "menú", "cubierto"]
RESTAURANT_TOP = ["producto", "más vendido", "popular", "top"]
REALESTATE_WORDS = ["inmobiliaria", "unidad", "departamento", "lead", "contrato", "venta"]
REALESTATE_FUNNEL = ["funnel", "etapa", "estado de leads"]
REALESTATE_UNITS = ["disponible", "inventario"]


def normalized_text(c: str = "message") -> Column:
    return F.lower(F.col(c))


def contains_any(text: Column, words: Sequence[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def first_match(text: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str = "unknown") -> Column:
    """The name of the first rule whose keyword occurs in ``text``."""
    out = None
    for name, words in rules:
        cond = contains_any(text, words)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)
