"""Bulk chat answers against a brute-force computation over the collected marts."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hospiq.operators import questions, realestate
from hospiq.operators.marts import daily_kpis, daily_sales
from hospiq.sources.tables import Tables, bills, current_stays, interactions, messages

DAY = dt.timedelta(days=1)


def _r(x, places):
    return float(Decimal(str(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _mean(values, places):
    total = sum(Decimal(str(v)) for v in values)
    return float((total / len(values)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_answers_match_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    kpis = daily_kpis(current_stays(t), t.rooms, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    sales = daily_sales(bills(t))
    units = realestate.unit_status_summary(t.units, t.projects)
    funnel = realestate.lead_funnel(t.leads, interactions(t))
    got = {(r.message_id, r.subject, r.metric): r.value
           for r in questions.answer_messages(messages(t), kpis, sales, units, funnel).collect()}

    k = {r.kpi_date: r for r in kpis.collect()}
    s = {}
    for r in sales.collect():
        s.setdefault(r.sale_date, []).append(r)
    unit_rows = units.collect()
    funnel_rows = funnel.collect()
    tags = {r.message_id: r.intent for r in questions.tag_intents(messages(t)).collect()}
    want = {}
    for p in questions.extract_periods(messages(t)).collect():
        intent, m = tags[p.message_id], p.message_id
        if intent == "hotel_occupancy":
            days = [k[d] for d in (p.start_date + i * DAY for i in range((p.end_date - p.start_date).days + 1)) if d in k]
            if days:
                occ = [x.occupancy_rate for x in days]
                want.update({(m, "hotel", "avg_occupancy"): _mean(occ, 1), (m, "hotel", "max_occupancy"): _r(max(occ), 1),
                             (m, "hotel", "min_occupancy"): _r(min(occ), 1), (m, "hotel", "days"): float(len(days))})
        elif intent in ("hotel_adr", "hotel_revenue"):
            days = [k[p.as_of - i * DAY] for i in range(1, 31) if p.as_of - i * DAY in k]
            if days:
                if intent == "hotel_adr":
                    want[(m, "hotel", "adr")] = _mean([x.adr for x in days], 2)
                    want[(m, "hotel", "revpar")] = _mean([x.revpar for x in days], 2)
                else:
                    want[(m, "hotel", "revenue")] = _r(sum(Decimal(str(x.total_revenue)) for x in days), 2)
        elif intent == "hotel_forecast":
            for i in range(7):
                d = p.as_of + i * DAY
                pct = min(max(70 + (12 if d.weekday() >= 5 else 0) + (8 if d.month in (12, 1, 2) else 0), 35), 97)
                want[(m, d.isoformat(), "predicted_occupancy_pct")] = float(pct)
        elif intent == "restaurant_sales":
            rows = [r for i in range(1, 31) for r in s.get(p.as_of - i * DAY, [])]
            if rows:
                want.update({(m, "restaurant", "total_revenue"): _r(sum(Decimal(str(r.total_revenue)) for r in rows), 2),
                             (m, "restaurant", "total_tickets"): float(sum(r.total_tickets for r in rows)),
                             (m, "restaurant", "total_covers"): float(sum(r.total_covers for r in rows)),
                             (m, "restaurant", "avg_ticket"): _mean([r.avg_ticket for r in rows], 2)})
        elif intent == "realestate_units":
            for u in unit_rows:
                for metric in ("total", "available", "reserved", "sold"):
                    want[(m, u.project_name, metric)] = float(u[metric])
        elif intent == "realestate_funnel":
            for f in funnel_rows:
                want[(m, f.stage, "lead_count")] = float(f.lead_count)
    assert got == want
