"""Exact round trips: the prediction log parses back to the scores, the conformed mart to the mart."""

from __future__ import annotations

import json
from decimal import Decimal

from hospiq.plans import features, hotel
from hospiq.plans.common import kpi_mart


def test_prediction_log_parses_back(spark, sf001):
    log = {r.lead_id: r for r in features.log_predictions(spark, sf001).collect()}
    feats = {r.lead_id: r for r in features.lead_activity_features(spark, sf001).collect()}
    scores = {r.lead_id: r for r in features.score_leads_by_rules(spark, sf001).collect()}
    assert set(log) == set(scores)
    for lead_id, r in log.items():
        inputs, out = json.loads(r.input_data), json.loads(r.prediction)
        f = feats[lead_id]
        assert inputs == {"lead_id": lead_id, "source_channel": f.source_channel, "interest_level": f.interest_level,
                          "n_interactions": f.n_interactions, "n_visits": f.n_visits}
        assert out == {"score": scores[lead_id].score, "action": scores[lead_id].action}
        assert r.confidence == Decimal(str(scores[lead_id].score / 100)).quantize(Decimal("0.0001"))
        assert r.model_name == "lead_rules"


def test_conformed_mart_round_trip(spark, sf001):
    conformed = {r.kpi_date: r for r in hotel.conform_daily_kpis(spark, sf001).collect()}
    mart = {r.kpi_date: r for r in kpi_mart(spark, sf001).collect()}
    assert set(conformed) == set(mart)
    for d, m in mart.items():
        c = conformed[d]
        assert (c.total_rooms, c.occupied_rooms) == (m.total_rooms, m.occupied_rooms)
        assert float(c.adr) == m.adr and float(c.occupancy_rate) == m.occupancy_rate
        assert float(c.total_revenue) == m.total_revenue and c.created_at is not None
    assert len({c.id for c in conformed.values()}) == len(conformed)
    again = {r.kpi_date: r.id for r in hotel.conform_daily_kpis(spark, sf001).collect()}
    assert again == {d: c.id for d, c in conformed.items()}
