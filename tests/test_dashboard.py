"""Figures derived from the page cube equal the figures computed from fulfillment rows."""

import datetime as dt
import json

import pytest

from supplyline.operators import filters, marts, metrics
from supplyline.plans import dashboard
from supplyline.plans.models import Models

FILTERS = [
    {},
    {"start": dt.date(2023, 3, 1), "end": dt.date(2023, 5, 31), "statuses": ["late", "not_delivered"]},
    {"statuses": ["on_time"]},
    {"start": dt.date(2019, 1, 1), "end": dt.date(2019, 12, 31)},
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("flt", FILTERS)
def test_cube_figures_equal_direct_figures(spark, odd, flt):
    m = Models(spark, odd)
    figs = dashboard.dashboard_figures(m.fulfillment, m.signals, **flt)
    filtered = filters.filter_orders(m.fulfillment, **flt)
    delays = marts.late_rows(m.fulfillment)
    assert _rows(figs["kpis"]) == _rows(metrics.kpi_summary(filtered, delays, m.signals))
    assert _rows(figs["weekly_volume"]) == _rows(metrics.weekly_order_volume(filtered))
    assert _rows(figs["delivery_breakdown"]) == _rows(metrics.delivery_breakdown(filtered))
    assert _rows(figs["monthly_on_time_rate"]) == _rows(metrics.monthly_on_time_rate(filtered))
    assert _rows(figs["delay_severity"]) == _rows(metrics.delay_severity(delays))
    assert _rows(figs["date_bounds"]) == _rows(metrics.order_date_bounds(m.fulfillment))


def test_empty_selection_gives_no_figures(spark, odd):
    m = Models(spark, odd)
    figs = dashboard.dashboard_figures(m.fulfillment, m.signals, dt.date(2019, 1, 1), dt.date(2019, 1, 31))
    assert dashboard.figures_long(figs, figs["kpis"]).count() == 0


def test_long_form_holds_every_figure(spark, odd):
    m = Models(spark, odd)
    figs = dashboard.dashboard_figures(m.fulfillment, m.signals, **FILTERS[1])
    rows = dashboard.figures_long(figs, figs["kpis"]).collect()
    values = {(r["figure"], r["label"], r["series"]): r["value"] for r in rows if r["figure"] != "preview"}
    assert {r["figure"] for r in rows} == {"kpi" if name == "kpis" else name for name in figs}
    kpis = figs["kpis"].first().asDict()
    assert all(values["kpi", c, None] == float(kpis[c]) for c in ("total_orders", "late_pct", "avg_fraud_rate"))
    for r in figs["weekly_volume"].collect():
        assert values["weekly_volume", str(r["week_ending"]), r["delivery_status"]] == r["row_count"]
    bounds = figs["date_bounds"].first()
    details = {r["label"]: r["detail"] for r in rows if r["figure"] == "date_bounds"}
    assert details == {c: str(bounds[c]) for c in figs["date_bounds"].columns}
    shown = [json.loads(r["detail"]) for r in rows if r["figure"] == "preview"]
    assert sorted(r["order_id"] for r in shown) == sorted(r["order_id"] for r in figs["preview"].collect())
