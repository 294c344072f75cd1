"""The report of four days, worked out by hand: every column on every day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adyield.config import RunParams
from adyield.operators.report import REPORT_COLUMNS, REPORT_SCHEMA
from adyield.plans.build import build_report
from fixtures import shop_week_insights, shop_week_orders

PARAMS = RunParams(start_date=dt.date(2025, 2, 10), as_of=dt.date(2025, 2, 14))

#: spend, revenue, orders, new customers, ROAS, CAC, both over seven days, clicks, impressions, orders with a code, guests' orders
FIGURES = {
    # Anna has bought before, Berta is new: 99.99 + 55.01 for 62.50 + 10.
    "2025-02-10": ("72.50", "155.00", 2, 1, "2.137931034", "72.5", "2.137931034", "72.5", 35, 1100, 1, 0),
    "2025-02-11": ("0.00", "0.00", 0, 0, None, None, "2.137931034", "72.5", 0, 0, 0, 0),
    # The guest's order of 23:10 UTC is of this day in Berlin, and Carl is new.
    "2025-02-12": ("25.00", "70.00", 3, 1, "2.8", "25", "2.307692308", "48.75", 9, 400, 1, 1),
    "2025-02-13": ("8.00", "0.00", 0, 0, "0", None, "2.132701422", "52.75", 4, 150, 0, 0),
}


def test_every_figure(spark):
    report = build_report(spark, shop_week_orders(spark), shop_week_insights(spark), PARAMS).report
    got = {r["report_date"].isoformat(): tuple(r)[1:] for r in report.collect()}
    assert got == {day: tuple(Decimal(v) if isinstance(v, str) else v for v in row) for day, row in FIGURES.items()}
    assert tuple(report.columns) == REPORT_COLUMNS
    assert [f.dataType for f in report.schema.fields] == [f.dataType for f in REPORT_SCHEMA.fields]
