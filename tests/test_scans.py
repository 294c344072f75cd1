"""Scans of the raw tables fail before any work when a column is missing."""

from __future__ import annotations

import pytest

from adyield.sources import tables
from fixtures import shop_week_insights, shop_week_orders


@pytest.mark.parametrize(
    ("scan", "rows", "columns"),
    [(tables.scan_orders, shop_week_orders, tables.ORDER_COLUMNS), (tables.scan_ad_insights, shop_week_insights, tables.INSIGHT_COLUMNS)],
)
def test_missing_columns_are_named(spark, scan, rows, columns):
    raw = rows(spark)
    assert tuple(scan(raw.selectExpr("1 as extra", "*")).columns) == columns
    for column in columns:
        with pytest.raises(tables.MissingColumnsError, match=column):
            scan(raw.drop(column))
