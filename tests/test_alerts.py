"""Alert decisions, message texts and the morning job over a stored report."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from adyield.config import RunParams
from adyield.functions.columns import format_eur, format_number_de
from adyield.operators import alerts
from adyield.operators.report import REPORT_SCHEMA
from adyield.plans.refresh import daily_roas_alert
from adyield.sources import store
from fixtures import alert_rows

FIRST, DAY = dt.date(2025, 5, 1), dt.date(2025, 5, 8)

#: Per day: spend, revenue, orders, new customers, ROAS, CAC, and the action at a threshold of 1.8.
DAYS = [
    (0, 95, 4, 1, None, 0, "no_action"),
    (0, 0, 0, 0, None, None, "no_action"),
    (64, 0, 0, 0, 0, None, "data_warning"),
    (64, 0, 2, 1, 0, 64, "roas_alert"),
    (50, 89.99, 3, 2, "1.7998", 25, "roas_alert"),
    (50, 90, 3, 0, "1.8", None, "no_action"),
    (-5, 0, 0, 0, 0, None, "roas_alert"),
]


def _classified(spark, threshold=1.8):
    rows = [(FIRST + dt.timedelta(days=k), *day[:-1]) for k, day in enumerate(DAYS)]
    return alerts.classify_days(alerts.expected_days(spark, FIRST, DAY), alert_rows(spark, rows), threshold)


def test_decisions_of_a_week_and_a_missing_day(spark):
    got = [r["action"] for r in _classified(spark).orderBy("report_date").collect()]
    assert got == [day[-1] for day in DAYS] + ["missing_data"]


def test_messages_of_the_same_days(spark):
    got = {r["report_date"].day: r for r in alerts.route_alerts(_classified(spark), 1.8, "figures").collect()}
    assert sorted(got) == [3, 4, 5, 7, 8]
    assert got[5]["text"] == "ROAS-Warnung: 1,80 am 2025-05-05"
    payload = json.loads(got[5]["payload"])
    header, section, context = payload["blocks"]
    assert payload["text"] == got[5]["text"] and header["text"]["text"] == "ROAS unter der Schwelle"
    assert [f["text"] for f in section["fields"]] == [
        "*Datum*\n2025-05-05",
        "*Blended ROAS*\n1,80 (Schwelle 1,8)",
        "*Meta-Spend*\n50,00 €",
        "*Umsatz*\n89,99 €",
        "*Neukunden*\n2",
        "*CAC*\n25,00 €",
    ]
    assert {f["type"] for f in section["fields"]} == {"mrkdwn"} and len(context["elements"]) == 1
    assert set(section) == {"type", "fields"} and set(header) == {"type", "text"}
    assert "Am 2025-05-03 gab es Meta-Spend von 64,00 €, aber keine einzige Bestellung" in got[3]["text"]
    assert "keine Zeile in figures." in got[8]["text"]
    assert all(json.loads(got[day]["payload"]) == {"text": got[day]["text"]} for day in (3, 8))


@pytest.mark.parametrize(
    "value,expected",
    [(0.125, "0,12"), (2.675, "2,67"), (1234567.5, "1.234.567,50"), (-1234.5, "-1.234,50"), (None, None)],
)
def test_german_numbers(spark, value, expected):
    row = spark.createDataFrame([(value,)], "v double").select(format_number_de(F.col("v")).alias("s")).first()
    assert row["s"] == expected


def test_euro_text(spark):
    rows = spark.createDataFrame([(1234.5,), (None,)], "v double").select(format_eur(F.col("v")).alias("s")).collect()
    assert [r["s"] for r in rows] == ["1.234,50 €", "–"]


@pytest.mark.parametrize("day", range(1, 9))
def test_morning_job(spark, tmp_path, day):
    report_location, outbox = str(tmp_path / "report"), str(tmp_path / "outbox")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields if f.name not in alerts.ALERT_INPUT_COLUMNS]
    store.write_report(_classified(spark).where("action <> 'missing_data'").drop("action").select("*", *missing), report_location)
    params = RunParams(as_of=dt.date(2025, 5, day + 1), threshold=1.8)
    expected = [*(row[-1] for row in DAYS), "missing_data"][day - 1]
    for _ in range(2):
        # A rerun for the same run day replaces the entry instead of adding one.
        got = daily_roas_alert(spark, params, report_location, outbox).collect()
        stored = store.read_outbox(spark, outbox)
        if expected == "no_action":
            assert got == [] and stored is None
        else:
            assert [(r["action"], r["report_date"].day) for r in got] == [(expected, day)]
            assert [r["as_of"] for r in stored.collect()] == [params.as_of.isoformat()]
