"""The mornings' decisions, against one full report per morning from the rows loaded by then."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from adyield.config import RunParams
from adyield.operators import alerts
from adyield.plans import mornings
from adyield.plans.build import build_report
from fixtures import RAW_INSIGHTS, RAW_ORDERS

PARAMS = RunParams(start_date=dt.date(2025, 3, 25), as_of=dt.date(2025, 3, 31))


def _raw(spark, seed):
    """Made-up orders and ad figures that are edited, moved, handed to customers and loaded late."""
    rng = random.Random(seed)
    begin = dt.datetime(2025, 3, 20)
    orders, insights = [], []
    for number in range(250):
        created = begin + dt.timedelta(hours=rng.uniform(0, 24 * 17))
        customer, price = rng.choice([None, *range(90)]), rng.choice([10.0, 25.5, 60.0, None])
        loaded = created + dt.timedelta(hours=rng.uniform(0, 60))
        for _ in range(rng.choice([1, 1, 2, 3])):
            orders.append((str(number), None if customer is None else str(customer), created, price, None, f"{loaded.replace(tzinfo=dt.timezone.utc).timestamp():.3f}"))
            loaded += dt.timedelta(hours=rng.choice([0, 10, 24, 70]))
            change = rng.random()
            customer = rng.randrange(90) if change < 0.4 else customer
            created = created + dt.timedelta(days=rng.choice([-2, 1])) if change > 0.8 else created
            price = rng.choice([5.0, 80.0])
    for day in range(17):
        for campaign in "ab":
            for delay in rng.sample([6, 27, 29, 55, 120], rng.randint(0, 3)):
                loaded = begin + dt.timedelta(days=day, hours=delay)
                insights.append((begin.date() + dt.timedelta(days=day), campaign, rng.choice([0.0, 40.0, 90.0]), 1, 1, str(int(loaded.replace(tzinfo=dt.timezone.utc).timestamp()))))
    return spark.createDataFrame(orders, RAW_ORDERS), spark.createDataFrame(insights, RAW_INSIGHTS)


def test_mornings_equal_one_report_per_morning(spark):
    orders, insights = (df.cache() for df in _raw(spark, 11))
    got = {r["run_date"]: r for r in mornings.morning_decisions(spark, orders, insights, PARAMS).collect()}
    assert len(got) == 6
    changed = 0
    for offset in range(1, 7):
        run_day = PARAMS.start_date + dt.timedelta(days=offset)
        sent = dt.datetime.combine(run_day, dt.time(6, 30), ZoneInfo("Europe/Berlin"))
        loaded = F.col("_dlt_load_id").cast("decimal(20,6)") < F.lit(int(sent.timestamp()))
        then = PARAMS.with_(as_of=run_day)
        report = build_report(spark, orders.where(loaded), insights.where(loaded), then).report
        yesterday = alerts.expected_days(spark, then.yesterday(), then.yesterday())
        expected = alerts.classify_days(yesterday, report, then.threshold).first()
        row = got[run_day]
        assert {c: row[c] for c in expected.asDict()} == expected.asDict(), run_day
        assert row["sent_at"] == sent.astimezone(dt.timezone.utc).replace(tzinfo=None)
        changed += expected["new_customers"] > 0
    assert changed > 2


def test_false_alarm_and_missed_alert_by_hand(spark):
    stamp = lambda day, hour: str(int(dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc).timestamp()))
    day = lambda n: dt.date(2025, 3, n)
    # The 25th: half of the revenue came later (false alarm). The 26th: spend was corrected upwards (missed).
    orders = [
        ("1", "a", dt.datetime(2025, 3, 25, 9), 100.0, None, stamp(26, 4)),
        ("2", "b", dt.datetime(2025, 3, 25, 10), 100.0, None, stamp(28, 4)),
        ("3", "a", dt.datetime(2025, 3, 26, 9), 200.0, None, stamp(27, 4)),
    ]
    insights = [(day(25), "k", 100.0, 1, 1, stamp(26, 4)), (day(26), "k", 100.0, 1, 1, stamp(27, 4)), (day(26), "k", 160.0, 1, 1, stamp(29, 4))]
    raw = spark.createDataFrame(orders, RAW_ORDERS), spark.createDataFrame(insights, RAW_INSIGHTS)
    params = PARAMS.with_(as_of=day(28))
    expected = alerts.expected_days(spark, params.start_date, params.yesterday())
    current = alerts.classify_days(expected, build_report(spark, *raw, params).report, params.threshold)
    found = mornings.changed_decisions(mornings.morning_decisions(spark, *raw, params), current).orderBy("report_date").collect()
    assert [(r[0], r[1], r[2], float(r[3]), float(r[4])) for r in found] == [
        (day(25), "roas_alert", "no_action", 1.0, 2.0),
        (day(26), "no_action", "roas_alert", 2.0, 1.25),
    ]
