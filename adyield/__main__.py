"""Run a ready-made job over a folder of raw tables.

    python -m adyield daily_report /data/raw --as-of 2026-07-02 --show 20
    spark-submit --py-files adyield.zip adyield/__main__.py checked_daily_refresh /data/raw --now 2026-07-02T05:45:00Z

Without ``--as-of`` and ``--now``, a run is about today. Run parameters can also come from ``--conf adyield.<name>=<value>`` session settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from adyield import jobs
from adyield.config import RunParams

OPTIONS = ("start_date", "as_of", "now", "tz", "threshold", "window_days", "report_table", "store_dir")


def run_today(spark: SparkSession) -> None:
    """Let a run that names no day or instant take today's and the present one."""
    settings = {name: spark.conf.get(f"adyield.{name}", None) for name in ("as_of", "now", "tz", "alert_days_to")}
    today = RunParams(tz=settings["tz"] or RunParams.tz)
    if not settings["as_of"]:
        spark.conf.set("adyield.as_of", today.resolved_as_of().isoformat())
    if not settings["now"]:
        spark.conf.set("adyield.now", today.resolved_now().isoformat())
    if not settings["alert_days_to"]:
        spark.conf.set("adyield.alert_days_to", spark.conf.get("adyield.as_of"))


def main(argv: list[str] | None = None) -> int:
    names = sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_") and n != "params"
    )
    parser = argparse.ArgumentParser(prog="adyield", description="Run an adyield job over a folder of raw tables.")
    parser.add_argument("job", choices=names)
    parser.add_argument("source_dir", help="folder holding shop_orders, ad_insights and load_packages")
    for option in OPTIONS:
        parser.add_argument(f"--{option.replace('_', '-')}", dest=option)
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", help="also write the result here as Parquet (replacing it)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"adyield-{args.job}").getOrCreate()
    for option in OPTIONS:
        value = getattr(args, option)
        if value is not None:
            spark.conf.set(f"adyield.{option}", value)
    run_today(spark)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
