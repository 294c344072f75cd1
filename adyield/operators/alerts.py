"""Alert decisions and chat messages for any set of days, as one Spark job.

Each expected day gets one of four actions. The first rule that holds wins:
1. the report has no row for the day: ``missing_data``;
2. daily blended ROAS is NULL (no spend): ``no_action``;
3. spend above 0 and not a single order: ``data_warning`` (a load or checkout fault, not
   a real ROAS drop);
4. the stored daily ROAS, as a double and without display rounding, is below the
   threshold: ``roas_alert`` (exactly the threshold does not alert);
5. otherwise ``no_action``.
Seven-day ratios, revenue and CAC play no part in the decision. Judging only yesterday
gives the classic morning check; judging a range gives the alert history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.functions.columns import format_eur, format_number_de

MISSING_DATA = "missing_data"
NO_ACTION = "no_action"
DATA_WARNING = "data_warning"
ROAS_ALERT = "roas_alert"

# Message texts of the chat alerts (German, as the business reads them).
ROAS_TEXT = "ROAS-Warnung: %s am %s"
ROAS_HEADER = "ROAS unter der Schwelle"
FIELD_LABELS = ("Datum", "Blended ROAS", "Meta-Spend", "Umsatz", "Neukunden", "CAC")
ROAS_FIELD = "%s (Schwelle %s)"
ROAS_FOOTNOTE = "Blended ROAS = Gesamtumsatz / Meta-Spend. Nicht der ROAS aus dem Meta Ads Manager."
DATA_WARNING_PARTS = (
    ":warning: Bitte prüfen: Am ",
    " gab es Meta-Spend von ",
    ", aber keine einzige Bestellung. Möglich sind ein Ladefehler bei Shopify oder ein Problem "
    "im Shop, zum Beispiel beim Checkout. Es wurde kein ROAS-Alert gesendet.",
)
MISSING_DATA_PARTS = (":warning: Für gestern gibt es keine Zeile in ", ". Bitte die Pipeline prüfen.")

ALERT_INPUT_COLUMNS = (
    "report_date",
    "meta_spend_eur",
    "revenue_eur",
    "orders",
    "new_customers",
    "blended_roas",
    "blended_cac_eur",
)

_TEXT_ITEM = "struct<type:string,text:string>"
_BLOCK = (
    f"struct<type:string,text:{_TEXT_ITEM},fields:array<{_TEXT_ITEM}>,elements:array<{_TEXT_ITEM}>>"
)


def report_yesterday(report: DataFrame, as_of: dt.date) -> DataFrame:
    """The report row of the day before ``as_of`` with the seven columns the alert reads."""
    return report.where(F.col("report_date") == F.date_sub(F.lit(as_of), 1)).select(*ALERT_INPUT_COLUMNS)


def expected_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every calendar day from ``first`` through ``last``, both included."""
    n_days = max(0, (last - first).days + 1)
    return spark.range(0, n_days, 1, 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("report_date")
    )


def missing_report_days(expected: DataFrame, report: DataFrame) -> DataFrame:
    """Expected days for which the report holds no row."""
    # The report has at most one row per calendar day.
    present = F.broadcast(report.select("report_date"))
    return expected.join(present, "report_date", "left_anti")


def classify_days(expected: DataFrame, report: DataFrame, threshold: float) -> DataFrame:
    """Expected days with the report's alert columns (NULL when absent) and ``action``."""
    rows = F.broadcast(report.select(*ALERT_INPUT_COLUMNS).withColumn("__present", F.lit(True)))
    days = expected.select("report_date").join(rows, "report_date", "left")
    action = (
        F.when(F.col("__present").isNull(), F.lit(MISSING_DATA))
        .when(F.col("blended_roas").isNull(), F.lit(NO_ACTION))
        .when((F.col("meta_spend_eur") > 0) & (F.col("orders") == 0), F.lit(DATA_WARNING))
        .when(F.col("blended_roas").cast("double") < F.lit(float(threshold)), F.lit(ROAS_ALERT))
        .otherwise(F.lit(NO_ACTION))
    )
    return days.withColumn("action", action).drop("__present")


def classify_alerts(expected: DataFrame, report: DataFrame, threshold: float) -> DataFrame:
    """One action per expected day: (report_date, action)."""
    return classify_days(expected, report, threshold).select("report_date", "action")


def _item(kind: str, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("type"), text.alias("text"))


def _block(kind: str, text: Column | None = None, fields: Column | None = None, elements: Column | None = None) -> Column:
    null_items = F.lit(None).cast(f"array<{_TEXT_ITEM}>")
    return F.struct(
        F.lit(kind).alias("type"),
        (text if text is not None else F.lit(None).cast(_TEXT_ITEM)).alias("text"),
        (fields if fields is not None else null_items).alias("fields"),
        (elements if elements is not None else null_items).alias("elements"),
    ).cast(_BLOCK)


def _iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def roas_alert_text() -> Column:
    return F.format_string(ROAS_TEXT, format_number_de(F.col("blended_roas"), 2), _iso(F.col("report_date")))


def _field(label: str, value: Column) -> Column:
    return _item("mrkdwn", F.concat(F.lit(f"*{label}*\n"), value))


def roas_alert_json(threshold: float) -> Column:
    """The full ROAS alert message as JSON: text, a header, six fields and a footnote."""
    date, roas, spend, revenue, new, cac = FIELD_LABELS
    roas_de = format_number_de(F.col("blended_roas"), 2)
    threshold_de = format_number_de(F.lit(float(threshold)), 1)
    fields = F.array(
        _field(date, _iso(F.col("report_date"))),
        _field(roas, F.format_string(ROAS_FIELD, roas_de, threshold_de)),
        _field(spend, format_eur(F.col("meta_spend_eur"))),
        _field(revenue, format_eur(F.col("revenue_eur"))),
        _field(new, F.col("new_customers").cast("string")),
        _field(cac, format_eur(F.col("blended_cac_eur"))),
    )
    blocks = F.array(
        _block("header", text=_item("plain_text", F.lit(ROAS_HEADER))),
        _block("section", fields=fields),
        _block("context", elements=F.array(_item("mrkdwn", F.lit(ROAS_FOOTNOTE)))),
    )
    return F.to_json(F.struct(roas_alert_text().alias("text"), blocks.alias("blocks")))


def data_warning_text() -> Column:
    head, middle, tail = DATA_WARNING_PARTS
    return F.concat(
        F.lit(head), _iso(F.col("report_date")), F.lit(middle), format_eur(F.col("meta_spend_eur")), F.lit(tail)
    )


def missing_data_text(report_table: str) -> Column:
    head, tail = MISSING_DATA_PARTS
    return F.lit(f"{head}{report_table}{tail}")


def _text_only_json(text: Column) -> Column:
    return F.to_json(F.struct(text.alias("text")))


def roas_alert_payload(classified: DataFrame, threshold: float) -> DataFrame:
    """Messages for days classified ``roas_alert``: (report_date, text, payload)."""
    return classified.where(F.col("action") == ROAS_ALERT).select(
        "report_date", roas_alert_text().alias("text"), roas_alert_json(threshold).alias("payload")
    )


def data_warning_payload(classified: DataFrame) -> DataFrame:
    """Warnings for days classified ``data_warning``: (report_date, text, payload)."""
    text = data_warning_text()
    return classified.where(F.col("action") == DATA_WARNING).select(
        "report_date", text.alias("text"), _text_only_json(text).alias("payload")
    )


def missing_data_payload(classified: DataFrame, report_table: str) -> DataFrame:
    """The constant warning for days classified ``missing_data``; it names no date."""
    text = missing_data_text(report_table)
    return classified.where(F.col("action") == MISSING_DATA).select(
        "report_date", text.alias("text"), _text_only_json(text).alias("payload")
    )


def route_alerts(classified: DataFrame, threshold: float, report_table: str) -> DataFrame:
    """The message for every classified day that needs one: (report_date, action, text, payload)."""
    action = F.col("action")
    warning = data_warning_text()
    missing = missing_data_text(report_table)
    text = (
        F.when(action == ROAS_ALERT, roas_alert_text())
        .when(action == DATA_WARNING, warning)
        .otherwise(missing)
    )
    payload = (
        F.when(action == ROAS_ALERT, roas_alert_json(threshold))
        .when(action == DATA_WARNING, _text_only_json(warning))
        .otherwise(_text_only_json(missing))
    )
    return classified.where(action != NO_ACTION).select(
        "report_date", "action", text.alias("text"), payload.alias("payload")
    )
