"""Run parameters of the report and its checks.

All values that the report depends on are explicit: the calendar start, the reporting day
(``as_of``, whose previous day is the last report day), the business time zone, the window
length, the alert threshold and the freshness limits. Nothing reads the wall clock unless a
caller leaves ``as_of`` or ``now`` unset.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from zoneinfo import ZoneInfo

#: Source names used by the freshness checks, one per raw table.
ORDERS_SOURCE = "shopify"
INSIGHTS_SOURCE = "meta_ads"


@dataclass(frozen=True)
class RunParams:
    """Parameters of one report run.

    ``as_of`` is the day the run happens on, in the business time zone; the report ends
    the day before. ``now`` is the UTC instant used to judge source freshness.
    ``alert_time`` is when the morning job runs, in the business time zone.
    ``alert_days_from``/``alert_days_to`` bound the days judged by the alert history
    (defaulting to the report's own range plus ``as_of``).
    """

    start_date: dt.date = dt.date(2025, 1, 1)
    as_of: dt.date | None = None
    tz: str = "Europe/Berlin"
    window_days: int = 7
    threshold: float = 1.5
    report_table: str = "report_daily"
    warn_after_seconds: int = 26 * 3600
    error_after_seconds: int = 48 * 3600
    now: dt.datetime | None = None
    alert_time: dt.time = dt.time(6, 30)
    alert_days_from: dt.date | None = None
    alert_days_to: dt.date | None = None

    def resolved_as_of(self) -> dt.date:
        """The reporting day; today in the business zone when unset."""
        if self.as_of is not None:
            return self.as_of
        return dt.datetime.now(ZoneInfo(self.tz)).date()

    def resolved_now(self) -> dt.datetime:
        """The freshness instant as a naive UTC datetime; the wall clock when unset."""
        if self.now is not None:
            return self.now
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def yesterday(self) -> dt.date:
        """The day before ``as_of``: the last report day and the day the alert judges."""
        return self.resolved_as_of() - dt.timedelta(days=1)

    def alert_days(self) -> tuple[dt.date, dt.date]:
        first = self.alert_days_from or self.start_date
        last = self.alert_days_to or self.resolved_as_of()
        return first, last

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)


def parse_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """Parse an ISO instant; a zone suffix is converted to naive UTC."""
    if isinstance(value, dt.datetime):
        ts = value
    else:
        ts = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts
