"""Column -> Column helpers built only from Spark's own functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Money: euros with cents. Amounts are rounded per row, then summed.
MONEY = "decimal(18,2)"
#: Ratios such as ROAS and CAC: the exact quotient rounded to 9 places.
RATIO = "decimal(38,9)"
#: Load ids are Unix seconds as text with a fraction of varying length (the loader writes
#: microseconds). This type holds ten integer digits and eight fraction digits exactly, so
#: versions compare as numbers, never as text; with precision 18 Spark keeps it in a long,
#: which keeps the per-key maximum cheap. A longer fraction is rounded half up to 8 places.
LOAD_NUMBER = "decimal(18,8)"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000
# Leading or trailing Unicode white space (tab and no-break space included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def id_to_string(c: Column) -> Column:
    """Normalise an order, customer or campaign id to text (decimal digits for integers)."""
    return c.cast("string")


def load_number(c: Column) -> Column:
    """The numeric value of a load id, so that '1000000000.5' is newer than '999999999.5'."""
    return c.cast(LOAD_NUMBER)


def epoch_seconds_to_utc(seconds: Column) -> Column:
    """Whole Unix seconds to a zone-less timestamp holding UTC wall time."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def load_timestamp(c: Column) -> Column:
    """When a load ran: its id as Unix seconds, rounded half away from zero to a second."""
    return epoch_seconds_to_utc(F.round(load_number(c), 0).cast("long"))


def utc_micros(ts_utc: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts_utc)


def local_date(ts_utc: Column, tz: str) -> Column:
    """Business day of a zone-less UTC timestamp in ``tz``, daylight saving applied.

    Works on raw epoch microseconds: ``from_utc_timestamp`` adds the zone's offset at that
    instant and the day is the floor of the shifted microseconds. Nothing here depends on the
    session time zone, and it avoids the per-row calendar objects of ``convert_timezone``,
    which made the business day the costliest column of order staging.
    """
    shifted = F.from_utc_timestamp(F.timestamp_micros(utc_micros(ts_utc)), tz)
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / F.lit(_MICROS_PER_DAY)).cast("int"))


def to_money(c: Column) -> Column:
    """Round an amount to 9 places, then to cents, halves away from zero."""
    return F.round(c.cast("decimal(38,9)"), 2).cast(MONEY)


def blank_to_null(c: Column) -> Column:
    """Trim Unicode white space at both ends; an empty result becomes NULL. Case is kept."""
    return F.nullif(F.regexp_replace(c, _EDGE_SPACE, ""), F.lit(""))


def safe_ratio(numerator: Column, divisor: Column, divisor_type: str = MONEY) -> Column:
    """numerator / divisor rounded to 9 places; NULL when the divisor is 0 or NULL.

    Both money operands are narrowed to ``decimal(18,2)`` first: a wider operand would
    make Spark keep fewer quotient digits and could round 1.4999999 up to 1.5.
    """
    return F.try_divide(numerator.cast(MONEY), divisor.cast(divisor_type)).cast(RATIO)


def format_number_de(c: Column, digits: int = 2) -> Column:
    """German display number, e.g. 1.234,56; the value goes through a double first."""
    return F.translate(F.format_number(c.cast("double"), digits), ",.", ".,")


def format_eur(c: Column) -> Column:
    """German euro display text such as '1.234,50 €'; NULL shows as an en dash."""
    return F.coalesce(F.concat(format_number_de(c), F.lit(" €")), F.lit("–"))
