"""Column helpers shared by all operators."""

from adyield.functions.columns import (
    LOAD_NUMBER,
    MONEY,
    RATIO,
    blank_to_null,
    format_eur,
    format_number_de,
    id_to_string,
    load_number,
    load_timestamp,
    local_date,
    safe_ratio,
    to_money,
)

__all__ = [
    "LOAD_NUMBER",
    "MONEY",
    "RATIO",
    "blank_to_null",
    "format_eur",
    "format_number_de",
    "id_to_string",
    "load_number",
    "load_timestamp",
    "local_date",
    "safe_ratio",
    "to_money",
]
