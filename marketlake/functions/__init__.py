"""Column expressions shared by the operators (all Spark built-ins)."""

from marketlake.functions.exprs import (
    date_key,
    date_parts,
    ex_date_from_text,
    lookback,
    nan_to_null,
    safe_ratio,
    time_bucket,
    to_amount,
    to_price,
    to_volume,
    utc_date,
)

__all__ = [
    "date_key",
    "date_parts",
    "ex_date_from_text",
    "lookback",
    "nan_to_null",
    "safe_ratio",
    "time_bucket",
    "to_amount",
    "to_price",
    "to_volume",
    "utc_date",
]
