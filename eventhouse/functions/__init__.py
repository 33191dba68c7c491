"""Column expressions: casts, calendar parts and exact rounded means."""

from eventhouse.functions.scalars import (
    cast_compact_date,
    cast_decimal,
    cast_integer,
    date_key,
    day_name,
    day_of_week,
    days_between,
    iso_week,
    lower_host,
    month_name,
    month_substring,
    next_day,
    rounded_mean,
    tenths,
)

__all__ = [
    "cast_compact_date", "cast_decimal", "cast_integer", "date_key", "day_name",
    "day_of_week", "days_between", "iso_week", "lower_host", "month_name",
    "month_substring", "next_day", "rounded_mean", "tenths",
]
