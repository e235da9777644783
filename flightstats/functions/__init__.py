"""Scalar column expressions (built-in Spark functions only)."""

from flightstats.functions.columns import (
    MONTH_NAMES,
    cause_mean_name,
    cause_sum,
    clock_minutes,
    count_where,
    file_month,
    filled_cause,
    flight_date,
    is_cancelled,
    is_completed,
    is_on_time,
    is_operated,
    month_label,
    null_safe_key_equal,
    round_half_up,
    rounded_percent,
    trim_code,
    utc_midnight,
)

__all__ = [
    "MONTH_NAMES",
    "cause_mean_name",
    "cause_sum",
    "clock_minutes",
    "count_where",
    "file_month",
    "filled_cause",
    "flight_date",
    "is_cancelled",
    "is_completed",
    "is_on_time",
    "is_operated",
    "month_label",
    "null_safe_key_equal",
    "round_half_up",
    "rounded_percent",
    "trim_code",
    "utc_midnight",
]
