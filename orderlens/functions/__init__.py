"""Column expressions shared by the operators."""

from orderlens.functions.columns import (
    DISRUPTED_STATUSES,
    MONEY,
    asc_last,
    day_of,
    is_disrupted,
    money_sum,
    month_start,
    quarter_start,
    ratio,
)

__all__ = [
    "DISRUPTED_STATUSES", "MONEY", "asc_last", "day_of", "is_disrupted", "money_sum",
    "month_start", "quarter_start", "ratio",
]
