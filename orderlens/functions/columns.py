"""Reusable column expressions.

Money is summed as decimal so results do not depend on partitioning; ratios are
computed in double and are null when the divisor is zero or missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored money totals: sums of decimal(18,2) widened to 28 digits.
MONEY = "decimal(28,2)"

# Order statuses that count as a disrupted order line.
DISRUPTED_STATUSES = ("Cancelled", "On Hold", "Disputed")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Sum of the non-null values as decimal(28,2); 0 when there are none."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den in double precision; null when den is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp (time of day dropped)."""
    return F.to_date(col_of(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def quarter_start(ts: str | Column) -> Column:
    """First day of the calendar quarter of a timestamp or date, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "quarter")


def row_digest(*cols: str) -> Column:
    """SHA-256 of the values as 32 bytes: equal for equal rows, null equal to null, and different for others.

    Each value is preceded by its length, so no two rows give the same text. For numbers, text and times.
    """
    texts = [F.col(c).cast("string") for c in cols]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def asc_last(*cols: str) -> list[Column]:
    """Ascending sort keys with nulls last in each key."""
    return [F.col(c).asc_nulls_last() for c in cols]


def is_disrupted(status: str | Column = "status") -> Column:
    """True for an exactly spelled disrupted status, false otherwise (null status too)."""
    return F.coalesce(col_of(status).isin(*DISRUPTED_STATUSES), F.lit(False))


def nulls_last_key(*cols: str) -> Column:
    """A struct that orders rows by ``cols`` ascending with nulls last in each column.

    Each column becomes (is_null, value), so min/max/min_by/max_by over the struct
    follow the same order as ``ORDER BY c1 NULLS LAST, c2 NULLS LAST, ...``.
    """
    return F.struct(
        *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"k{i}") for i, c in enumerate(cols)]
    )
