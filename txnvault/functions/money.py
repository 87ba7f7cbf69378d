"""Money measures that do not depend on row order.

Floating-point sums change with the order of the rows, and so with the
partitioning. Each amount is instead rounded half up to cents from its
shortest decimal text and summed as a decimal, which is exact and
associative; only the final total is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits before the point of one amount; valid amounts stay below 1e16.
AMOUNT_INTEGER_DIGITS = 18


def cents(c: str | Column, scale: int = 2) -> Column:
    """Amount rounded half up to ``scale`` decimals as an exact decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal({AMOUNT_INTEGER_DIGITS + scale},{scale})")


def money_sum(c: str | Column, scale: int = 2) -> Column:
    """Exact sum of amounts rounded to cents, returned as a double."""
    return F.sum(cents(c, scale)).cast("double")


def amount_measures(amount: str = "amount", extremes: bool = True) -> list[Column]:
    """Count of rows, exact total, and optionally the unrounded extremes.

    The mean is derived from the total afterwards (see ``with_mean``) so it is
    as repeatable as the total.
    """
    measures = [F.count(F.lit(1)).alias("transaction_count"), money_sum(amount).alias("total_amount")]
    if extremes:
        measures += [F.min(amount).alias("min_amount"), F.max(amount).alias("max_amount")]
    return measures


def mean_amount(total: str = "total_amount", count: str = "transaction_count") -> Column:
    """Total divided by count, as a double."""
    return (F.col(total) / F.col(count)).alias("avg_amount")
