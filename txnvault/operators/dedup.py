"""Collapse rows per key, and compare each row with the one before it.

Both are written so that no key, however hot, is gathered into one task:

* ``keep_one`` is an aggregation of a packed row (``max``/``min`` of a struct
  whose leading fields are the sort keys). Spark combines it on the map side,
  so a customer with a third of all rows reaches the shuffle as one row per
  map task.
* ``with_previous`` splits each key's history into time buckets, looks back
  within a bucket, and fetches the row before a bucket's first row from a
  per-bucket summary that has one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW = "_row"


def keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: str = "last",
) -> DataFrame:
    """One row per key: the first or last by ``order_by`` ascending with nulls first.

    The remaining columns, in their DataFrame order, break any tie left, so
    the surviving row is fully determined. Pass the complete sort key in
    ``order_by`` when the column order of ``df`` is not under your control.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    keys = list(keys)
    order_by = [c for c in order_by if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = order_by + rest
    pick = F.max if keep == "last" else F.min
    packed = F.struct(*[F.col(c) for c in fields])
    collapsed = df.groupBy(*keys).agg(pick(packed).alias(_ROW))
    return collapsed.select(*keys, *[F.col(_ROW)[c].alias(c) for c in fields]).select(*df.columns)


def latest(df: DataFrame, keys: Sequence[str], order_col: str = "load_date") -> DataFrame:
    """The row with the greatest ``order_col`` per key (the current version)."""
    return keep_one(df, keys, [order_col], keep="last")


def with_previous(
    df: DataFrame,
    key: str | Sequence[str],
    order_col: str,
    columns: Sequence[str],
    bucket: str | None = "day",
    prefix: str = "prev_",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add, for each row, the values of ``columns`` and ``order_col`` on the
    previous row of the same key in (``order_col``, ``tie_break``) order
    (null on a key's first row).

    The order must be total within a key: pass ``tie_break`` columns when
    ``order_col`` can repeat. Key columns must not be null (hash keys never
    are): the boundary lookup is a plain equi-join, so the rows keep the
    partitioning of the look-back window and are not shuffled again.

    The look-back runs per (key, time bucket); the
    previous row of a bucket's first row comes from a summary holding the
    last row of each (key, bucket), whose per-key window spans only the key's
    active buckets. With ``bucket=None`` the look-back runs per key at once,
    which is cheaper where no key has many rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns)
    order = [order_col, *[c for c in tie_break if c != order_col]]
    b = "_bucket"
    prev_order = f"{prefix}{order_col}"
    carried_cols = [*order, *[c for c in columns if c not in order]]
    if bucket is None:
        whole = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns({f"{prefix}{c}": F.lag(c).over(whole) for c in [order_col, *columns]})
    rows = df.withColumn(b, F.date_trunc(bucket, F.col(order_col)))

    local = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.withColumns({f"{prefix}{c}": F.lag(c).over(local) for c in [order_col, *columns]})

    last_in_bucket = rows.groupBy(*keys, b).agg(F.max(F.struct(*[F.col(c) for c in carried_cols])).alias("_last"))
    buckets = Window.partitionBy(*keys).orderBy(b)
    carried = last_in_bucket.select(*keys, b, F.lag("_last").over(buckets).alias("_carried"))

    joined = rows.join(carried, [*keys, b], "left")
    first_in_bucket = F.col(prev_order).isNull()
    filled = {
        f"{prefix}{c}": F.when(first_in_bucket, F.col("_carried")[c]).otherwise(F.col(f"{prefix}{c}"))
        for c in [order_col, *columns]
    }
    return joined.withColumns(filled).drop(b, "_carried")


def changed(current: str | Column, previous: str | Column) -> Column:
    """True when the value differs from the previous one, null equal to null."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return ~cur.eqNullSafe(prev)


def consecutive_changes(df: DataFrame, key: str, order_col: str, value_col: str, bucket: str | None = "day") -> DataFrame:
    """Keep a key's first row and every row whose ``value_col`` differs from
    the row just before it, so A, B, A keeps three rows and A, A keeps one."""
    with_prev = with_previous(df, key, order_col, [value_col], bucket)
    keep = F.col(f"prev_{order_col}").isNull() | changed(value_col, f"prev_{value_col}")
    return with_prev.filter(keep).select(*df.columns)
