"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled and queued, once per allowed repeat. A
copy's virtual finish time is the number of words its source has handed out by
its end, divided by the source's target. Sorted by finish time, the sources
advance in step with their targets wherever the mix is cut, and it is cut at
the total budget.

Running sums are taken in two levels (within slices of the order, then over the
slices), so neither a source nor the whole mix is summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnvault.llm.store import stored
from txnvault.operators.marts import global_rank

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target``: the budget split by ``weight`` (positive), but at most ``max_repeats`` times ``source_size``.

    What the full sources can't take is shared again among the others. Each turn
    raises the budget per unit of weight, until no further source is full; only
    sums come to the driver, so there may be any number of sources.
    """
    most = max_repeats * F.col("source_size")
    per_weight, n_full = 0.0, -1
    while True:
        full = most <= F.col("weight") * per_weight
        sums = sources.where("source_size > 0").agg(
            F.count_if(full).alias("n_full"), F.sum(F.when(full, most)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight")
        )
        row = sums.first()
        if row.n_full == n_full:
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * per_weight))
        n_full = row.n_full
        per_weight = (budget - (row.taken or 0)) / row.weight if row.weight else float("inf")


def repeating_weight(cycle: tuple[float, ...] = (5, 2, 1)) -> Column:
    """The weight of a source by its number (``queue``), repeating ``cycle``."""
    return F.get(F.array(*map(F.lit, cycle)), F.pmod("queue", F.lit(len(cycle)))).cast("double")


def _sum_before(rows: DataFrame, group: list[str], slice_: str, order: list[str], size: str, out: str) -> DataFrame:
    """Add the sum of ``size`` over all earlier rows of the group, ordered by slice and then ``order``."""
    slices = rows.groupBy(*group, slice_).agg(F.sum(size).alias("slice_size"))
    earlier = Window.partitionBy(*group).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*group, slice_, F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    joined = rows.join(slices, [*group, slice_])
    within = Window.partitionBy(*group, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(out, F.col("slice_start") + F.coalesce(F.sum(size).over(within), F.lit(0))).drop("slice_start")


def mix_documents(
    docs: DataFrame, budget_share: float = 1.5, max_repeats: int = 2, weight: Column | None = None, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """Choose the documents, and how often each, that bring the sources to their target weights.

    The budget is ``budget_share`` of all words. It is shared by ``weight``, a
    positive value for each source from its ``source`` and ``queue`` (its number
    from 0 in code point order, null last; by default see
    :func:`repeating_weight`), but a source gives at most ``max_repeats`` times
    its words.

    Returns two tables. The first has one row per row of ``docs``: ``doc_id``,
    ``size`` (words), ``source_size`` and ``target``. The second is the mix, a
    row per copy taken: ``doc_id``, ``copy`` (from 0), ``size`` and
    ``position``, the number of words before it; sort by ``position`` for the
    training order. The choice depends only on the rows and ``seed``, not on
    partitions. Documents without words are in no mix. Null is a source like
    any other. Rows that repeat a ``doc_id`` are documents of their own, which the
    mix can't tell apart. Columns other than ``doc_id``, ``text`` and ``source`` are ignored.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = global_rank(totals, [F.asc_nulls_last("source")], "queue").withColumn("queue", F.col("queue") - 1)
    sources = stored(numbered.withColumn("weight", repeating_weight() if weight is None else weight), "sources")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Spark broadcasts the sources if they are few, and splits large ones if not.
    shares = stored(share_budget(sources, budget, max_repeats), "source-targets").withColumnRenamed("source", "shared_source")
    sized = sizes.join(shares, F.col("source").eqNullSafe(F.col("shared_source"))).select("doc_id", "queue", "size", "source_size", "target")

    bits = max(4, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())
    shuffled = sized.where("size > 0").withColumn("shuffle", F.xxhash64("doc_id", F.lit(seed)))
    shuffled = shuffled.withColumn("slice", F.shiftright("shuffle", 64 - bits))
    queued = _sum_before(shuffled, ["queue"], "slice", ["shuffle", "doc_id"], "size", "before")
    copies = queued.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("copy"))
    finish = (F.col("copy") * F.col("source_size") + F.col("before") + F.col("size")) / F.col("target")
    copies = copies.withColumn("finish", finish)
    # Maps finish times from 0 to infinity to equal slices, in order; the cut lies in the middle.
    copies = copies.withColumn("slice", F.floor(F.col("finish") / (1 + F.col("finish")) * 2**bits))
    ordered = _sum_before(copies, [], "slice", ["finish", "queue", "doc_id", "copy"], "size", "position")
    mix = ordered.where(F.col("position") + F.col("size") <= F.lit(budget)).select("doc_id", "copy", "size", "position")
    return sized.select("doc_id", "size", "source_size", "target"), mix
