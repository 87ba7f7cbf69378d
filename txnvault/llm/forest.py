"""An LSH forest over MinHash signatures, and the links that it leads to.

A tree is an order of the items by their signature, each tree starting at
another hash. Items that share a long prefix of a tree's label are neighbours
there. A region is the items with a common prefix; its items are found by one
key, so items that are alone in a region drop out early.

Links are confirmed in two rounds, so a group of n similar items costs about n
comparisons, not n * n:

1. Every item looks at the first item of each of its regions. In a wide region
   that item tells little, so there the labels are followed deeper, to neighbours
   of longer common prefixes. It is compared with the likeliest of them all.
2. In the regions whose items are still in different components, every pair from
   different components is compared. So no link that matters for the components
   is lost to the first round. The items of a large region are dealt into blocks,
   and each pair of blocks is compared at once, in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnvault.llm.components import connected_components
from txnvault.llm.id_filter import IdFilter
from txnvault.llm.store import stored
from txnvault.llm.words import mix

LANES = np.uint64(0x5555555555555555)
WIDE = 8  #: items from which on a region is also entered more deeply
#: The next 4, 12 and 32 hashes of a label, as bits of a sketch word.
DEEPER = (0xFF, 0xFFFFFF, -1)
#: Hashes in the sketches that sort out the pairs of the second round.
FINE_HASHES = 1024
#: Items from which on a region is compared in blocks, and the items and shingles that a block has about.
LARGE, BLOCK, BLOCK_SHINGLES = 256, 2048, 2_000_000
#: Bits that a set's shingles are dealt over; each tells whether it got an odd number of them.
PARITY_BITS = 1024


def minhashes(hashes: np.ndarray, starts: np.ndarray, n_hashes: int) -> np.ndarray:
    """Signatures of consecutive non-empty runs of 64-bit hashes: an array of runs by hashes, of 32 bits."""
    factors = np.random.default_rng(7).integers(1, 2**32, n_hashes, np.uint32) | np.uint32(1)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((len(starts), n_hashes), np.uint32)
    for k, factor in enumerate(factors):
        signature[:, k] = np.minimum.reduceat((values ^ np.uint32(k * 0x9E3779B9 % 2**32)) * factor, starts)
    return signature


def region_keys(signature: np.ndarray, depth: int, step: int) -> np.ndarray:
    """The key of each item's region at ``depth``, for the trees that start at every ``step``-th hash."""
    n_hashes = signature.shape[1]
    keys = []
    for tree in range(0, n_hashes, step):
        key = np.full(len(signature), tree * 1000 + depth, np.uint64)
        for k in range(tree, tree + depth):
            key = mix(key * np.uint64(31) + signature[:, k % n_hashes])
        keys.append(key)
    return np.stack(keys, 1)


def sketch(signature: np.ndarray) -> np.ndarray:
    """Two bits of each hash, 32 hashes to a 64-bit number, for a quick estimate of the similarity."""
    n, n_hashes = signature.shape
    bits = np.zeros((n, -(-n_hashes // 32) * 32), np.uint64)
    bits[:, :n_hashes] = mix(signature.astype(np.uint64)) & np.uint64(3)
    return np.bitwise_or.reduce(bits.reshape(n, -1, 32) << np.arange(0, 64, 2, dtype=np.uint64), axis=2)


def differing_hashes(a: Column, b: Column, n_words: int) -> Column:
    """In how many hashes two sketches differ, as far as two bits tell."""
    total = F.lit(0)
    for i in range(n_words):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        total += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(int(LANES))))
    return total


def sketch_limit(n_hashes: int, similarity: float) -> int:
    """Differences that a pair of the given similarity exceeds about once in 100,000 times."""
    p = 0.75 * (1 - similarity)
    return int(n_hashes * p + 4.3 * (n_hashes * p * (1 - p)) ** 0.5)


def parities(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For consecutive runs of distinct 64-bit hashes, which of ``PARITY_BITS`` bits get an odd number of them.

    Hashes that two runs share change no bit between them, so at least as many
    hashes are in only one of the two as they have differing bits.
    """
    runs = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(hashes)))
    bits = runs * PARITY_BITS + (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(bits, minlength=len(starts) * PARITY_BITS) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(len(starts), PARITY_BITS), axis=1).view(np.uint64)


def linked_components(
    items: DataFrame,
    n_hashes: int,
    percent: int,
    contents: Callable[[DataFrame], DataFrame],
    shingles: Callable[[np.ndarray], np.ndarray],
    fine_hashes: int = FINE_HASHES,
) -> DataFrame:
    """``node`` and ``component`` of every item that is linked with another.

    Two items are linked if their shingle sets share at least ``percent``
    hundredths of their union. ``items`` has ``id``, ``keys`` (its region in
    each tree) and ``sketch``; equal rows count as one item. ``contents`` takes the ids that share a region
    with others and returns their ``id`` and ``content``; ``shingles`` turns the
    bytes of a content into its distinct shingles. ``fine_hashes`` is the size
    of the sketches that sort out the pairs of the second round.
    """
    differing = lambda n_hashes: differing_hashes(F.col("a_sketch"), F.col("b_sketch"), -(-n_hashes // 32))
    close = lambda n_hashes: differing(n_hashes) <= sketch_limit(n_hashes, percent / 100)

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select("key", *(F.col(c).alias(name if c == "id" else f"{name}_{c}") for c in ("id", "sketch", *more)))

    # The regions that hold more than one item. Most keys are in one place only, and are dropped where they are read.
    regions = items.select("id", F.explode("keys").alias("key")).groupBy("key")
    shared = regions.agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("id").alias("n")).where("first < last").drop("last")
    shared = stored(shared, "regions")
    entries = items.select("id", "keys", "sketch").mapInArrow(_entries(IdFilter(shared, "key")), "id long, tree int, key long, sketch array<long>")
    members = stored(entries.distinct().join(shared, "key"), "region-items")
    full = stored(contents(members.select("id").distinct()), "contents")

    def confirmed(pairs: DataFrame) -> DataFrame:
        of = lambda side: full.select(F.col("id").alias(side), F.col("content").alias(f"{side}_content"))
        both = pairs.select("a", "b").distinct().join(of("a"), "a").join(of("b"), "b").select("a", "b", "a_content", "b_content")
        return both.mapInArrow(_overlapping(percent, shingles), "a long, b long")

    # First round: each item with the likeliest of the first ones in its regions, and in the deeper ones inside wide regions.
    next_hashes = F.get("sketch", F.col("tree") % -(-n_hashes // 32))
    deeper = members.where(F.col("n") > WIDE).select("*", F.explode(F.array(*(F.lit(m).cast("long") for m in DEEPER))).alias("bits"))
    deeper = deeper.select("id", F.xxhash64("key", "bits", next_hashes.bitwiseAND(F.col("bits"))).alias("key"), "sketch")
    inner = stored(deeper.groupBy("key").agg(F.min("id").alias("first")), "inner-regions")
    entered = members.select("id", "key", "sketch", "first").unionByName(deeper.join(inner, "key").select("id", "key", "sketch", "first"))
    pairs = side(entered.where("id > first"), "b").join(side(entered.where("id = first"), "a"), "key")
    links = confirmed(pairs.where(close(n_hashes)).groupBy("b").agg(F.min_by("a", differing(n_hashes)).alias("a")))
    components = stored(connected_components(links).withColumnRenamed("node", "id"), "first-components")

    # Second round: pairs from different components, in the regions that still hold several.
    labelled = members.select("id", "key").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    undecided = labelled.join(stored(mixed.select("key"), "mixed-regions"), "key")
    undecided = stored(undecided.groupBy("id", "component").agg(F.collect_list("key").alias("regions")), "undecided")
    sketches = full.join(undecided.select("id"), "id", "left_semi").mapInArrow(_fine_sketches(shingles, fine_hashes), "id long, sketch array<long>, size long")
    undecided = stored(undecided.join(sketches, "id").select("*", F.explode("regions").alias("key")), "undecided-items")
    regions = undecided.groupBy("key").agg(F.count("id").alias("n"), F.sum("size").alias("shingles")).where(F.col("n") > LARGE)
    n_blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    large = stored(regions.select("key", n_blocks.alias("n_blocks")), "large-regions")
    apart = (F.col("a") < F.col("b")) & (F.col("a_component") != F.col("b_component"))
    once = F.array_min(F.array_intersect("a_regions", "b_regions")) == F.col("key")  # in one of the regions that both are in
    small = undecided.join(large, "key", "left_anti")
    pairs = side(small, "a", "component", "regions").join(side(small, "b", "component", "regions"), "key")
    more = confirmed(pairs.where(apart & close(min(128, fine_hashes)) & close(fine_hashes) & once))

    block = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    blocks = undecided.select("id", "component", "key").join(large, "key").withColumn("block", block).join(full, "id")
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    blocks = blocks.select("id", "component", "content", "block", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    more = more.unionByName(blocks.groupBy("key", "low", "high").applyInArrow(_linked_blocks(percent, shingles), "a long, b long"))
    return connected_components(components.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))


def _entries(shared: IdFilter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each key of an item that other items may share."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, sketches = batch.columns
            flat = keys.flatten()
            hit = np.flatnonzero(shared.may_have(flat.to_numpy()))
            items = pc.list_parent_indices(keys).to_numpy()
            trees = hit - np.searchsorted(items, items[hit])
            at = pa.array(items[hit])
            yield pa.record_batch([ids.take(at), pa.array(trees, pa.int32()), flat.take(pa.array(hit)), sketches.take(at)], ["id", "tree", "key", "sketch"])

    return enter


#: Shingles that are hashed together.
RUN_SHINGLES = 50_000


def _fine_sketches(shingles: Callable[[np.ndarray], np.ndarray], n_hashes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes, waiting, size = [], [], [], 0
            for i, content in enumerate(batch.column(1), 1):
                waiting.append(shingles(np.frombuffer(content.as_buffer(), np.uint8)))
                sizes.append(len(waiting[-1]))
                size += sizes[-1]
                if size >= RUN_SHINGLES or i == batch.num_rows:
                    hashes, starts = mix(np.concatenate(waiting)), np.cumsum([0, *map(len, waiting[:-1])])
                    found += list(sketch(minhashes(hashes, starts, n_hashes)).view(np.int64))
                    waiting, size = [], 0
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64())), pa.array(sizes, pa.int64())], ["id", "sketch", "size"])

    return make


def _overlapping(percent: int, shingles: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the pairs whose full sets overlap enough."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, last_id, last_set = [], None, None
            for b_id, a, b in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                a = shingles(np.frombuffer(a.as_buffer(), np.uint8))
                if b_id != last_id:  # the pairs of an item follow one another
                    last_id, last_set = b_id, shingles(np.frombuffer(b.as_buffer(), np.uint8))
                b = last_set
                merged = np.sort(np.concatenate([a, b]))
                both = np.count_nonzero(merged[1:] == merged[:-1])
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return keep


def _linked_blocks(percent: int, shingles: Callable[[np.ndarray], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Links between the items of two blocks, or of one, as far as they join different components."""

    def link(items: pa.Table) -> pa.Table:
        items = items.combine_chunks()
        ids, components, blocks = (items.column(c).to_numpy() for c in ("id", "component", "block"))
        sets = [shingles(np.frombuffer(content.as_buffer(), np.uint8)) for content in items.column("content")]
        sizes = np.array([len(x) for x in sets])
        starts = np.cumsum(sizes) - sizes
        found, codes = np.unique(np.concatenate(sets), return_inverse=True)
        bits = parities(mix(np.concatenate(sets)), starts)
        components, marked, links = components.copy(), np.zeros(len(found), bool), []
        high = blocks.max()
        for i in np.flatnonzero(blocks == blocks.min()):
            others = (components != components[i]) & (blocks == high)
            if blocks.min() == high:
                others[: i + 1] = False
            others = np.flatnonzero(others)
            differing = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64)
            others = others[differing * (100 + percent) <= (sizes[others] + sizes[i]) * (100 - percent)]
            if not len(others):
                continue
            own = codes[starts[i] : starts[i] + sizes[i]]
            marked[own] = True
            ends = np.cumsum(sizes[others])
            places = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
            both = np.add.reduceat(marked[codes[places]], ends - sizes[others], dtype=np.int64)
            marked[own] = False
            for j in others[100 * both >= percent * (sizes[others] + sizes[i] - both)]:
                if components[j] != components[i]:
                    links.append((ids[i], ids[j]))
                    components[components == components[j]] = components[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return link
