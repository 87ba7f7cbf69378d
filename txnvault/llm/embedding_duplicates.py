"""Near-duplicate embeddings: dense regions compared whole, the rest found with random-projection trees.

A vector with many others near it is a pivot, found on a sample. The vectors
linked with a pivot form its region, and their own links all lie within twice
the linking angle of the pivot, so comparing a region with that surrounding
finds every one of them, once.

The vectors of no region go through a forest. A tree splits them in two by their
projection on a random direction, again and again. The vectors about a split go
to both sides, so close vectors are seldom parted, and many trees are grown. A
link seen in several leaves counts in the first one only, which the vectors'
lists of leaves show.

Regions and leaves are cut into blocks by their estimated size, and each task
compares two blocks, in double precision. It returns a row for each of its
vectors, never its pairs: how many links it has there, and the smallest vector
it hangs together with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnvault.llm.components import connected_components
from txnvault.llm.store import stored

N_TREES = 20
LEAF_VECTORS = 800  #: vectors that a leaf should have
SPILL = 0.1  #: share of a node's vectors that go to both sides
SAMPLE_VECTORS = 40_000  #: vectors that the splits are fitted on
MIN_SAMPLE = 20  #: sampled vectors from which on a node is split
STRIP = 512  #: rows compared with a block at a time
BLOCK_VECTORS = 10_000  #: vectors that a task compares with as many others
PIVOT_SAMPLE = 20_000  #: vectors among which pivots are looked for
PIVOT_LINKS = 100  #: vectors that a pivot should bring into its region


@dataclass
class Forest:
    """Nodes of all trees in one table. Children of a leaf are -1; node ``i < n_trees`` is the root of tree ``i``."""

    directions: np.ndarray  # tree, level, dimension
    bounds: np.ndarray  # node: from the first on right, up to the second left
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf of every place that a vector is led to."""
        rows, found = [np.zeros(0, int)], [np.zeros(0, int)]
        for tree, directions in enumerate(self.directions):
            at = [(tree, np.arange(len(vectors)))]
            for direction in directions:
                heights, below = vectors @ direction, []
                for node, items in at:
                    if self.children[node, 0] < 0:
                        rows.append(items)
                        found.append(np.full(len(items), node))
                        continue
                    height = heights[items]
                    below.append((self.children[node, 0], items[height <= self.bounds[node, 1]]))
                    below.append((self.children[node, 1], items[height >= self.bounds[node, 0]]))
                at = [(node, items) for node, items in below if len(items)]
            rows += [items for _, items in at]
            found += [np.full(len(items), node) for node, items in at]
        return np.concatenate(rows), np.concatenate(found)


def grow_forest(sample: np.ndarray, n_vectors: int, n_trees: int = N_TREES, seed: int = 5) -> Forest:
    """Split a sample of unit vectors until a leaf stands for about ``LEAF_VECTORS`` of all ``n_vectors``."""
    random = np.random.default_rng(seed)
    least = max(MIN_SAMPLE, LEAF_VECTORS * len(sample) / max(n_vectors, 1))
    levels = 1
    while len(sample) * (0.5 + SPILL / 2) ** levels > least:
        levels += 1
    directions = random.normal(size=(n_trees, levels, sample.shape[1]))
    bounds, children = [(0.0, 0.0)] * n_trees, [(-1, -1)] * n_trees
    for tree in range(n_trees):
        at = [(tree, sample)]
        for direction in directions[tree]:
            below = []
            for node, items in at:
                if len(items) <= least:
                    continue
                heights = items @ direction
                low, high = np.quantile(heights, [0.5 - SPILL / 2, 0.5 + SPILL / 2])
                if low == heights.min() or high == heights.max():
                    continue  # no split: too many equal heights
                bounds[node], children[node] = (low, high), (len(children), len(children) + 1)
                below += [(len(children), items[heights <= high]), (len(children) + 1, items[heights >= low])]
                bounds += [(0.0, 0.0)] * 2
                children += [(-1, -1)] * 2
            at = below
    return Forest(directions, np.array(bounds), np.array(children))


def find_pivots(sample: np.ndarray, n_vectors: int, cosine: float) -> np.ndarray:
    """Sampled unit vectors that each link with many of all ``n_vectors`` that no earlier one links with."""
    sample = sample[:PIVOT_SAMPLE]
    least = max(MIN_SAMPLE, PIVOT_LINKS * len(sample) / max(n_vectors, 1))
    strips = range(0, len(sample), STRIP)
    near = np.concatenate([np.zeros(0, int), *((sample[i : i + STRIP] @ sample.T >= cosine).sum(1) for i in strips)])
    free, pivots = np.ones(len(sample), bool), []
    for i in np.argsort(-near, kind="stable")[: (near >= least).sum()]:
        if free[i]:
            linked = free & (sample @ sample[i] >= cosine)
            if linked.sum() >= least:
                free &= ~linked
                pivots.append(i)
    return sample[pivots]


@dataclass
class Places:
    """Where vectors are compared: regions come first, then the forest's nodes, each cut into blocks."""

    pivots: np.ndarray
    forest: Forest
    cosine: float
    blocks: np.ndarray  # place: number of its blocks
    first_tile: np.ndarray  # place: number of its first pair of blocks

    @classmethod
    def fit(cls, sample: np.ndarray, n_vectors: int, cosine: float) -> Places:
        pivots = find_pivots(sample, n_vectors, cosine)
        rest = sample[(sample @ pivots.T < cosine).all(1)]
        forest = grow_forest(rest, round(n_vectors * len(rest) / max(len(sample), 1)))
        n_places = len(pivots) + len(forest.children)
        places = cls(pivots, forest, cosine, np.ones(n_places, np.int64), np.arange(n_places))
        sizes = np.zeros(n_places)
        for start in range(0, len(sample), 2000):
            sizes += np.bincount(places.find(sample[start : start + 2000])[2], minlength=n_places)
        places.blocks = np.maximum(1, np.ceil(sizes * n_vectors / max(len(sample), 1) / BLOCK_VECTORS)).astype(np.int64)
        places.first_tile = np.cumsum(places.blocks**2) - places.blocks**2
        return places

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's region (-1 for none), and row and place of every place that a vector is led to."""
        region, inside, at = np.full(len(vectors), -1), np.zeros(0, int), np.zeros(0, int)
        if len(self.pivots):
            near = vectors @ self.pivots.T
            region = np.where(near.max(1) >= self.cosine, near.argmax(1), -1)
            reach = 2 * self.cosine**2 - 1 if self.cosine > 0 else -1.0  # cosine of twice the angle
            # Two regions are compared where the first one is.
            wanted = (region[:, None] < 0) | (np.arange(len(self.pivots)) <= region[:, None])
            inside, at = np.nonzero(wanted & (near >= reach - 1e-9))
        free = np.flatnonzero(region < 0)
        rows, leaves = self.forest.leaves(vectors[free])
        return region, np.concatenate([inside, free[rows]]), np.concatenate([at, leaves + len(self.pivots)])

    def block(self, ids: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """The block of a place that each vector falls into."""
        mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(33)) % self.blocks[place].astype(np.uint64)).astype(np.int64)

    def tiles(self, ids: np.ndarray, rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of every pair of blocks that has the row's block in it."""
        n = self.blocks[places]
        own = np.repeat(self.block(ids[rows], places), n)
        other = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = np.repeat(self.first_tile[places], n)
        return np.repeat(rows, n), first + np.minimum(own, other) * np.repeat(n, n) + np.maximum(own, other)


def unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Rows of length one, in double precision; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = np.zeros((len(column), width))
    vectors[np.arange(width) < lengths[:, None]] = values
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest one reachable over the links."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _common(leaves: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether vectors ``x`` and ``y`` have a leaf in common; -1 stands for none."""
    common = np.zeros(len(x), bool)
    for column in leaves.T:
        common |= ((leaves[y] == column[x][:, None]) & (column[x] >= 0)[:, None]).any(1)
    return common


def _links(vectors: np.ndarray, copies: np.ndarray, compared: list[tuple[slice, slice]], earlier: np.ndarray | None, cosine: float):
    """Copies linked with each vector, and a number that the vectors hanging together share.

    Each pair of slices is compared; equal starts mean every later vector of the
    second slice. Pairs with a leaf of ``earlier`` in common don't count.
    """
    n_links, low = np.zeros(len(vectors)), np.arange(len(vectors))
    for left, right in compared:
        for start in range(left.start, left.stop, STRIP):
            rows, columns = slice(start, min(start + STRIP, left.stop)), slice(max(start, right.start), right.stop)
            met = vectors[rows] @ vectors[columns].T >= cosine
            if columns.start == start:
                met = np.triu(met, 1)
            if earlier is not None:
                a, b = np.nonzero(met)
                for i in range(0, len(a), 100_000):
                    x, y = a[i : i + 100_000], b[i : i + 100_000]
                    met[x, y] = ~_common(earlier, x + start, y + columns.start)
            if not met.any():
                continue
            weights = met.astype(np.float64)
            n_links[rows] += weights @ copies[columns]
            n_links[columns] += copies[rows] @ weights
            a, b = np.nonzero(met & (low[rows][:, None] != low[columns]))
            low = _lowest_reachable(len(low), low[rows][a], low[columns][b])[low]
    return n_links.astype(np.int64), low


def compare_tile(places: Places, tile: int, group: pa.Table, width: int) -> pa.Table:
    """Links between two blocks of a place, or within one."""
    place = int(np.searchsorted(places.first_tile, tile, "right")) - 1
    first, second = divmod(tile - places.first_tile[place], places.blocks[place])
    column = lambda name: group.column(name).combine_chunks()
    ids = column("id").to_numpy()
    in_region = place < len(places.pivots)
    guest = column("region").to_numpy() != place if in_region else np.zeros(len(ids), bool)
    later = places.block(ids, place) != first
    order = np.lexsort((ids, guest, later))
    ids, vectors = ids[order], unit_vectors(column("embedding"), width)[order]
    # The order is: own vectors of the first block, its guests, own vectors of the second block, its guests.
    ends = np.cumsum([0, *np.bincount(2 * later + guest, minlength=4)])
    if first == second:
        compared = [(slice(0, ends[1]), slice(0, ends[2]))]
    else:
        compared = [(slice(0, ends[1]), slice(ends[2], ends[4])), (slice(ends[1], ends[2]), slice(ends[2], ends[3]))]
    earlier = None
    if not in_region:
        leaves = [np.array([x for x in own if x < place], int) for own in column("leaves").take(pa.array(order)).to_pylist()]
        earlier = np.full((len(ids), max(map(len, leaves))), -1)
        for row, own in zip(earlier, leaves):
            row[: len(own)] = own
    n_links, together = _links(vectors, column("copies").to_numpy()[order], compared, earlier, cosine=places.cosine)
    low = ids.copy()
    np.minimum.at(low, together, ids)
    low = low[together]
    linked = (n_links > 0) | (low != ids)
    return pa.table({"id": ids[linked], "n": n_links[linked], "low": low[linked]})


def linked_embeddings(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Equal vectors stand as one in the search, with their number. A vector that
    is null, empty or zero, or that has a null or non-finite component, links
    with nothing. Shorter vectors count as filled up with zeros.

    Returns one row per row of ``embeddings``: ``vec_id``, ``n_links`` (other
    vectors linked with it), ``component_id`` (the smallest vec_id that a chain
    of links reaches) and ``kept`` (true for that vector). No link is below
    ``cosine``; outside dense regions, trees may miss a few of those barely above it. Columns other
    than ``vec_id`` and ``embedding`` are ignored.
    """
    spark = embeddings.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keyed = embeddings.select(
        "vec_id", "embedding", *(F.when(usable, F.xxhash64(F.lit(seed), "embedding")).alias(f"key_{seed}") for seed in (1, 2))
    )
    equal = keyed.where("key_1 is not null").groupBy("key_1", "key_2").agg(F.min("vec_id").alias("id"), F.count("vec_id").alias("copies"))
    equal = stored(equal, "distinct-vectors")
    vectors = keyed.where("key_1 is not null").join(equal, (keyed["vec_id"] == equal["id"]) & (keyed["key_1"] == equal["key_1"]))
    vectors = stored(vectors.select("id", "copies", "embedding").dropDuplicates(["id"]), "vectors")
    size = vectors.agg(F.count("id").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    n_vectors, width = size.n, size.width or 1

    share = SAMPLE_VECTORS / max(n_vectors, 1)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * SAMPLE_VECTORS)
    sample = sample.select("embedding").toArrow().column(0).combine_chunks()
    places = spark.sparkContext.broadcast(Places.fit(unit_vectors(sample, width), n_vectors, cosine))

    def lists(n: int, rows: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
        order = np.lexsort((values, rows))
        return pa.ListArray.from_arrays(np.searchsorted(rows[order], np.arange(n + 1)).astype(np.int32), pa.array(values[order], kind))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                region, rows, found = places.value.find(unit_vectors(part.column(2), width))
                leaf = found >= len(places.value.pivots)
                own = lists(len(part), rows[leaf], found[leaf], pa.int32())
                tiles = lists(len(part), *places.value.tiles(part.column(0).to_numpy(), rows, found), pa.int64())
                yield pa.record_batch([*part.columns, pa.array(region, pa.int32()), own, tiles], ["id", "copies", "embedding", "region", "leaves", "tiles"])

    def compare(group: pa.Table) -> pa.Table:
        return compare_tile(places.value, group.column("tile")[0].as_py(), group, width)

    placed = vectors.mapInArrow(place, "id long, copies long, embedding array<float>, region int, leaves array<int>, tiles array<long>")
    spread = placed.select("id", "copies", "embedding", "region", "leaves", F.explode("tiles").alias("tile"))
    found = stored(spread.groupBy("tile").applyInArrow(compare, "id long, n long, low long"), "leaf-links")
    linked = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    groups = equal.join(linked, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "key_1", "key_2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    own = F.coalesce("component_id", "vec_id")
    return keyed.join(stored(groups, "vector-groups"), ["key_1", "key_2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept")
    )
