"""A Merkle manifest of a corpus: one digest for all documents, and a short proof for each.

The documents of a source form a tree in the order of their ids, and the sources'
roots form the tree above them. A proof holds the digests beside the path from a
document to the root, so whoever has the root can check one document without the
others.

Proofs are found by pointer jumping. Each inner node starts with the digests beside
it and a pointer to its parent. Joining the nodes with themselves then doubles the
distance that a pointer spans and appends what lies beyond, so a tree of height h
takes log2(h) joins. The documents themselves make one last jump from their parent,
which keeps the joins before it at a sixteenth of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnvault.llm.store import stored

#: Nodes that share a parent.
FAN_OUT = 16
#: What a document's digest covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The number of the tree above the sources.
TOP = -1


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of the values one after the other: ``-`` for null, else the UTF-8 length in bytes, ``:`` and the value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, beside: _digest(F.concat(beside["left"], digest, beside["right"])))


def proof_digest(path: str | Column) -> Column:
    """SHA-256 of a path's digests, from the leaf to the root and from left to right."""
    return _digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""))


def height(leaves: int) -> int:
    """Levels above that many leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the sources in order (``tree``) and each one's leaves by ``doc_id`` (``pos``), with their count (``size``).

    Rows are cut into ranges by source and id, and numbered within a range; the
    sizes of the ranges give the rest. So a source with most rows is spread over many tasks.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    cut = leaves.withColumn("key", key).repartitionByRange("key", "doc_id", "leaf").withColumn("part", F.spark_partition_id())
    rows = stored(cut, "manifest-ranges")

    in_tree = Window.partitionBy("key")
    runs = rows.groupBy("key", "part").agg(F.count("*").alias("n"))
    earlier = in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns({"start": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "size": F.sum("n").over(in_tree)})
    runs = stored(runs.drop("n"), "manifest-runs")

    first = runs.where("start = 0")
    parts = first.groupBy("part").agg(F.count("*").alias("trees"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("trees").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    trees = first.select("key", "part", number.alias("number")).join(offsets, "part")
    trees = trees.select("key", (F.col("offset") + F.col("number") - 1).alias("tree"))

    local = F.row_number().over(Window.partitionBy("part", "key").orderBy("doc_id", "leaf"))
    placed = rows.withColumn("local", local).join(runs.join(trees, "key"), ["part", "key"])
    return placed.withColumn("pos", F.col("start") + F.col("local") - 1).drop("key", "part", "start", "local")


def _grow(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The levels above nodes with ``tree``, ``pos``, ``size`` and ``digest``, each node with its children's digests."""
    grown = []
    for level in range(1, levels + 1):
        parent = nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("pos") / FAN_OUT).alias("parent"))
        runs = parent.agg(F.sort_array(F.collect_list(F.struct("pos", "digest"))).alias("run"))
        children = F.col("run")["digest"]
        nodes = runs.select(
            "tree", F.lit(level).alias("level"), F.col("parent").alias("pos"), F.ceil(F.col("size") / FAN_OUT).alias("size"),
            _digest(F.array_join(children, "")).alias("digest"), children.alias("children"),
        )
        nodes = stored(nodes, "manifest-level")
        grown.append(nodes)
    return grown


def _pointers(nodes: DataFrame, trees: int) -> DataFrame:
    """Add each node's parent (``up``, null for the root) and its place among the parent's children (``slot``)."""
    within = F.struct("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("pos") / FAN_OUT).alias("pos"))
    above = F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(1).alias("level"), F.floor(F.col("tree") / FAN_OUT).alias("pos"))
    leaves_tree = (F.col("tree") != TOP) & F.lit(trees > 1)
    up = F.when(F.col("size") > 1, within).when(leaves_tree, above)
    place = F.when(F.col("size") > 1, F.col("pos")).otherwise(F.col("tree"))
    return nodes.withColumns({"up": up, "slot": F.pmod(place, F.lit(FAN_OUT)).cast("int")})


def _no_steps() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def _beside() -> Column:
    """The digests left and right of a node among its parent's ``children``, as a path of one step."""
    left, right = F.slice("children", F.lit(1), F.col("slot")), F.slice("children", F.col("slot") + 2, F.lit(FAN_OUT))
    return F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))


def _paths(nodes: DataFrame, longest: int) -> DataFrame:
    """The path to the root of every inner node; ``longest`` is the number of steps of the longest one."""
    parents = nodes.select(F.col("node").alias("up"), "children")
    spans = nodes.select("node", "up", "slot").join(parents, "up", "left")
    spans = stored(spans.select("node", "up", F.when(F.col("up").isNull(), _no_steps()).otherwise(_beside()).alias("path")), "manifest-paths")
    reach = 1
    while reach < longest:
        beyond = spans.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("path").alias("rest"))
        joined = spans.join(beyond, "up", "left")
        spans = joined.select("node", F.col("further").alias("up"), F.concat("path", F.coalesce("rest", _no_steps())).alias("path"))
        spans, reach = stored(spans, "manifest-paths"), 2 * reach
    return spans.select("node", "path")


@dataclass
class Manifest:
    """The root (null without documents), and each leaf with its ``subroot`` and its ``path`` to the root."""

    root: str | None
    proofs: DataFrame


def build_manifest(leaves: DataFrame) -> Manifest:
    """The Merkle tree over ``leaves``, which have ``doc_id``, ``source`` and the digest ``leaf``.

    A column ``seen``, such as the digest of a copy, is handed on; all others are left out.

    Each source's leaves ascend by id. As long as more than one node remains, every
    16 consecutive ones become the digest of theirs; a lone leaf is its source's
    root. The sources' roots, in the order of the sources' bytes with null first,
    grow into one root likewise. A path has a step for each level: the digests to the
    ``left`` and to the ``right``.

    A missing id comes before all others, and rows that repeat one are leaves of
    their own, in the order of their digests.
    """
    names = ["doc_id", "source", "leaf", *(["seen"] if "seen" in leaves.columns else [])]
    leaves = leaves.select(names)
    placed = stored(_placed(stored(leaves, "manifest-leaves")), "manifest-placed")
    most, last = placed.agg(F.max("size"), F.max("tree")).first()
    if most is None:
        return Manifest(None, placed.select(*names, F.lit(None).cast("string").alias("subroot"), _no_steps().alias("path")))
    trees, top = last + 1, height(last + 1)

    bottom = placed.select("tree", "pos", "size", F.col("leaf").alias("digest"))
    grown = _grow(bottom, height(most))
    subroots = bottom.where("size = 1").select("tree", "digest")
    for level in grown:
        subroots = subroots.unionByName(level.where("size = 1").select("tree", "digest"))
    above = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(trees).alias("size"), "digest")
    grown += _grow(above, top)
    root = (grown[-1] if grown else bottom).first().digest

    found = _pointers(placed.withColumn("level", F.lit(0)), trees).drop("level")
    if grown:
        nodes = grown[0]
        for level in grown[1:]:
            nodes = nodes.unionByName(level)
        nodes = _pointers(nodes, trees).withColumn("node", F.struct("tree", "level", "pos"))
        paths = _paths(nodes, len(grown) - 1).join(nodes.select("node", "children"), "node")
        found = found.join(paths.withColumnRenamed("node", "up"), "up")
        found = found.withColumn("path", F.concat(_beside(), "path"))
    else:
        found = found.withColumn("path", _no_steps())
    below = F.slice("path", F.lit(1), F.size("path") - top)
    return Manifest(root, found.select(*names, fold("leaf", below).alias("subroot"), "path"))


def check_received(docs: DataFrame) -> DataFrame:
    """Check the texts in ``received`` against a manifest of ``docs``.

    Returns for each row ``doc_id``, its ``leaf``, the ``subroot`` of its source, the
    ``root``, ``proof_sha256`` (a digest of its proof), ``folded_root`` (the root that
    follows from the proof and the document with the received text) and ``verified``
    (whether that is the root). ``docs`` also has the columns in ``FIELDS``; nulls in
    any of them differ from empty texts. Other columns are ignored.
    """
    received = [F.col("received") if name == "text" else F.col(name) for name in FIELDS]
    # The digest is taken anew only where the text differs.
    seen = F.when(F.col("text").eqNullSafe(F.col("received")), F.lit(None)).otherwise(record_digest(*received))
    leaves = docs.select(F.col("doc_id").cast("long"), "source", record_digest(*FIELDS).alias("leaf"), seen.alias("seen"))
    manifest = build_manifest(leaves)
    root = F.lit(manifest.root)
    checked = manifest.proofs.select(
        "doc_id", "leaf", "subroot", root.alias("root"), proof_digest("path").alias("proof_sha256"),
        fold(F.coalesce("seen", "leaf"), "path").alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
