"""The manifest against a plain Merkle tree in Python."""

from __future__ import annotations

import hashlib

import pytest

from txnvault.llm.manifest import FIELDS, build_manifest, check_received

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, digest int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[: len(FIELDS)]))


def grow(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over the nodes, and the digests beside each node's path."""
    beside, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = nodes[place // 16 * 16 : place // 16 * 16 + 16]
            beside[i].append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
            places[i] = place // 16
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], beside


def plain_check(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources]
    grown = [grow([leaf_of(r) for r in group]) for group in groups]
    root, above = grow([subroot for subroot, _ in grown])
    found = []
    for group, (subroot, beside), upper in zip(groups, grown, above):
        for row, path in zip(group, beside):
            folded = leaf_of((*row[:4], row[5]))
            for left, right in path + upper:
                folded = sha(left + folded + right)
            proof = sha("".join(left + right for left, right in path + upper))
            found.append((row[0], leaf_of(row), subroot, root, proof, folded, folded == root))
    return found


def documents(sizes: dict) -> list[tuple]:
    rows = []
    for source, n in sizes.items():
        for i in range(n):
            text = [None, "", "Some Text", "äöü€"][i % 4]
            received = text.lower() if text and i % 5 == 0 else text
            rows.append((len(rows) * 3 % 1009, source, None if i % 3 else "en", i, text, received, 1))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {None: 1, "a": 1}, {"a": 16}, {"a": 17}, {"b": 300, "a": 1, None: 2, "": 33, "é": 5}, {f"s{i}": 1 + i % 2 for i in range(40)}],
    ids=["one leaf", "two leaves", "full run", "run of one", "uneven", "many sources"],
)
def test_equals_plain_tree(spark, sizes):
    rows = documents(sizes)
    found = check_received(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == sorted(plain_check(rows))


def test_missing_and_repeated_ids(spark):
    # Made-up rows: ids missing or repeated, whole rows repeated, and a text that only the copy has.
    rows = [(None, "a", None, None, "x", "x", 1), (4, "a", None, None, "y", "y", 1), (4, "a", None, None, "z", None, 1)]
    rows += [(4, None, None, None, None, "new", 1)] * 2
    found = check_received(spark.createDataFrame(rows, SCHEMA))
    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_check(rows), key=order)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert check_received(empty).count() == 0
    assert build_manifest(empty.selectExpr("doc_id", "source", "text AS leaf")).root is None
