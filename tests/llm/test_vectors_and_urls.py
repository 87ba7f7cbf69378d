"""Embedding links and URL rules against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import components
from txnvault.llm import embedding_duplicates
from txnvault.llm.embedding_duplicates import linked_embeddings
from txnvault.llm.url_rules import judge_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.b.org/", "block"), ("org/", "block")]
URLS = [
    "http://example.net/en/1", "https://www.example.net/en/", "http://example.net/de/", "http://net/", "http://internet/", "HTTP://WWW.Example.COM/de/x?q",
    "http://example.com/d", "http://x.org/fr/#a", "http://x.org/en", "http://a.b.org/fr/1", "http://xa.b.org/fr/", "http://example.net", "http://example.net?x=/en/",
    None, "", "no scheme", "://", "a://b://c/d", "http://example.net./en/", "http://é.net/ü", "http://.net/", "http://x" + ".y" * 200 + ".net/", "http://example.net:80/en/",
]


def expected_verdict(url: str | None, rules: list[tuple]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = lambda text, stops: min([text.find(c) for c in stops if c in text], default=len(text))
    host, tail = rest[: cut(rest, "/?#")], rest[cut(rest, "/?#") :]
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in host), tail[: cut(tail, "?#")]
    fits = []
    for rule, verdict in rules:
        rule_host, _, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fits.append((-len(rule), rule, verdict))
    return (host, path, *(min(fits)[1:] if fits else (None, "allow")))


@pytest.mark.parametrize("rules", [RULES, RULES[:1], []])
def test_longest_rule_wins(spark, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 3)], "page_id long, url string, rule string").repartition(4)
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()}
    assert found == {i: expected_verdict(u, rules) for i, u in enumerate(URLS * 3)}


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 16))
    vectors = np.concatenate([centres, centres[:60] + 0.1 * rng.normal(size=(60, 16)), np.repeat(centres[:2], 40, 0), centres[5:9] * 3])
    rows = [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(rng.permutation(len(vectors)) * 2, vectors)]
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(10_000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: tuple(r)[1:] for r in linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    ids = [i for i, _ in rows[: len(vectors)]]
    unit = np.array([v for _, v in rows[: len(vectors)]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    group = components([i for i, _ in rows], [(ids[a], ids[b]) for a, b in linked])
    times = np.bincount(linked.reshape(-1), minlength=len(ids))
    expected = {i: (int(n), group[i], group[i] == i) for i, n in zip(ids, times)}
    expected |= {10_000 + i: (0, 10_000 + i, True) for i in range(len(odd))}
    assert found == expected


@pytest.mark.parametrize("block", [10_000, 900])
def test_every_link_of_a_large_group_is_found(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(4)
    # Made-up vectors: a third lie about one direction, and some of the rest in pairs.
    group = rng.normal(size=64) + 0.2 * rng.normal(size=(4_000, 64))
    others = rng.normal(size=(7_000, 64))
    vectors = np.concatenate([group, others, others[:1_000] + 0.2 * rng.normal(size=(1_000, 64))]).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    found = {r.vec_id: r for r in linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)).collect()}
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    times = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [found[i].n_links for i in range(len(rows))] == times.tolist()
    assert {found[i].component_id for i in range(4_000)} == {0}


def test_no_vectors(spark):
    assert linked_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
