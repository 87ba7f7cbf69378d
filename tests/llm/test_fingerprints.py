"""Likeness of fingerprints against the exact similarity of word counts."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from txnvault.llm.fingerprints import SAMPLES, add_fingerprints, likeness


def similarity(one: str, other: str) -> float:
    a, b = Counter(one.split()), Counter(other.split())
    return sum((a & b).values()) / sum((a | b).values())


def made_up_pairs(n: int) -> list[tuple[int, str, str]]:
    """Made-up texts of few and many words, some very frequent, and changed copies of them.

    No two pairs share a word, so their errors are independent.
    """
    rng = random.Random(3)
    pairs = []
    for i in range(n):
        words = [f"w{i}-{int(rng.paretovariate(0.6)) % 5000}" for _ in range(2000)]
        text = rng.choices(words, k=rng.choice([1, 5, 60, 400]))
        keep = rng.random()
        other = [w for w in text if rng.random() < keep] + rng.choices(words, k=int(len(text) * rng.random()))
        pairs.append((i, " ".join(text), " ".join(other) or "none"))
    return pairs


def test_likeness_is_the_similarity_of_word_counts(spark):
    pairs = made_up_pairs(600)
    rows = spark.createDataFrame(pairs, "doc_id long, text string, copy string").repartition(3)
    found = add_fingerprints(rows, {"text": "a", "copy": "b"}).select("doc_id", likeness("a", "b").alias("like"))
    off = [r.like - similarity(*pairs[r.doc_id][1:]) for r in found.collect()]
    assert len(off) == 600
    assert abs(sum(off) / 600) < 0.006
    assert max(map(abs, off)) < 4.5 * 0.5 / SAMPLES**0.5
    assert (sum(x * x for x in off) / 600) ** 0.5 < 0.045


def test_odd_texts(spark):
    long_text = "one two three " * 200_000
    texts = [None, "", " \n", "word", "word word", "word", long_text, long_text + "four"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("print", F.lit(5))
    found = add_fingerprints(rows, {"text": "print"})
    assert found.columns == ["doc_id", "print"]
    prints = {r.doc_id: r["print"] for r in found.collect()}
    assert prints[0] == prints[1] == prints[2] == ""
    assert prints[3] == prints[5] and len(prints[3]) == 4 * SAMPLES
    pairs = spark.createDataFrame([(prints[a], prints[b]) for a, b in [(0, 1), (0, 3), (3, 4), (6, 7)]], "a string, b string")
    none, one_empty, twice, nearly = [r[0] for r in pairs.select(likeness("a", "b")).collect()]
    assert (none, one_empty) == (1, 0) and 0.35 < twice < 0.65 and nearly > 0.97
    assert add_fingerprints(rows.limit(0), {"text": "print"}).count() == 0
