"""Small made-up corpora for the tests, with the odd rows that real ones have."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def documents(seed: int = 1) -> list[tuple]:
    """Random prose with copies, near copies, shared passages and lines, and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts: list[str | None] = ["\n".join(prose(rng.randint(3, 60)) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    shared = prose(70)
    for i in range(0, 60, 3):
        changed = texts[i].split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts += [texts[i], " ".join(changed), texts[i].upper(), f"{prose(20)}\n{shared}\n{prose(9)}"]
    texts += [None, "", " \n\t ", "one", "one", "a b c d", "A b c d", "###", "123 456", "é ß 日本語 😀", "x" * 5000, prose(12) + "\x0b\x1c\u00a0end"]
    texts += ["again and again and " * 300, prose(30_000), "\n\n" + shared + "\n\n"]
    rng.shuffle(texts)
    return [(i * 3, t, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice(["en", "de", None])) for i, t in enumerate(texts)]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows in several partitions, with more columns whose names operators use themselves."""
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return df.selectExpr("*", "'x' AS id", "1.5D AS size", "'y' AS key", "NULL AS n_words", "0 AS component", "'z' AS target")


def components(nodes: list, links: list[tuple]) -> dict:
    """Smallest reachable node of each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}
