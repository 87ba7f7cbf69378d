"""All stages of the corpus pipeline on small tables with missing and repeated ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import documents, frame, words


def run_stages(spark, docs):
    """The rows after each stage, each as text, source and id."""
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, "")
        if name != "tokens":
            assert after.columns == docs.columns
            docs = spark.createDataFrame(after.collect(), after.schema)
        found[name] = after.collect() if name == "tokens" else docs.collect()
    return found


def test_missing_and_repeated_ids(spark):
    rows = documents()
    # Made-up faults: every fourth id is missing, every fifth is that of the first row, and ten rows come twice.
    rows = [(None if i % 4 == 0 else 3 if i % 5 == 0 else r[0], *r[1:]) for i, r in enumerate(rows)] + rows[:10]
    found = run_stages(spark, frame(spark, rows))

    texts = Counter(r.text for r in found["near_duplicates"])
    assert max(n for text, n in texts.items() if words(text)) == 1
    given = {r[1]: r[0] for r in rows}
    kept = [r for r in found["near_duplicates"] if r.text in given]
    assert any(r.doc_id is None for r in kept) and sum(r.doc_id == 3 for r in kept) > 1
    assert max(Counter(r.text for r in found["mix"]).values()) <= 2
    assert {r.text for r in found["mix"]} <= set(texts)
    assert len(found["tokens"]) == len(found["mix"])


def test_no_documents(spark):
    found = run_stages(spark, frame(spark, documents()).limit(0))
    assert all(rows == [] for rows in found.values())
