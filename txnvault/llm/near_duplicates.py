"""Near-duplicate documents: MinHash candidates, confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnvault.llm import forest
from txnvault.llm.store import stored
from txnvault.llm.words import Words, mix, read_words, signed

SHINGLE_WORDS = 5
#: 32 trees whose regions share 4 hashes: two sets of similarity 0.75 share a region but once in 200,000 times.
N_HASHES, REGION_HASHES = 128, 4


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after the other; and where each text's begin.

    A text of fewer words than a shingle has one shingle, all its words.
    """
    shingles, at = words.sequences(SHINGLE_WORDS)
    texts = words.texts[at]
    bounds = words.bounds()
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHINGLE_WORDS))
    if len(short):
        lengths = bounds[short + 1] - bounds[short]
        whole = lengths.astype(np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            more = lengths > k
            whole[more] = mix(whole[more] * np.uint64(3) + words.hashes[bounds[short[more]] + k])
        shingles, texts = np.r_[shingles, whole], np.r_[texts, short]
    order = np.lexsort((shingles, texts))
    shingles, texts = shingles[order], texts[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (texts[1:] != texts[:-1])
    shingles, texts = shingles[new], texts[new]
    return shingles, np.searchsorted(texts, np.arange(words.n_texts + 1))


def _lists(values: np.ndarray) -> pa.Array:
    """A list of longs for each row."""
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, dtype=np.int32), signed(np.ascontiguousarray(values).reshape(-1)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in read_words(batch.column(1), lower=True):
            shingles, bounds = shingle_sets(words)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            first, second = np.zeros((2, words.n_texts), np.uint64)
            keys = np.zeros((words.n_texts, N_HASHES // REGION_HASHES), np.uint64)
            sketches = np.zeros((words.n_texts, N_HASHES // 32), np.uint64)
            if len(full):
                starts = bounds[full]
                first[full] = np.add.reduceat(mix(shingles), starts)
                second[full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), starts)
                signature = forest.minhashes(shingles, starts, N_HASHES)
                keys[full] = forest.region_keys(signature, REGION_HASHES, REGION_HASHES)
                sketches[full] = forest.sketch(signature)
            columns = [batch.column(0)[words.first_text : words.first_text + words.n_texts], pa.array(sizes, pa.int64())]
            columns += [signed(first), signed(second), _lists(keys), _lists(sketches)]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_1", "set_2", "keys", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in read_words(batch.column(1), lower=True):
            shingles, bounds = shingle_sets(words)
            ids = batch.column(0)[words.first_text : words.first_text + words.n_texts]
            sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([ids, pa.array(sets, pa.binary())], ["id", "content"])


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by at least ``percent`` hundredths of their union.

    A-Z count as a-z. Groups are connected: two documents belong together if a
    chain of overlapping documents joins them. Documents with equal sets are
    found by a 128-bit digest and stand as one in the search, however many they
    are; candidates come from an LSH forest and are confirmed on full sets.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct
    shingles of the whole text; a text of one to four words has one),
    ``component_id`` (the group's smallest doc_id) and ``kept`` (true for that
    document). A text that is null or has no word belongs to no group but its
    own. Columns other than ``doc_id`` and ``text`` are ignored. ``doc_id``
    must be unique; rows that repeat one count as the same document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = "doc_id long, n_shingles long, set_1 long, set_2 long, keys array<long>, sketch array<long>"
    documents = stored(texts.mapInArrow(_signatures, signatures), "signatures")
    worded = documents.where("n_shingles > 0")
    equal = stored(worded.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("id")), "distinct-sets")
    items = worded.where("n_shingles > 1").join(equal.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    items = items.select(F.col("doc_id").alias("id"), "keys", "sketch").dropDuplicates(["id"])

    def contents(ids: DataFrame) -> DataFrame:
        chosen = texts.join(ids, F.col("doc_id") == F.col("id"), "left_semi")
        return chosen.mapInArrow(_sets, "id long, content binary")

    linked = forest.linked_components(items, N_HASHES, percent, contents, lambda content: content.view(np.uint64))
    groups = equal.join(linked, F.col("id") == F.col("node"), "left").select(
        "set_1", "set_2", F.coalesce("component", "id").alias("component_id")
    )
    grouped = documents.select("doc_id", "n_shingles", "set_1", "set_2").join(stored(groups, "groups"), ["set_1", "set_2"], "left")
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
