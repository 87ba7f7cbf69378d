"""Remove passages that an earlier document already holds, word for word.

Every window of ``length`` words is compared with all windows of the corpus by a
64-bit hash. Most windows occur once, and those are ruled out cheaply first: a
window is represented by the least hash among the half-windows inside it, which
neighbouring windows mostly share, and only windows whose representative occurs
in two documents go on.

Windows are only ever reduced to the smallest document that holds them, so a
passage that stands in very many documents is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnvault.llm.id_filter import IdFilter
from txnvault.llm.store import stored
from txnvault.llm.words import Words, read_words, signed

#: Texts written back at a time.
OUTPUT_ROWS = 500


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and representative of each window."""
    windows, at = words.sequences(length)
    if not len(at):
        return at, windows, windows
    half = length // 2
    halves, half_at = words.sequences(half)
    by_word = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    by_word[half_at] = halves
    return at, windows, _sliding_least(by_word, length - half + 1)[at]


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``starts``: the first words of its windows that a document with a smaller doc_id holds too."""

    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column(1)):
                at, _, least = _windows(words, length)
                docs = words.texts[at]
                new = np.ones(len(at), bool)
                new[1:] = (least[1:] != least[:-1]) | (docs[1:] != docs[:-1])
                ids = batch.column(0).take(pa.array(docs[new] + words.first_text))
                yield pa.record_batch([signed(least[new]), ids], ["part", "doc_id"])

    parts = texts.mapInArrow(representatives, "part long, doc_id long").groupBy("part")
    parts = parts.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("part")
    shared = IdFilter(stored(parts, "shared-parts"), "part")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column(1)):
                at, hashes, least = _windows(words, length)
                hit = shared.may_have(least)
                at, hashes = at[hit], hashes[hit]
                docs = words.texts[at]
                ids = batch.column(0).take(pa.array(docs + words.first_text))
                yield pa.record_batch([signed(hashes), ids, pa.array(at - words.bounds()[docs], pa.int32())], ["window", "doc_id", "start"])

    places = stored(texts.mapInArrow(windows, "window long, doc_id long, start int"), "windows")
    firsts = places.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = places.join(stored(firsts.select("window", "first"), "shared-windows"), "window").where("doc_id > first")
    return repeats.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word that lies in a window of ``length`` words which an earlier document holds.

    Earlier means a smaller ``doc_id``. All windows are judged on the texts as
    they come, not on what is left of them. Repeats within one document stay.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``
    and ``text``, the words left, joined by single spaces. A null text has no
    words. Other columns are ignored. If a ``doc_id`` is missing or repeated, each
    row is a document of its own, in the order of the ids (nulls last) and then of a hash of the text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    if texts.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return _without_repeats(texts, length)
    ordered = texts.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    rows = stored(ordered.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered-texts")
    left = _without_repeats(rows.select(F.col("row").alias("doc_id"), "text"), length).withColumnRenamed("doc_id", "row")
    return rows.select("row", "doc_id").join(left, "row").drop("row")


def _without_repeats(texts: DataFrame, length: int) -> DataFrame:
    repeats = repeated_windows(texts, length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, OUTPUT_ROWS) for b in batches for i in range(0, len(b), OUTPUT_ROWS)):
            n_words, n_removed, left = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()  # at the same bytes as everywhere here
                n_words.append(len(words))
                if starts.is_valid:
                    starts = starts.values.to_numpy()
                    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + length, minlength=len(words) + 1)
                    words = list(compress(words, np.cumsum(change)[:-1] == 0))
                n_removed.append(n_words[-1] - len(words))
                left.append(b" ".join(words))
            columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])

    joined = texts.join(repeats, "doc_id", "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
