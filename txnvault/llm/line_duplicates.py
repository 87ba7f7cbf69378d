"""Remove lines that repeat another line of the corpus, exactly or nearly.

Equal lines count as one, by a 64-bit hash, so a line that stands in very many
documents is compared no more often than any other. The lines get
MinHash signatures of their character shingles (eight UTF-8 bytes each) and are
banded with high recall; pairs are confirmed on their full shingle sets, and
union-find joins them. Of each component only the first line stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnvault.llm import forest
from txnvault.llm.id_filter import IdFilter
from txnvault.llm.store import stored
from txnvault.llm.words import SPACE, column_bytes, hash_ranges, mix, runs, signed

SHINGLE = 8
#: Eight bands of three hashes: a pair of similarity 0.8 is found 997 times in 1,000, one of 0.9 always.
N_HASHES, BAND_HASHES = 24, 3
#: Lines can be long, so the sketches of doubtful ones are shorter than those of documents.
FINE_HASHES = 128


@dataclass
class Lines:
    """The lines with a word of consecutive texts."""

    data: np.ndarray
    texts: np.ndarray  #: the text of each line
    numbers: np.ndarray  #: its place in the text, from 0
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def read_lines(column: pa.Array) -> Iterator[Lines]:
    data, offsets = column_bytes(column)
    for first, last in runs(offsets):
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        breaks = np.flatnonzero(part == 0x0A)
        starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
        ends = np.sort(np.concatenate([breaks, bounds[1:]]))
        solid = np.concatenate([[0], np.cumsum(~SPACE[part])])
        worded = solid[ends] > solid[starts]
        starts, ends = starts[worded], ends[worded]
        texts = np.searchsorted(bounds, starts, "right") - 1
        numbers = np.searchsorted(breaks, starts) - np.searchsorted(breaks, bounds[texts])
        yield Lines(part, texts + first, numbers, starts, ends, hash_ranges(part, starts, ends))


def shingles(text: np.ndarray) -> np.ndarray:
    """The number that the eight bytes from each byte on make."""
    n = len(text) - SHINGLE + 1
    return np.ndarray((max(n, 0),), "<u8", np.ascontiguousarray(text), strides=(1,)).copy() if n > 0 else np.zeros(0, np.uint64)


def distinct_shingles(line: np.ndarray) -> np.ndarray:
    """The different shingles of a line, sorted."""
    found = shingles(line)
    found.sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    return found[new]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with its place; of equal lines read together, the first has the keys of its bands."""
    n_bands = N_HASHES // BAND_HASHES
    for batch in batches:
        for lines in read_lines(batch.column(1)):
            sizes = lines.ends - lines.starts - SHINGLE + 1
            banded = np.zeros(len(sizes), bool)  # a short line has no bands
            banded[np.unique(lines.hashes, return_index=True)[1]] = True
            banded &= sizes > 0
            keys = np.zeros((np.count_nonzero(banded), n_bands), np.uint64)
            sketches = np.zeros((len(sizes), 1), np.uint64)
            if len(keys):
                hashes = mix(shingles(lines.data))
                bounds = np.stack([lines.starts[banded], lines.starts[banded] + sizes[banded]], 1).reshape(-1)
                bounds = bounds[:-1] if bounds[-1] == len(hashes) else bounds
                signature = forest.minhashes(hashes, bounds, N_HASHES)[::2]  # every other run lies between two lines
                keys = forest.region_keys(signature, BAND_HASHES, BAND_HASHES)
                sketches[banded] = forest.sketch(signature)
            bands = np.concatenate([[0], np.cumsum(banded * n_bands)]).astype(np.int32)
            columns = [batch.column(0).take(pa.array(lines.texts)), pa.array(lines.numbers, pa.int32()), signed(lines.hashes)]
            columns.append(pa.ListArray.from_arrays(bands, signed(np.ascontiguousarray(keys).reshape(-1))))
            columns.append(pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32), signed(sketches.reshape(-1))))
            yield pa.record_batch(columns, ["doc_id", "number", "line", "keys", "sketch"])


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Find the lines that repeat an earlier line, exactly or with ``percent`` hundredths of their shingles in common.

    Lines are ordered by ``doc_id`` and place in the text. Similar lines form
    components, of which the first line stays. Lines without a word are never
    repeats, and lines under eight bytes repeat only equal lines.

    Returns one row per row of ``docs`` whose text has a word: ``doc_id``,
    ``n_lines`` (lines with a word) and ``repeats``, the places (from 0) of the
    repeating lines, in order. A null text has no lines. Columns other than
    ``doc_id`` and ``text`` are ignored. ``doc_id`` must be unique.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    places = stored(texts.mapInArrow(_read, "doc_id long, number int, line long, keys array<long>, sketch array<long>"), "lines")
    items = places.select(F.col("line").alias("id"), "keys", "sketch")
    places = places.select("doc_id", "number", "line")

    def contents(ids: DataFrame) -> DataFrame:
        chosen = IdFilter(ids, "id")

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lines in read_lines(batch.column(0)):
                    hashes, first = np.unique(lines.hashes, return_index=True)
                    hit = first[chosen.may_have(hashes)]
                    yield pa.record_batch([signed(lines.hashes[hit]), pa.array(map(lines.text, hit), pa.binary())], ["id", "line"])

        picked = texts.select("text").mapInArrow(pick, "id long, line binary").join(ids, "id", "left_semi")
        return picked.groupBy("id").agg(F.any_value("line").alias("content"))

    linked = forest.linked_components(items, N_HASHES, percent, contents, distinct_shingles, FINE_HASHES)
    components = stored(linked, "line-components")
    place = F.struct("doc_id", "number")
    firsts = places.groupBy("line").agg(F.min(place).alias("first"), F.count("line").alias("n"))
    firsts = firsts.join(components, F.col("line") == F.col("node"), "left").where("n > 1 or component is not null")
    firsts = stored(firsts.select("line", "first", "component"), "repeated-lines")
    kept = firsts.where("component is not null").groupBy("component").agg(F.min("first").alias("kept"))
    keepers = firsts.join(kept, "component", "left").select("line", F.coalesce("kept", "first").alias("kept"))
    judged = places.join(stored(keepers, "kept-lines"), "line", "left")
    repeat = F.coalesce(place != F.col("kept"), F.lit(False))
    return judged.groupBy("doc_id").agg(
        F.count("line").alias("n_lines"), F.sort_array(F.collect_list(F.when(repeat, F.col("number")))).alias("repeats")
    )


def drop_lines(text: pd.Series, places: pd.Series) -> pd.Series:
    """Each text without the lines at the given places."""
    out = []
    for whole, gone in zip(text, places):
        gone = set(gone)
        out.append("\n".join(line for i, line in enumerate(whole.split("\n")) if i not in gone))
    return pd.Series(out, dtype=object)


def without_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeats`` (of :func:`repeated_lines`) names, with the same columns.

    A document whose lines with a word all repeat others goes. One that had no
    word to begin with stays as it is.
    """
    found = repeats.where(F.size("repeats") > 0).select(
        F.col("doc_id").alias("__doc_id"), F.col("repeats").alias("__repeats"), (F.size("repeats") == F.col("n_lines")).alias("__empty")
    )
    joined = docs.join(found, F.col("doc_id") == F.col("__doc_id"), "left").where(~F.coalesce("__empty", F.lit(False)))
    untouched = joined.where("__repeats is null").select(docs.columns)
    shortened = joined.where("__repeats is not null").withColumn("text", F.pandas_udf(drop_lines, "string")("text", "__repeats"))
    return untouched.unionByName(shortened.select(docs.columns))
