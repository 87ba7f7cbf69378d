"""Text fingerprints by consistent weighted sampling.

A text is its words, each weighing as much as it occurs. For every sample, each word
draws two gamma variables and an offset from its own hash; they decide at which
weights the word's draw changes. The word with the smallest draw is the sample. Two
texts have the same sample with a probability equal to the generalised Jaccard
similarity of their word counts: the smaller counts summed, over the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnvault.llm.words import Words, read_words

#: With 128 samples, a likeness is off by 0.04 (one standard deviation) at most.
SAMPLES = 128
#: Hexadecimal digits of a sample.
DIGITS = 4
#: Rows whose texts are in memory together.
ROWS = 400

_FACTORS = np.random.default_rng(11).integers(1, 2**32, (SAMPLES, 3), np.uint32) | np.uint32(1)


def _bits(one: np.ndarray, other: np.ndarray, factor: np.uint32) -> np.ndarray:
    """32 random bits for each word, from the two halves of its hash."""
    x = one * factor
    x += other
    for shift, multiplier in ((15, 0x2C1B3C6D), (12, 0x297A2D39)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(multiplier)
    x ^= x >> np.uint32(15)
    return x


def _gamma(bits: np.ndarray) -> np.ndarray:
    """A gamma variable of shape 2 for each 32 bits: minus the logarithm of two uniform ones' product."""
    uniform = (bits.view(np.uint16).reshape(-1, 2).astype(np.float32) + np.float32(0.5)) * np.float32(2**-16)
    return -np.log(uniform[:, 0] * uniform[:, 1])


def _draws(words: np.ndarray, log_counts: np.ndarray, sample: int) -> np.ndarray:
    """Each word's draw for one sample: its size in the upper 32 bits, what it stands for in the lower ones."""
    low, high = words.astype(np.uint32), (words >> np.uint64(32)).astype(np.uint32)
    factors = _FACTORS[sample]
    step, size, name = _gamma(_bits(low, high, factors[0])), _gamma(_bits(high, low, factors[1])), _bits(low, high, factors[2])
    offset = ((name >> np.uint32(16)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-16)
    level = np.floor(log_counts / step + offset)
    size *= np.exp(step * (offset - level - 1))
    # Sizes are positive, so their bits are in the order of their values.
    drawn = size.view(np.uint32).astype(np.uint64) << np.uint64(32)
    return drawn | (name + level.astype(np.uint32) * np.uint32(40503))


def signatures(words: Words) -> np.ndarray:
    """The samples of each text, as rows; zeros for a text without a word."""
    order = np.lexsort((words.hashes, words.texts))
    hashes, texts = words.hashes[order], words.texts[order]
    found = np.zeros((words.n_texts, SAMPLES), np.uint16)
    if not len(hashes):
        return found
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])]
    at = np.flatnonzero(new)
    hashes, texts, counts = hashes[at], texts[at], np.diff(np.r_[at, len(new)])
    # Texts share words, so each word is drawn once for every count that it has.
    by_word = np.lexsort((counts, hashes))
    changes = np.r_[True, (np.diff(hashes[by_word]) != 0) | (np.diff(counts[by_word]) != 0)]
    place = np.empty(len(hashes), np.int64)
    place[by_word] = np.cumsum(changes) - 1
    distinct = by_word[changes]
    drawn, log_counts = hashes[distinct], np.log(counts[distinct]).astype(np.float32)
    starts = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1]])
    for sample in range(SAMPLES):
        smallest = np.minimum.reduceat(_draws(drawn, log_counts, sample)[place], starts)
        found[texts[starts], sample] = smallest & np.uint64(0xFFFF)
    return found


def _fingerprints(texts: pa.Array) -> list[str]:
    """A fingerprint for each text; equal texts are read once."""
    coded = pc.fill_null(texts, "").dictionary_encode()
    prints = []
    for words in read_words(coded.dictionary):
        worded = np.diff(words.bounds()) > 0
        rows = signatures(words).astype(">u2")
        prints += [row.tobytes().hex() if full else "" for row, full in zip(rows, worded)]
    return [prints[i] for i in coded.indices.to_numpy()]


def add_fingerprints(docs: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps each text column to its fingerprint's name.

    Whole texts count, word by word as written. A text that is null or has no word
    has an empty fingerprint. All other columns stay, but for one that has the name of a
    fingerprint.
    """
    texts, names = list(columns), list(columns.values())
    kept = [c for c in docs.columns if c not in texts and c not in names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                n = batch.num_rows
                # A row's texts lie side by side, since they often share words.
                side_by_side = np.arange(n * len(texts)).reshape(len(texts), n).T.reshape(-1)
                prints = _fingerprints(pa.concat_arrays([batch.column(c) for c in texts]).take(pa.array(side_by_side)))
                found = [pa.array(prints[i :: len(texts)], pa.string()) for i in range(len(texts))]
                yield pa.record_batch([*[batch.column(c) for c in kept], *found], [*kept, *names])

    rows = docs.select(*kept, *[F.col(c).cast("string").alias(c) for c in texts])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept]
    return rows.mapInArrow(read, ", ".join([*fields, *[f"`{name}` string" for name in names]]))


def likeness(one: str | Column, other: str | Column) -> Column:
    """The share of samples that two fingerprints have in common: 1 for equal texts, 0 if only one has words."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    # Bytes are found by their place; characters would be counted from the start each time.
    sample = lambda text, i: F.substring(text.cast("binary"), i * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: sample(one, i) == sample(other, i))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(F.size(same) / SAMPLES)
