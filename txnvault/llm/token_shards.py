"""Token ids in training order, as fixed-stride binary shards.

The documents' tokens, each document closed by an end token, are cut into
sequences of equal length. A keyed Feistel permutation gives each sequence a slot
of its own in the training order, without a table or a sort: it permutes the
next power of four, and a slot beyond the last is permuted again until it lies
within (cycle-walking). A range of slots is a shard, and every sequence takes the
same number of bytes, so slot ``s`` is found by arithmetic alone and training can
resume anywhere.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnvault.llm.store import stored
from txnvault.llm.words import mix

#: How the byte-level rank files split text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Name of the end token. The encoder needs one; in a document it is ordinary text.
END_TEXT = "<|endoftext|>"
#: Tokens have 16 bits, or 32 where the vocabulary needs them.
NARROW, WIDE = np.dtype("<u2"), np.dtype("<u4")
ROUNDS = 6
MAX_WRITERS = 20_000


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index from 0 to ``size`` - 1: a permutation that depends on ``key``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots, outside = index.astype(np.uint64), np.arange(len(index))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for round_ in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + round_) % 2**64)) & mask)
        slots[outside] = left << half | right
        outside = outside[slots[outside] >= size]
    return slots.astype(np.int64)


class Ranks:
    """A rank file that executors turn into an encoder once per Python worker."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.end = max(ranks.values()) + 1
        self.token = NARROW if self.end <= np.iinfo(NARROW).max else WIDE
        self.ranks = spark.sparkContext.broadcast(ranks)

    def encoder(self) -> tiktoken.Encoding:
        return _encoder(self.ranks)


@functools.lru_cache(maxsize=1)
def _encoder(ranks) -> tiktoken.Encoding:
    end = {END_TEXT: max(ranks.value.values()) + 1}
    return tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks.value, special_tokens=end)


def _token_runs(batches: Iterator[pa.RecordBatch], ranks: Ranks) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    """Each document's id and tokens, with the end token."""
    encoder = ranks.encoder()
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            tokens = encoder.encode_to_numpy(text.as_py() or "", disallowed_special=())  # such text is plain text, too
            closed = np.full(len(tokens) + 1, ranks.end, ranks.token)
            closed[:-1] = tokens
            yield doc_id.as_py(), closed


def write_shards(
    docs: DataFrame, path: str, rank_file: str, length: int = 1024, shard_sequences: int = 8192, key: int = 1
) -> DataFrame:
    """Write the tokens of all whole texts to ``path`` in training order and say where each document went.

    Sequences have ``length`` tokens of 16 bits, or of 32 if the vocabulary has more
    than 65,535. Within a partition of ``docs``
    documents follow one another; its last sequence is filled up with end
    tokens. Shard ``n`` is the folder ``shard=n`` with a single file of
    ``shard_sequences`` sequences (the last may have fewer) and one closing line
    break. The same rows in the same partitions give the same shards, so
    ``docs`` must come straight from stored files; a partition that changes
    between the two readings fails the job.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (with the end
    token), ``first_slot`` and ``last_slot`` of its sequences, and ``offset``,
    its first token's place in the first one. A null text counts as empty. An
    empty table writes no shard. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    ranks = Ranks(spark, rank_file)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, sizes = [], []
            for doc_id, tokens in _token_runs([batch], ranks):
                ids.append(doc_id)
                sizes.append(len(tokens))
            starts = start + np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            start = int(starts[-1])
            columns = [pa.array(ids, pa.int64()), pa.array([part] * len(ids), pa.int32()), pa.array(starts[:-1]), pa.array(sizes, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "part", "start", "n_tokens"])

    places = stored(texts.mapInArrow(measure, "doc_id long, part int, start long, n_tokens long"), "token-places")
    totals = {r.part: r.n for r in places.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}  # a row per partition
    first, n_sequences = {}, 0
    for part in sorted(totals):
        first[part] = n_sequences
        n_sequences += -(-totals[part] // length)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        index, seen = first.get(part, 0), 0

        def cut(tokens: np.ndarray, index: int) -> pa.RecordBatch:
            rows = tokens.reshape(-1, length)
            slots = permute(np.arange(index, index + len(rows)), n_sequences, key)
            return pa.record_batch([pa.array(slots), pa.array([r.tobytes() for r in rows], pa.binary())], ["slot", "tokens"])

        waiting, size = [], 0
        for _, tokens in _token_runs(batches, ranks):
            waiting.append(tokens)
            size += len(tokens)
            seen += len(tokens)
            if size >= 1000 * length:
                tokens = np.concatenate(waiting)
                whole = size // length * length
                yield cut(tokens[:whole], index)
                index += whole // length
                waiting, size = [tokens[whole:]], size - whole
        if seen != totals.get(part, 0):
            raise RuntimeError("the documents of a partition changed between two readings; store them first")
        if size:
            yield cut(np.concatenate([*waiting, np.full(-size % length, ranks.end, ranks.token)]), index)

    def join_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        done = lambda: pa.record_batch([pa.array([shard], pa.int64()), pa.array([b"".join(parts)], pa.binary())], ["shard", "tokens"])
        for batch in batches:
            for slot, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if slot // shard_sequences != shard:
                    if parts:
                        yield done()
                    shard, parts = slot // shard_sequences, []
                parts.append(tokens)
        if parts:
            yield done()

    n_shards = -(-n_sequences // shard_sequences)
    if n_shards:
        n_writers = min(n_shards, MAX_WRITERS)
        writer = (F.floor(F.col("slot") / shard_sequences) * n_writers / n_shards).cast("int")
        ranged = texts.mapInArrow(sequences, "slot long, tokens binary").repartitionById(n_writers, writer).sortWithinPartitions("slot")
        shards = ranged.mapInArrow(join_shards, "shard long, tokens binary")
        shards.select("shard", F.col("tokens").cast("string").alias("value")).write.partitionBy("shard").text(path)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, part, start, size = (c.to_numpy() for c in batch.columns)
            begin = np.array([first[p] for p in part.tolist()], np.int64)
            slots = [permute(begin + at // length, n_sequences, key) for at in (start, start + size - 1)]
            columns = [batch.column(0), batch.column(3), *map(pa.array, slots), pa.array(start % length)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "first_slot", "last_slot", "offset"])

    return places.mapInArrow(locate, "doc_id long, n_tokens long, first_slot long, last_slot long, offset long")


def read_shard(content: bytes, length: int = 1024, token: np.dtype = NARROW) -> np.ndarray:
    """The sequences of a shard file, one per row."""
    return np.frombuffer(content, token, (len(content) - 1) // token.itemsize).reshape(-1, length)
