"""Byte-level BPE encoding and decoding with a merge automaton.

The automaton reads tokens: its states are "the last token was t", its arcs
are tokens, and it accepts exactly the token sequences that byte-pair merging
produces. It is compiled by adding one gadget per merge, in merge order. The
gadget of ``u v -> w`` puts an arc ``w`` beside the path ``u v`` and closes
the arc ``v`` in the state that ``u`` leads to:

* the state after ``w`` starts as a copy of the state after ``v``;
* ``w`` is closed wherever ``u`` is closed;
* an arc whose path was already closed is never opened.

Every gadget only copies a row or a column of the table of closed arcs, so an
entry is found from the merges themselves, and it is kept once looked up.
A word has exactly one path through the automaton; it is found by taking the
longest open arc and backing up where the rest cannot be reached. Decoding writes the labels (bytes) of the arcs.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split text into words before merging. Letters come first, as most words are of letters.
WORD_PATTERN = r""" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""

#: Words and arcs a Python worker remembers; beyond that, and after each task, it starts afresh, so memory stays bounded.
REMEMBERED_WORDS = 300_000
REMEMBERED_ARCS = 300_000

#: Characters of text that are encoded between two output batches.
BATCH_CHARS = 1_000_000

ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """A deterministic automaton over tokens, compiled from a list of merges."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        size = max([*vocabulary.values(), *special.values()]) + 1
        self.labels: list[bytes] = [b""] * size
        for label, token in vocabulary.items():
            self.labels[token] = label
        for text, token in special.items():
            self.labels[token] = text.encode()
        self.packed = [token.to_bytes(4, "little") for token in range(size)]
        self.special = special
        self.rank = [-1] * size
        self.left = [-1] * size
        self.right = [-1] * size
        self.merged: dict[tuple[int, int], int] = {}
        self.closed: dict[tuple[int, int], bool] = {}
        #: Labels of the arcs that some path reaches.
        self.arcs = {label: token for label, token in vocabulary.items() if len(label) == 1}
        for rank, (a, b) in enumerate(merges):
            self._add_gadget(rank, vocabulary[a], vocabulary[b], vocabulary[a + b])
        self.longest = max(map(len, self.arcs), default=1)
        self.closed.clear()
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(WORD_PATTERN).findall
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def _add_gadget(self, rank: int, u: int, v: int, w: int) -> None:
        if self.rank[w] >= 0 or len(self.labels[w]) < 2:
            raise ValueError(f"two merges make the token {self.labels[w]!r}")
        reachable = self.labels[u] in self.arcs and self.labels[v] in self.arcs and not self._is_closed(u, v)
        self.rank[w], self.left[w], self.right[w] = rank, u, v
        self.merged[u, v] = rank
        if reachable:
            self.arcs[self.labels[w]] = w

    def _is_closed(self, state: int, arc: int) -> bool:
        """Whether the arc may not follow the state's token.

        The younger of the two got its row (or column) as a copy, made when it
        was merged; so the entry is that of its last (or first) part at that time.
        """
        before = len(self.labels)
        rank = self.rank
        while True:
            if self.merged.get((state, arc), before) < before:
                return True
            if rank[state] > rank[arc]:
                before, state = rank[state], self.right[state]
            elif rank[arc] >= 0:
                before, arc = rank[arc] + 1, self.left[arc]
            else:
                return False

    def word_tokens(self, word: bytes) -> list[int]:
        """The tokens on the word's path through the automaton."""
        arcs, closed, labels = self.arcs, self.closed, self.labels
        whole = arcs.get(word)
        if whole is not None:
            return [whole]
        if len(closed) > REMEMBERED_ARCS:
            closed.clear()
        size, longest = len(word), self.longest
        path: list[int] = []
        ends_nowhere = set()
        start, end = 0, min(size, longest)
        while start < size:
            while end > start:
                arc = arcs.get(word[start:end])
                if arc is not None and end not in ends_nowhere:
                    if not path:
                        break
                    step = (path[-1], arc)
                    shut = closed.get(step)
                    if shut is None:
                        shut = closed[step] = self._is_closed(*step)
                    if not shut:
                        break
                end -= 1
            else:  # no arc leads on from here: try a shorter one before
                ends_nowhere.add(start)
                end = start - 1
                start -= len(labels[path.pop()])
                continue
            path.append(arc)
            start, end = end, min(size, end + longest)
        return path

    def _plain_ids(self, text: str) -> bytes:
        known, packed = self.words, self.packed
        words = self.split(text)
        for word in set(words).difference(known):
            known[word] = b"".join([packed[t] for t in self.word_tokens(word.encode())])
        ids = b"".join(map(known.__getitem__, words))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return ids

    def forget(self) -> None:
        """Free the memory of remembered words and arcs."""
        self.words.clear()
        self.closed.clear()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers. A special token's text becomes that token."""
        if self.special_pattern is None:
            return self._plain_ids(text)
        parts, start = [], 0
        for hit in self.special_pattern.finditer(text):
            parts += [self._plain_ids(text[start : hit.start()]), self.packed[self.special[hit[0]]]]
            start = hit.end()
        return b"".join([*parts, self._plain_ids(text[start:] if start else text)])

    def decode(self, ids: bytes) -> str:
        """The text of the arcs' labels; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Vocabulary, merges and special tokens of a byte-level BPE file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    symbols = byte_symbols()
    to_bytes = lambda text: bytes(symbols[c] for c in text)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    vocabulary = {to_bytes(text): i for text, i in content["model"]["vocab"].items() if text not in special}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
    return vocabulary, [(to_bytes(a), to_bytes(b)) for a, b in pairs], special


class SharedAutomaton:
    """Sends the vocabulary to the executors once; each Python worker compiles it once."""

    def __init__(self, spark, tokenizer_file: str):
        self.parts = spark.sparkContext.broadcast(read_vocabulary(tokenizer_file))
        self.name = (tokenizer_file, self.parts.id if hasattr(self.parts, "id") else id(self.parts))

    def get(self) -> MergeAutomaton:
        return _compiled(self)

    def __hash__(self) -> int:
        return hash(self.name)

    def __eq__(self, other) -> bool:
        return self.name == other.name


@functools.lru_cache(maxsize=1)
def _compiled(shared: SharedAutomaton) -> MergeAutomaton:
    return MergeAutomaton(*shared.parts.value)


def runs_of_text(lengths: list[int], limit: int = BATCH_CHARS) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` characters; a longer text is a slice of its own."""
    start, chars = 0, 0
    for i, length in enumerate(lengths):
        if chars and chars + length > limit:
            yield slice(start, i)
            start, chars = i, 0
        chars += length
    if start < len(lengths):
        yield slice(start, len(lengths))


def encode_batches(automaton: MergeAutomaton, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode and decode the texts of one task, of which only some are Python strings at a time."""
    try:
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()
            for run in runs_of_text(lengths):
                part = batch.slice(run.start, run.stop - run.start)
                ids = [automaton.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.record_batch(
                    [
                        part.column(0),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(map(automaton.decode, ids), pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )
    finally:  # the worker stays for other tasks
        automaton.forget()


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every document's whole text and decode it again.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids``
    (little-endian unsigned 32-bit integers) and ``decoded``. A null text is
    encoded like an empty one: no tokens, empty ids and empty decoded text.
    Other columns of ``docs`` are ignored. The text is never shuffled.
    """
    shared = SharedAutomaton(docs.sparkSession, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(shared.get(), batches)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)
