"""Token ids against the tokenizers library, and round trips."""

from __future__ import annotations

import base64
import glob
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, frame
from txnvault.llm.bpe import BATCH_CHARS, MergeAutomaton, encode_batches, encode_documents, read_vocabulary
from txnvault.llm.token_shards import WIDE, permute, read_shard, write_shards


@pytest.fixture(scope="module")
def folder() -> str:
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def test_ids_and_texts_equal_the_library(spark, folder):
    file = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    rng = random.Random(4)
    texts = [r[1] for r in documents()] + ["a<|endoftext|>b <|endoftext|><|endoftext|>", "   \n\n  x  ", "don't WE'LL", "0" * 50]
    texts += ["".join(rng.choices("abcdeihst nr.", k=200)) for _ in range(200)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x2FFF), 10])) for _ in range(60)) for _ in range(200)]
    found = {r.doc_id: r for r in encode_documents(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]), file).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].n_tokens == len(ids)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_an_arc_that_no_merge_order_reaches_is_never_taken():
    letters = {bytes([b]): b for b in range(256)}
    # "bc" is merged first, so "ab" + "c" never meet: the last token is out of reach.
    merges = [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")]
    automaton = MergeAutomaton(letters | {b"bc": 256, b"ab": 257, b"abc": 258}, merges, {})
    assert automaton.word_tokens(b"abc") == [97, 256]
    assert automaton.word_tokens(b"abab") == [257, 257]


def test_repeated_letters_merge_from_the_left():
    automaton = MergeAutomaton({bytes([b]): b for b in range(256)} | {b"aa": 256}, [(b"a", b"a")], {})
    assert automaton.word_tokens(b"aaaaa") == [256, 256, 97]


def test_nothing_is_remembered_after_a_task():
    automaton = MergeAutomaton({bytes([b]): b for b in range(256)} | {b"aa": 256}, [(b"a", b"a")], {})
    texts = ["aaaaa b", None, "c" * BATCH_CHARS, "aab"]
    batches = list(encode_batches(automaton, iter([pa.record_batch([pa.array(range(4)), pa.array(texts)], ["doc_id", "text"])])))
    assert [text for batch in batches for text in batch.column("decoded").to_pylist()] == ["aaaaa b", "", "c" * BATCH_CHARS, "aab"]
    assert [batch.num_rows for batch in batches] == [2, 1, 1]
    assert not automaton.words and not automaton.closed


def test_invalid_bytes_decode_to_replacement_characters(folder):
    automaton = MergeAutomaton(*read_vocabulary(f"{folder}/byte_bpe_50k.json"))
    half = automaton.encode("é")[:4] if len(automaton.encode("é")) > 4 else np.array([automaton.arcs[b"\xc3"]], "<u4").tobytes()
    assert automaton.decode(half) == "\ufffd"


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_slots_are_a_permutation(size):
    slots = permute(np.arange(size), size, key=9)
    assert sorted(slots) == list(range(size))
    if size > 100:
        assert (slots != permute(np.arange(size), size, key=10)).any() and (np.diff(slots) != 1).mean() > 0.9


def test_shards_hold_every_token_in_its_slot(spark, folder, tmp_path):
    length, per_shard = 32, 50
    rows = documents()
    frame(spark, rows).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    placed = write_shards(docs, f"{tmp_path}/shards", f"{folder}/byte_bpe_50k.tiktoken", length, per_shard).collect()
    files = sorted(glob.glob(f"{tmp_path}/shards/shard=*/part*"), key=lambda f: int(f.split("shard=")[1].split("/")[0]))
    shards = [read_shard(open(f, "rb").read(), length) for f in files]
    assert {len(s) for s in shards[:-1]} == {per_shard}
    slots = np.concatenate(shards)
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(placed) == len(rows)
    for r in placed:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids + [50256]
        assert r.n_tokens == len(ids)
        start = slots[r.first_slot][r.offset :][: len(ids)]
        assert start.tolist() == ids[: len(start)]
        assert slots[r.last_slot][(r.offset + len(ids) - 1) % length] == 50256


def test_large_vocabularies_get_wide_tokens(spark, tmp_path):
    # A made-up vocabulary of all bytes and all pairs of bytes: 65,792 tokens.
    tokens = [bytes([a]) for a in range(256)] + [bytes([a, b]) for a in range(256) for b in range(256)]
    ranks = tmp_path / "pairs.tiktoken"
    ranks.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    spark.createDataFrame([(1, "ÿé the end")], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    write_shards(spark.read.parquet(f"{tmp_path}/docs"), f"{tmp_path}/shards", str(ranks), 16)
    (file,) = glob.glob(f"{tmp_path}/shards/shard=0/part*")
    ids = read_shard(open(file, "rb").read(), 16, WIDE)[0].tolist()
    assert max(ids) == len(tokens) > 65_535
    assert b"".join(tokens[i] for i in ids if i < len(tokens)).decode() == "ÿé the end"


def test_the_name_of_the_end_token_is_ordinary_text(spark, folder, tmp_path):
    text = "é<|endoftext|> and <|endoftext|>"  # made up for the test
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    rank_file = f"{folder}/byte_bpe_50k.tiktoken"
    (row,) = write_shards(spark.read.parquet(f"{tmp_path}/docs"), f"{tmp_path}/shards", rank_file, 64).collect()
    (file,) = glob.glob(f"{tmp_path}/shards/shard=0/part*")
    ids = read_shard(open(file, "rb").read(), 64)[0].tolist()
    labels = {int(rank): base64.b64decode(label) for label, rank in map(bytes.split, open(rank_file, "rb"))}
    assert ids.index(50256) == row.n_tokens - 1
    assert b"".join(labels[i] for i in ids[: row.n_tokens - 1]).decode() == text


def test_no_documents_give_no_shard(spark, folder, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_shards(docs, f"{tmp_path}/none", f"{folder}/byte_bpe_50k.tiktoken").count() == 0
    assert not os.path.exists(f"{tmp_path}/none")
    assert encode_documents(docs, f"{folder}/byte_bpe_50k.json").count() == 0
