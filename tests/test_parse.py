"""Parsing and validation against an independent row-by-row reference in
plain Python, over every stored message, plus hand-written edge cases."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from txnvault.functions.hashing import plain_number_text
from txnvault.operators import ingest
from txnvault.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA
from txnvault.sources.topic import read_messages

TEXT = [c for c in EVENT_COLUMNS if c not in ("amount", "is_suspicious")]
SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


def reference_parse(value: bytes | None) -> dict:
    """What one message value parses to, field by field."""
    empty = dict.fromkeys(EVENT_COLUMNS)
    if not value:
        return empty
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, json.JSONDecodeError):
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for c in TEXT:
        v = obj.get(c)
        out[c] = v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))
    a = obj.get("amount")
    if isinstance(a, bool):
        out["amount"] = None
    elif isinstance(a, (int, float)):
        out["amount"] = float(a)
    elif isinstance(a, str) and a in SPECIAL:
        out["amount"] = SPECIAL[a]
    else:
        out["amount"] = None
    f = obj.get("is_suspicious")
    out["is_suspicious"] = f if isinstance(f, bool) else None
    return out


def reference_reason(value: bytes | None, e: dict) -> str | None:
    if all(v is None for v in e.values()):
        try:
            if isinstance(json.loads(value.decode("utf-8")), dict):
                pass
            else:
                return "unparsable"
        except Exception:
            return "unparsable"
    for c in ("transaction_id", "customer_id", "merchant_id"):
        if e[c] is None:
            return f"missing_{c}"
    a = e["amount"]
    if a is None:
        return "missing_amount"
    if not math.isnan(a) and a <= 0:
        return "non_positive_amount"
    if math.isnan(a) or a >= 1e16:
        return "amount_out_of_range"
    return None


def _key(row: dict) -> tuple:
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in (row[c] for c in EVENT_COLUMNS))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parse_matches_reference(spark, folder):
    data_dir = scale_dir(folder)
    values = pq.read_table(f"{data_dir}/txn_messages.parquet", columns=["value"]).column("value").to_pylist()
    expected = Counter(_key(reference_parse(v)) for v in values)
    parsed = ingest.parse_events(read_messages(spark, data_dir)).drop("load_date")
    got = Counter(_key(r.asDict()) for r in parsed.collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reasons_match_reference(spark, folder):
    data_dir = scale_dir(folder)
    table = pq.read_table(f"{data_dir}/txn_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    expected = Counter()
    for row in table:
        reason = reference_reason(row["value"], reference_parse(row["value"]))
        if reason is not None:
            expected[(row["partition"], row["offset"], reason)] += 1
    rejected = ingest.rejected_events(read_messages(spark, data_dir)).collect()
    assert Counter((r["partition"], r["offset"], r["reason"]) for r in rejected) == expected
    valid = ingest.filter_valid(ingest.parse_events(read_messages(spark, data_dir))).count()
    assert valid + len(rejected) == len(table)


def _messages(spark, values):
    now = dt.datetime(2026, 2, 1, 12, 0, 0)
    rows = [(None, v, "transactions", 0, i, now, 0, now) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Made-up messages for the edge cases of the parser and the validity filter.
BASE = {"transaction_id": "t", "customer_id": "c", "merchant_id": "m", "amount": 10.5}
CASES = [
    (b'{"transaction_id": "t", "amount": 1', "unparsable"),
    (b'[{"transaction_id": "t"}]', "unparsable"),
    (b"", "unparsable"),
    (None, "unparsable"),
    (b"\xff\xfe\x00junk", "unparsable"),
    (b"{}", "missing_transaction_id"),
    (json.dumps({**BASE, "amount": 5}).encode(), None),
    (json.dumps({**BASE, "amount": "12.5"}).encode(), "missing_amount"),
    (json.dumps({**BASE, "amount": "NaN"}).encode(), "amount_out_of_range"),
    (json.dumps({**BASE, "amount": "Infinity"}).encode(), "amount_out_of_range"),
    (json.dumps({**BASE, "amount": "-Infinity"}).encode(), "non_positive_amount"),
    (json.dumps({**BASE, "amount": 0}).encode(), "non_positive_amount"),
    (json.dumps({**BASE, "amount": -3.2}).encode(), "non_positive_amount"),
    (json.dumps({**BASE, "amount": 1e16}).encode(), "amount_out_of_range"),
    (json.dumps({**BASE, "amount": 1e20}).encode(), "amount_out_of_range"),
    (json.dumps({**BASE, "transaction_id": 7}).encode(), None),
    (json.dumps({**BASE, "transaction_id": ""}).encode(), None),
    (json.dumps({**BASE, "is_suspicious": "yes"}).encode(), None),
    (json.dumps({**BASE, "is_suspicious": 1}).encode(), None),
    (json.dumps({**BASE, "channel": "web", "note": "x" * 5000}).encode(), None),
    (json.dumps({**BASE, "customer_id": None}).encode(), "missing_customer_id"),
    (json.dumps({k: v for k, v in BASE.items() if k != "merchant_id"}).encode(), "missing_merchant_id"),
    (json.dumps({**BASE, "amount": "+INF"}).encode(), "missing_amount"),
    (json.dumps({**BASE, "amount": "-INF"}).encode(), "missing_amount"),
    (json.dumps({**BASE, "amount": "+Infinity"}).encode(), "missing_amount"),
    (b'{"transaction_id": "t", "customer_id": "c", "merchant_id": "m", "amount": 1e400}', "amount_out_of_range"),
]


def test_edge_cases(spark):
    messages = _messages(spark, [v for v, _ in CASES])
    reasons = {r["offset"]: r["reason"] for r in ingest.rejected_events(messages).collect()}
    for i, (value, reason) in enumerate(CASES):
        assert reasons.get(i) == reason, (value, reasons.get(i), reason)
    parsed = ingest.parse_events(messages).collect()
    assert parsed[15]["transaction_id"] == "7"
    assert parsed[6]["amount"] == 5.0
    assert parsed[7]["amount"] is None and parsed[7]["transaction_id"] == "t"
    assert parsed[17]["is_suspicious"] is None
    stamped = ingest.stamp_load(ingest.filter_valid(ingest.parse_events(messages))).collect()
    assert all(r["is_suspicious"] is False for r in stamped)
    assert {r["load_month"] for r in stamped} == {202602}


def test_hash_values(spark):
    df = spark.createDataFrame([("C0001",), ("",), (None,)], "id string")
    from txnvault.functions.hashing import hash_key, null_safe_hash_key

    got = df.select(hash_key("id").alias("h"), null_safe_hash_key("id").alias("n")).collect()
    assert got[0]["h"] == "fa70449406c9203180e3491ab99a973e"
    assert got[1]["h"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert got[2]["h"] is None and got[2]["n"] == "696b031073e74bf2cb98e5ef201d4aa3"
    assert hashlib.md5(b"UNKNOWN").hexdigest() == got[2]["n"]


def _python_plain(x: float) -> str:
    from decimal import Decimal

    text = format(Decimal(repr(x)), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def test_plain_number_text(spark):
    values = [100.0, 12.5, 15000000.25, 0.001, 0.0001, 1e-7, 123.456, 9e9, 1e15 + 0.25, 9999999999999998.0,
              5000.01, 0.1 + 0.2, 1234567.0, 12345678.9, 2.5e-5, 1e21, 7.0, 1.0E7, 99.99]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_number_text("x")).collect()]
    assert got == [_python_plain(v) for v in values]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_plain_number_text_on_every_amount(spark, folder):
    data_dir = scale_dir(folder)
    amounts = ingest.parse_events(read_messages(spark, data_dir)).filter(
        F.col("amount").isNotNull() & ~F.isnan("amount") & (F.abs("amount") < F.lit(1e300))
    )
    rows = amounts.select("amount", plain_number_text("amount").alias("t")).distinct().collect()
    assert rows
    for r in rows:
        if math.isinf(r["amount"]):
            continue
        assert r["t"] == _python_plain(r["amount"]), r


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_outbox_messages_parse_back(spark, folder):
    from txnvault.plans import jobs
    from txnvault.sources.topic import to_messages

    data_dir = scale_dir(folder)
    outbox = spark.read.parquet(f"{data_dir}/txn_outbox.parquet")
    messages = to_messages(outbox)
    keys = Counter(None if r.key is None else bytes(r.key).decode("utf-8") for r in messages.collect())
    assert keys == Counter(r.transaction_id for r in outbox.collect())
    back = ingest.parse_events(messages.withColumn("load_date", F.current_timestamp())).drop("load_date")
    assert Counter(_key(r.asDict()) for r in back.collect()) == Counter(
        _key(r.asDict()) for r in outbox.select(*EVENT_COLUMNS).collect()
    )
    assert jobs.publish_outbox(spark, data_dir).count() == outbox.count()
