"""Pending money at day ends, and what parsing loses of events, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

from txnvault.operators.drift import schema_drift
from txnvault.operators.exposure import pending_by_day
from txnvault.schemas import MESSAGE_SCHEMA


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, n, hour, tzinfo=dt.timezone.utc)


def test_pending_money_at_day_ends(spark):
    versions = [
        ("open", "pending", "EUR", 10.005, day(1, 23)),  # never settles
        ("settled", "pending", "EUR", 5.0, day(1)),
        ("settled", "completed", "EUR", 5.0, day(3)),  # pending at the end of days 1 and 2
        ("same day", "pending", "EUR", 7.0, day(2, 1)),
        ("same day", "failed", "EUR", 7.0, day(2, 2)),  # never pending at a day's end
        ("moved", "pending", "EUR", 1.0, day(2)),
        ("moved", "pending", None, 2.0, day(4)),  # still pending, but in no known currency
        ("other case", "Pending", "EUR", 1.0, day(1)),
        ("last", None, "USD", 1.0, day(5)),
    ]
    schema = "link_hash_key string, status string, currency string, amount double, load_date timestamp"
    found = pending_by_day(spark.createDataFrame(versions, schema)).collect()
    assert sorted((r.day.day, r.currency or "", r.pending_count, r.pending_amount) for r in found) == [
        (1, "EUR", 2, 15.01),
        (2, "EUR", 3, 16.01),
        (3, "EUR", 2, 11.01),
        (4, "", 1, 2.0),
        (4, "EUR", 1, 10.01),
        (5, "", 1, 2.0),
        (5, "EUR", 1, 10.01),
    ]
    assert pending_by_day(spark.createDataFrame([], schema)).count() == 0


def test_fields_and_types_that_parsing_loses(spark):
    # Made-up events whose producers changed fields and types.
    values = [
        json.dumps({"amount": 1.5, "status": "failed", "note": {"amount": "x"}, "Status": "x", "category": None}),
        json.dumps({"amount": "1.5", "status": 5, "is_suspicious": 1, "note": None}),
        '{"am\\u006funt": "NaN", "note": [1], "": true}',
        "[1]",
        '{"amount": 1',
        "",
        None,
    ]
    rows = [(None, None if v is None else v.encode(), "t", 0, i, day(1), 0, day(i + 1)) for i, v in enumerate(values)]
    found = schema_drift(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert {(r.field_name, r.json_type): (r.row_count, r.lost_count) for r in found} == {
        ("amount", "number"): (1, 0),
        ("amount", "string"): (2, 1),
        ("status", "string"): (1, 0),
        ("status", "number"): (1, 0),
        ("Status", "string"): (1, 1),
        ("category", "null"): (1, 0),
        ("is_suspicious", "number"): (1, 1),
        ("note", "object"): (1, 1),
        ("note", "null"): (1, 0),
        ("note", "array"): (1, 1),
        ("", "boolean"): (1, 1),
    }
