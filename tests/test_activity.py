"""Looking back along a customer's payments, against a plain loop over all pairs."""

from __future__ import annotations

import datetime as dt
import random

from txnvault.operators import activity

HOUR = 3600


def made_up_payments() -> list[tuple]:
    """Made-up payments: one busy customer over three days, ties, and gaps of exactly a day and half an hour."""
    rng = random.Random(1)
    times = [("busy", rng.randrange(0, 72 * HOUR, 20)) for _ in range(400)]
    times += [("exact", t) for t in (0, 0, 24 * HOUR, 24 * HOUR + 1, 24 * HOUR + 1801, 24 * HOUR + 3601, 48 * HOUR)]
    times += [("midnight", 24 * HOUR - 900 + 600 * i) for i in range(8)] + [("", 5)]
    return [
        (f"t{i}", customer, f"m{rng.randrange(6)}", rng.choice(["failed", "completed", "FAILED", None]), rng.randrange(1, 9999) / 100, t)
        for i, (customer, t) in enumerate(times)
    ]


def frame(spark, monkeypatch):
    rows = spark.createDataFrame(made_up_payments(), "transaction_id string, customer_id string, merchant_id string, status string, amount double, t long")
    monkeypatch.setattr(activity, "timed_payments", lambda df: df.selectExpr("*", "timestamp_seconds(t) AS event_time").drop("t"))
    return rows.repartition(4)


def seconds(time: dt.datetime) -> int:
    return int(time.timestamp())


def test_features_equal_a_plain_loop(spark, monkeypatch):
    payments = made_up_payments()
    found = {r.transaction_id: r for r in activity.fraud_features(frame(spark, monkeypatch)).collect()}
    assert len(found) == len(payments)
    for name, customer, merchant, _, _, t in payments:
        earlier = [p for p in payments if p[1] == customer and p[5] < t]
        recent = [p for p in earlier if p[5] >= t - 24 * HOUR]
        row = found[name]
        assert (row.payments_before, row.failed_before) == (len(recent), sum(p[3] == "failed" for p in recent))
        assert row.merchants_before == len({p[2] for p in recent})
        assert row.amount_before == round(sum(round(p[4] * 100) for p in recent)) / 100
        assert row.new_merchant == (merchant not in {p[2] for p in earlier})


def test_sessions_equal_a_plain_loop(spark, monkeypatch):
    sessions = []
    for p in sorted(made_up_payments(), key=lambda p: (p[1], p[5])):
        if sessions and sessions[-1][-1][1] == p[1] and p[5] - sessions[-1][-1][5] <= 1800:
            sessions[-1].append(p)
        else:
            sessions.append([p])
    expected = {
        (s[0][1], s[0][5], s[-1][5], len(s), sum(p[3] == "failed" for p in s), len({p[2] for p in s}), sum(round(p[4] * 100) for p in s) / 100)
        for s in sessions
    }
    found = activity.payment_sessions(frame(spark, monkeypatch)).collect()
    assert {(r[0], seconds(r[1]), seconds(r[2]), *r[3:]) for r in found} == expected and len(found) == len(expected)
