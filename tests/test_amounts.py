"""Amount quantiles from daily summaries, against the sorted amounts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from txnvault.plans import amounts, jobs, stored_jobs


def check(result, payments):
    groups = {}
    for r in payments.select("category", "currency", "amount").collect():
        groups.setdefault((r.category, r.currency), []).append(r.amount)
    rows = {(r.category, r.currency): r for r in result.collect()}
    assert {k: r.payment_count for k, r in rows.items()} == {k: len(v) for k, v in groups.items()}
    for key, row in rows.items():
        values = groups[key]
        assert row.p50 <= row.p95 <= row.p99
        for name, share in amounts.QUANTILES.items():
            assert row[name] in values
            assert sum(v < row[name] for v in values) <= (share + 0.01) * len(values)
            assert sum(v <= row[name] for v in values) >= (share - 0.01) * len(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_within_one_percent(spark, folder):
    data_dir = scale_dir(folder)
    check(stored_jobs.amount_quantiles(spark, data_dir), jobs.keep_first_version(spark, data_dir))


def test_new_days_are_added_without_the_earlier_ones(spark):
    # Made-up payments of 40 days: one large group, and a small one without a category.
    time = F.timestamp_seconds(F.lit(1769904000) + F.col("id") % 40 * 86400)
    payments = spark.range(60_000).select(
        time.alias("load_date"),
        F.when(F.col("id") % 1000 > 0, "fuel").alias("category"),
        F.lit("EUR").alias("currency"),
        (F.pmod(F.xxhash64("id"), F.lit(10_007)) / 100).alias("amount"),
    )
    location = f"{tempfile.mkdtemp(prefix='txnvault-amounts-')}/days"
    cut = F.lit(dt.date(2026, 2, 20))
    early, late = payments.where(F.to_date("load_date") < cut), payments.where(F.to_date("load_date") >= cut)
    check(amounts.amount_quantiles(amounts.add_days(early, location)), early)
    summaries = amounts.add_days(late, location)  # the earlier payments are not given again
    check(amounts.amount_quantiles(summaries), payments)
    assert amounts.add_days(payments, location).count() == summaries.count()
    assert amounts.amount_quantiles(summaries.limit(0)).count() == 0
