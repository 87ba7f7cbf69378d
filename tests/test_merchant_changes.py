"""The merchant mart after each load equals one built anew from all rows so far."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of, scale_dir
from txnvault.operators import marts, vault
from txnvault.plans import jobs
from txnvault.plans.merchant_changes import MerchantMart
from txnvault.sources.tables import overwrite


def rebuilt(landing):
    tables = vault.link_transaction(landing), vault.sat_transaction_details(landing), vault.hub_merchant(landing)
    return Counter(rows_of(marts.top_merchants(*tables, history="current")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_equals_a_rebuild_after_each_load(spark, folder):
    work = tempfile.mkdtemp(prefix="txnvault-merchant-mart-")
    landing = overwrite(jobs.landing(spark, scale_dir(folder)), f"{work}/landing")
    mart, load = MerchantMart(spark, f"{work}/mart"), F.col("load_date")
    days = [dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 5), dt.datetime(2026, 2, 22), dt.datetime(2026, 4, 1)]
    for number, (start, end) in enumerate(zip(days, days[1:]), 1):
        part = landing.where((load >= F.lit(start)) & (load < F.lit(end)))
        assert Counter(rows_of(mart.add(part, number))) == rebuilt(landing.where(load < F.lit(end)))
        assert Counter(rows_of(mart.add(part, number))) == Counter(rows_of(mart.read(number)))


def test_moved_returning_and_renamed_rows(spark, sf001):
    """Invented later states of real rows: another merchant, an earlier version again, another category."""
    work = tempfile.mkdtemp(prefix="txnvault-merchant-mart-")
    first = overwrite(jobs.landing(spark, sf001).where("load_date < '2026-01-25'"), f"{work}/first")
    later = lambda rows, days: rows.withColumn("load_date", F.col("load_date") + F.make_dt_interval(F.lit(days)))
    part = lambda i: F.pmod(F.xxhash64("transaction_id"), F.lit(4)) == i
    other = first.agg(F.max("merchant_id")).first()[0]
    moved = first.where(part(0)).withColumn("merchant_id", F.lit(other)).withColumn("merchant_hash_key", F.md5(F.lit(other)))
    changed = first.where(part(1)).withColumn("category", F.lit("invented")).withColumn("merchant_name", F.lit("New name"))
    second = later(moved.unionByName(changed), 30)
    third = later(first.where(part(1)), 60)
    mart, so_far = MerchantMart(spark, f"{work}/mart"), None
    for number, rows in enumerate([first, second, third, first.limit(0)], 1):
        so_far = rows if so_far is None else so_far.unionByName(rows)
        assert Counter(rows_of(mart.add(rows, number))) == rebuilt(so_far)
    with pytest.raises(ValueError):
        mart.add(first, 6)
