"""Stored-table behaviour: versioned replace, merge by key, idempotent
appends, partition layout, and incremental vault loads equal to a rebuild."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of, scale_dir
from txnvault.operators import vault
from txnvault.plans import jobs
from txnvault.plans import refresh as rf
from txnvault.sources import tables


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="txnvault-storage-")


def test_overwrite_keeps_old_version_when_write_fails(spark):
    location = f"{_fresh()}/t"
    tables.overwrite(spark.createDataFrame([(1,), (2,)], "x int"), location)
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        tables.write_version(failing, location)
    assert sorted(r.x for r in tables.read_current(spark, location).collect()) == [1, 2]
    tables.overwrite(spark.createDataFrame([(5,)], "x int"), location)
    assert [r.x for r in tables.read_current(spark, location).collect()] == [5]


def test_upsert_replaces_by_key(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "k string, v int")
    merged = sorted(tables.upsert(target, batch, ["k"]).collect(), key=lambda r: (r.k is not None, r.k))
    assert [(r.k, r.v) for r in merged] == [(None, 40), ("a", 1), ("b", 20), ("c", 30)]


def test_upsert_of_two_hubs_equals_one_hub(spark, sf001):
    rows = jobs.landing(spark, sf001)
    cut = F.lit(dt.datetime(2026, 2, 22))
    early, late = rows.filter(F.col("load_date") < cut), rows.filter(F.col("load_date") >= cut)
    merged = tables.upsert(vault.hub_customer(early), vault.hub_customer(late), ["customer_hash_key"])
    assert Counter(rows_of(merged)) == Counter(rows_of(vault.hub_customer(rows)))


def test_append_is_idempotent_and_skips_empty(spark, sf001):
    location = f"{_fresh()}/landing"
    rows = jobs.landing(spark, sf001)
    assert tables.append_raw(rows, location, "stream-000000000000")
    assert not tables.append_raw(rows, location, "stream-000000000000")
    assert not tables.append_raw(rows.limit(0), location, "stream-000000000001")
    assert not os.path.exists(f"{location}/load_batch=stream-000000000001")
    stored = tables.read_landing(spark, location)
    assert stored.columns == rows.columns
    assert Counter(rows_of(stored)) == Counter(rows_of(rows))


@pytest.mark.parametrize("clustered", [False, True])
def test_partition_layout_sorted_files(spark, sf001, clustered):
    location = f"{_fresh()}/landing"
    rows = jobs.landing(spark, sf001).repartition(4)
    tables.write_partitioned(rows, location, clustered=clustered)
    months = sorted(os.path.basename(p) for p in glob.glob(f"{location}/load_month=*"))
    assert months == ["load_month=202601", "load_month=202602", "load_month=202603"]
    for path in glob.glob(f"{location}/load_month=*/*.parquet"):
        t = pq.read_table(path, columns=["load_date", "transaction_hash_key"]).to_pylist()
        keys = [(r["load_date"], r["transaction_hash_key"]) for r in t]
        assert keys == sorted(keys)
        month = int(path.split("load_month=")[1][:6])
        assert all(r["load_date"].year * 100 + r["load_date"].month == month for r in t)
    if clustered:
        for month_dir in glob.glob(f"{location}/load_month=*"):
            ranges = []
            for path in sorted(glob.glob(f"{month_dir}/*.parquet")):
                t = pq.read_table(path, columns=["load_date", "transaction_hash_key"]).to_pylist()
                keys = [(r["load_date"], r["transaction_hash_key"]) for r in t]
                ranges.append((keys[0], keys[-1]))
            assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def _vault_rows(v):
    return {name: Counter(rows_of(df)) for name, df in v.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_load_equals_rebuild(spark, folder):
    """Three loads, the second sharing its first load second with the end of
    the first, then a repeat of the last: the stored vault equals a rebuild."""
    data_dir = scale_dir(folder)
    rows = jobs.landing(spark, data_dir).cache()
    stamps = sorted({r[0] for r in rows.select("load_date").distinct().collect()})
    shared = stamps[len(stamps) // 3]
    second_cut = stamps[2 * len(stamps) // 3]
    d = F.col("load_date")
    half = F.xxhash64("transaction_hash_key", "event_timestamp") % 2 == 0
    parts = [
        rows.filter((d < F.lit(shared)) | ((d == F.lit(shared)) & half)),
        rows.filter(((d == F.lit(shared)) & ~half) | ((d > F.lit(shared)) & (d < F.lit(second_cut)))),
        rows.filter(d >= F.lit(second_cut)),
    ]
    work = _fresh()
    location, root = f"{work}/landing", f"{work}/warehouse"
    for part in parts:
        tables.append_raw(part, location)
        rf.load_vault(spark, tables.read_landing(spark, location), root)
    rf.load_vault(spark, tables.read_landing(spark, location), root)
    stored = rf.Warehouse(spark, root).vault()
    assert _vault_rows(stored) == _vault_rows(rf.build_vault(rows))


def test_refresh_rerun_changes_nothing(spark, sf001):
    work = _fresh()
    landing = jobs.landing(spark, sf001)
    first = sorted(rf.refresh(spark, landing, f"{work}/w").collect())
    wh = rf.Warehouse(spark, f"{work}/w")
    before = {n: Counter(rows_of(wh.read(n))) for n in rf.VAULT_TABLES + rf.MARTS}
    second = sorted(rf.refresh(spark, landing, f"{work}/w").collect())
    after = {n: Counter(rows_of(wh.read(n))) for n in rf.VAULT_TABLES + rf.MARTS}
    assert first == second and before == after
    names = [r.table_name for r in rf.refresh(spark, landing, f"{work}/w", layers=["marts"]).collect()]
    assert names == rf.MARTS


def test_retry_gives_up_after_three(spark):
    calls = []

    def flaky():
        calls.append(1)
        raise RuntimeError("down")

    with pytest.raises(RuntimeError):
        rf.with_retries(flaky, retries=3, wait_seconds=0)
    assert len(calls) == 4


@pytest.mark.parametrize(
    "name",
    [
        "hub_customer",
        "hub_account",
        "hub_merchant",
        "link_transaction",
        "sat_transaction_details",
        "sat_customer_info",
        "spending_by_category",
        "top_merchants",
        "anomaly_transactions",
        "post_load_checks",
        "rejected_events",
    ],
)
def test_stored_tables_read_back_as_defined(spark, sf001, name):
    from txnvault.plans import stored_jobs

    stored = getattr(stored_jobs, name)(spark, sf001)
    defined = getattr(jobs, name)(spark, sf001)
    assert stored.columns == defined.columns
    assert Counter(rows_of(stored)) == Counter(rows_of(defined))
    if name in ("spending_by_category", "top_merchants"):
        totals = [r.total_amount for r in stored.collect()]
        assert totals == sorted(totals, reverse=True)


def _three_parts(rows):
    stamps = sorted({r[0] for r in rows.select("load_date").distinct().collect()})
    a, b = stamps[len(stamps) // 3], stamps[2 * len(stamps) // 3]
    d = F.col("load_date")
    return [rows.filter(d < F.lit(a)), rows.filter((d >= F.lit(a)) & (d < F.lit(b))), rows.filter(d >= F.lit(b))]


def test_loads_write_deltas_and_compaction_keeps_content(spark, sf001):
    rows = jobs.landing(spark, sf001).cache()
    work = _fresh()
    location, root = f"{work}/landing", f"{work}/warehouse"
    for part in _three_parts(rows):
        tables.append_raw(part, location)
        rf.load_vault(spark, tables.read_landing(spark, location), root, compact_after=100)
    wh = rf.Warehouse(spark, root)
    kinds = [v.kind for v in tables.committed(spark, wh.location("link_transaction"))]
    assert kinds == ["full", "delta", "delta"]
    before = _vault_rows(wh.vault())
    rf.load_vault(spark, tables.read_landing(spark, location), root, compact_after=2)
    assert tables.committed(spark, wh.location("link_transaction"))[-1].kind == "full"
    assert _vault_rows(wh.vault()) == before == _vault_rows(rf.build_vault(rows))


def test_recovers_when_a_load_stopped_between_satellite_and_seen(spark, sf001):
    rows = jobs.landing(spark, sf001).cache()
    first, second, third = _three_parts(rows)
    work = _fresh()
    location, root = f"{work}/landing", f"{work}/warehouse"
    tables.append_raw(first, location)
    rf.load_vault(spark, tables.read_landing(spark, location), root)
    tables.append_raw(second, location)
    rf.load_vault(spark, tables.read_landing(spark, location), root)
    tables.append_raw(third, location)
    # A load that wrote the satellite delta and then stopped.
    wh = rf.Warehouse(spark, root)
    landing = tables.read_landing(spark, location)
    name = "sat_transaction_details"
    mark = wh.mark(name)
    end = rf.high_water_mark(landing)
    fresh = rf._first_seen(rf.rows_since(landing, mark), name, wh.read(f"_seen/{name}").filter(
        F.col("load_date") < rf.mark_timestamp(mark)
    ))
    wh.write_delta(name, rf._satellite_from_first(fresh, name), start=mark, end=end)
    rf.load_vault(spark, landing, root)
    assert _vault_rows(wh.vault()) == _vault_rows(rf.build_vault(rows))


def test_files_of_an_uncommitted_attempt_are_never_read(spark, sf001):
    import pyarrow as pa

    location = f"{_fresh()}/landing"
    rows = jobs.landing(spark, sf001)
    # Leftovers of an attempt that died while committing: data files, no marker.
    partial = f"{location}/load_batch=stream-000000000007/attempt=a000/load_month=202602"
    os.makedirs(partial)
    sample = rows.limit(5).toPandas().drop(columns=["load_month"])
    pq.write_table(pa.Table.from_pandas(sample, preserve_index=False), f"{partial}/part-0.parquet")
    assert tables.read_landing(spark, location).count() == 0
    assert tables.append_raw(rows, location, "stream-000000000007")
    assert Counter(rows_of(tables.read_landing(spark, location))) == Counter(rows_of(rows))
    assert not tables.append_raw(rows, location, "stream-000000000007")
