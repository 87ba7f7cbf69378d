"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnvault.operators import audit, vault
from txnvault.plans import jobs
from txnvault.plans.refresh import high_water_mark, rows_since, satellite_tables, shared
from txnvault.sources.tables import append_raw, read_landing

PLANNED = [
    "landing",
    "hub_customer",
    "sat_customer_info_consecutive",
    "spending_by_category",
    "top_merchants",
    "anomaly_transactions",
    "status_corrections",
    "post_load_checks",
    "merchant_attribute_drift",
    "replayed_messages",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("name", PLANNED)
def test_each_scan_parses_once(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    scans = len(re.findall(r"FileScan parquet", plan))
    parses = len(re.findall(r"from_json\(", plan))
    assert parses <= scans


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.landing(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"value", "load_date"}


def test_month_bound_prunes_partitions(spark, tmp_path, sf001):
    location = str(tmp_path / "landing")
    append_raw(jobs.landing(spark, sf001), location)
    stored = read_landing(spark, location)
    mark = high_water_mark(stored)
    plan = _plan(rows_since(stored, mark))
    assert re.search(r"PartitionFilters: \[[^\]]*load_month", plan)


@pytest.mark.parametrize(
    "name", ["sat_customer_info_consecutive", "status_corrections", "burst_payments", "customer_current_profile"]
)
def test_windows_are_partitioned(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert specs and all(s.strip() for s in specs)


def test_look_back_windows_split_keys_by_day(spark, sf001):
    plan = _plan(jobs.sat_customer_info_consecutive(spark, sf001))
    specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert any("_bucket" in s for s in specs)


def test_boundary_join_keeps_the_look_back_partitioning(spark, sf001):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(jobs.sat_customer_info_consecutive(spark, sf001)).splitlines()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line and "_bucket" in line]
    assert joins
    # The rows side of the join is the look-back window itself, not a new exchange.
    assert all("Window [lag" in lines[i + 1] for i in joins)


def test_keep_one_combines_on_the_map_side(spark, sf001):
    plan = _plan(jobs.hub_customer(spark, sf001))
    partial = plan.find("partial_max(struct(")
    exchange = plan.rfind("Exchange hashpartitioning(customer_hash_key")
    assert partial > exchange > 0


def test_hot_customer_is_salted_in_the_anomaly_joins(spark, sf001):
    plan = _plan(jobs.anomaly_transactions(spark, sf001))
    assert "_salt" in plan and "xxhash64" in plan


def test_status_changes_read_the_messages_at_most_twice(spark, sf001):
    plan = _plan(jobs.status_corrections(spark, sf001))
    assert len(re.findall(r"FileScan parquet", plan)) <= 2


@pytest.mark.parametrize("build", [vault.link_transaction, vault.sat_transaction_details])
def test_transaction_tables_need_no_shuffle_of_their_own(spark, sf001, build):
    with shared(vault.by_transaction(jobs.landing(spark, sf001))) as rows:
        built = build(rows)
        assert built.collect()
        final = _plan(built).split("== Initial Plan ==")[0]
        assert len(re.findall(r"Exchange \w+partitioning", final)) == 1


def test_new_details_are_not_moved_to_find_the_known_ones(spark, tmp_path, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with shared(vault.ranked_by_transaction(jobs.landing(spark, sf001))) as rows:
            with satellite_tables(rows, "sat_transaction_details") as (_, seen):
                seen.where("hashdiff < '8'").write.parquet(f"{tmp_path}/seen")
                unknown = seen.where("hashdiff >= '8'").collect()
            known = spark.read.parquet(f"{tmp_path}/seen")
            with satellite_tables(rows, "sat_transaction_details", known) as (sat, fresh):
                assert unknown and Counter(fresh.collect()) == Counter(unknown)
                assert sat.collect()
                # From the satellite down to the landing rows, the only move is that of the landing rows.
                down = _plan(sat).split("== Initial Plan ==")[0]
                assert len(re.findall(r"Exchange \w+partitioning", down)) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_moved_rows_leave_derivable_keys_behind(spark, sf001):
    plan = _plan(vault.by_transaction(jobs.landing(spark, sf001)))
    before_the_move = plan[plan.index("Exchange hashpartitioning") :]
    assert "md5" in before_the_move and "account_hash_key" not in before_the_move


def test_moved_rows_leave_every_hash_key_behind(spark, sf001):
    plan = _plan(vault.by_transaction(jobs.landing(spark, sf001)))
    before_the_move = plan[plan.index("Exchange hashpartitioning") :]
    assert "hash_key" not in before_the_move


@pytest.mark.parametrize("build", [vault.hub_customer, vault.hub_account, vault.sat_customer_info])
def test_ranked_rows_move_without_the_columns_that_break_ties(spark, sf001, build):
    landed = jobs.landing(spark, sf001)
    # Ties made up for the test: rows that landed together and differ only behind the leading columns.
    tied = landed.withColumns({"customer_name": F.reverse("customer_name"), "record_source": F.lit("copy")})
    landing = landed.unionByName(tied)
    with shared(vault.ranked_by_transaction(landing)) as rows:
        built = build(rows)
        assert Counter(built.collect()) == Counter(build(landing).collect())
        assert "merchant_name" not in _plan(built).split("== Initial Plan ==")[0].split("InMemoryTableScan")[0]


def test_key_checks_join_no_tables(spark, sf001):
    checks = _plan(audit.post_load_checks({name: _keys_only(spark, name) for name in audit.VAULT_KEYS}))
    assert "Join" not in checks


def _keys_only(spark, name):
    columns = {*audit.VAULT_KEYS[name], *(column for child, column, *_ in audit.VAULT_PARENTS if child == name)}
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in sorted(columns)))
