"""Properties: results do not depend on partitioning or row order, money
sums are exact, and the collapse operators agree with a brute-force version."""

from __future__ import annotations

import decimal
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import rows_of
from txnvault.functions.money import money_sum
from txnvault.operators.dedup import consecutive_changes, keep_one
from txnvault.plans import jobs
from txnvault.operators import marts, vault


def test_marts_do_not_depend_on_partitioning(spark, sf001):
    rows = jobs.landing(spark, sf001)
    shuffled = rows.repartition(7, F.rand(seed=3))
    for build in (
        lambda r: marts.spending_by_category(vault.link_transaction(r), vault.sat_transaction_details(r)),
        lambda r: vault.sat_customer_info(r, "consecutive"),
        lambda r: vault.hub_merchant(r),
    ):
        assert rows_of(build(rows)) == rows_of(build(shuffled)) or Counter(rows_of(build(rows))) == Counter(
            rows_of(build(shuffled))
        )


def test_category_totals_equal_merchant_totals(spark, sf001):
    rows = jobs.landing(spark, sf001)
    link, details = vault.link_transaction(rows), vault.sat_transaction_details(rows)
    by_category = marts.spending_by_category(link, details).agg(F.sum("transaction_count")).first()[0]
    by_merchant = marts.top_merchants(link, details, vault.hub_merchant(rows)).agg(F.sum("transaction_count")).first()[0]
    assert by_category == by_merchant


amounts = st.lists(
    st.decimals(min_value=decimal.Decimal("0.01"), max_value=decimal.Decimal("99999.999"), places=3),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(amounts)
def test_money_sum_is_exact(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "amount double").repartition(3)
    got = df.agg(money_sum("amount")).first()[0]
    want = sum(decimal.Decimal(repr(float(v))).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP) for v in values)
    assert got == float(want)


keyed = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5), st.sampled_from([None, "x", "y", "z"])),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None)
@given(keyed)
def test_keep_one_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(4)
    got = {r.k: (r.t, r.v) for r in keep_one(df, ["k"], ["t"], "last").collect()}
    want = {}
    for k, t, v in rows:
        key = (t, (v is not None, v or ""))
        if k not in want or key > want[k][0]:
            want[k] = (key, (t, v))
    assert got == {k: val for k, (_, val) in want.items()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 400), st.sampled_from(["A", "B"])), max_size=40))
def test_consecutive_changes_match_brute_force(spark, rows):
    # One row per (key, time): keep the first occurrence of each pair.
    seen, unique = set(), []
    for k, t, v in rows:
        if (k, t) not in seen:
            seen.add((k, t))
            unique.append((k, t, v))
    if not unique:
        return
    df = spark.createDataFrame(
        [(k, t * 3600, v) for k, t, v in unique], "k string, s long, v string"
    ).withColumn("ts", F.timestamp_seconds("s"))
    got = sorted((r.k, r.s, r.v) for r in consecutive_changes(df, "k", "ts", "v").collect())
    want = []
    for key in sorted({k for k, _, _ in unique}):
        prev = object()
        for _, t, v in sorted((x for x in unique if x[0] == key), key=lambda x: x[1]):
            if v != prev:
                want.append((key, t * 3600, v))
            prev = v
    assert got == sorted(want)


def test_json_digest_separates_exactly_the_different_triples(spark, odd):
    rows = jobs.customer_json_hashdiff(spark, odd)
    triple = F.to_json(F.array("customer_name", "customer_email", "customer_country"))
    per_digest = rows.groupBy("hashdiff").agg(F.count_distinct(triple).alias("n")).agg(F.max("n")).first()[0]
    per_triple = rows.groupBy(triple.alias("t")).agg(F.count_distinct("hashdiff").alias("n")).agg(F.max("n")).first()[0]
    assert per_digest == 1 and per_triple == 1
    # Made-up triples that the concatenated digest cannot tell apart.
    df = spark.createDataFrame(
        [("Ann", "aa@x", "NL"), ("Anna", "a@x", "NL"), (None, "a", "NL"), ("", "a", "NL")],
        "customer_name string, customer_email string, customer_country string",
    )
    digests = df.select(
        vault.customer_hashdiff("json").alias("j"), vault.customer_hashdiff("concat").alias("c")
    ).collect()
    assert len({r.j for r in digests}) == 4 and len({r.c for r in digests}) == 2
