"""Suspicion scores: learned from flagged payments, stored, and better than chance."""

from __future__ import annotations


import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from txnvault.plans import jobs, scoring


@pytest.fixture(scope="module")
def payments(spark, sf01, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("scoring") / "payments")
    scoring.scored_inputs(jobs.landing(spark, sf01)).write.parquet(place)
    return spark.read.parquet(place)


def test_later_payments_are_ranked_by_a_stored_model(payments, tmp_path):
    earlier, later = (payments.where(f"load_date {side} timestamp '2026-02-22'") for side in ("<", ">="))
    scoring.train(earlier, f"{tmp_path}/model")
    scored = scoring.score(later, PipelineModel.load(f"{tmp_path}/model"))
    assert scored.count() == later.count() and scored.where("score is null or score < 0 or score > 1").isEmpty()
    rows = scored.collect()
    flagged, others = [r.score for r in rows if r.label], [r.score for r in rows if not r.label]
    higher = sum((a > b) + (a == b) / 2 for a in flagged for b in others) / (len(flagged) * len(others))
    assert scoring.quality(scored) == pytest.approx(higher)
    assert higher >= 0.85
    # A payment's own flag and its neighbours' flags change nothing.
    blind = scoring.score(later.withColumn("label", F.lit(0.0)), PipelineModel.load(f"{tmp_path}/model"))
    assert {(r.transaction_id, r.score) for r in blind.collect()} == {(r.transaction_id, r.score) for r in rows}


def test_scores_without_two_kinds_of_labels(payments, tmp_path):
    some = payments.limit(50).withColumn("category", F.lit("never seen"))
    for label in (0.0, 1.0):
        model = scoring.train(payments.withColumn("label", F.lit(label)), f"{tmp_path}/{label}")
        assert {r.score for r in scoring.score(some, model).collect()} == {label}
    assert {r.score for r in scoring.score(some, scoring.train(payments.limit(0), f"{tmp_path}/none")).collect()} == {0.0}
