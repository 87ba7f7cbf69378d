"""How likely payments are to be suspicious, learned from payments flagged before.

The model is a logistic regression on what the customer did in the day before the
payment, and on the payment's amount, category and currency. A payment's own flag
is only ever a label to learn from.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnvault.operators.activity import fraud_features
from txnvault.operators.dedup import keep_one
from txnvault.schemas import LANDING_SORT_KEY

NUMBERS = ["log_amount", "high_amount", "payments_before", "failed_before", "merchants_before", "log_amount_before", "first_visit"]
#: Texts are hashed into so many columns, so unseen ones need no treatment and the model has a fixed size.
TEXT_COLUMNS = 256
#: From here on, each doubling of an amount gets a weight of its own.
HIGH_AMOUNT = 1000


def scored_inputs(landing: DataFrame) -> DataFrame:
    """``transaction_id``, ``load_date``, ``label`` (1 if flagged) and the model's inputs for each payment with a readable time."""
    first = keep_one(landing, ["transaction_hash_key"], LANDING_SORT_KEY, "first")
    payments = fraud_features(landing).join(first.select("transaction_id", "load_date", "amount", "category", "currency", "is_suspicious"), "transaction_id")
    count = lambda c: F.log1p(F.col(c).cast("double")).alias(c)
    return payments.select(
        "transaction_id",
        "load_date",
        F.coalesce(F.col("is_suspicious"), F.lit(False)).cast("double").alias("label"),
        F.log1p("amount").alias("log_amount"),
        F.log(F.greatest(F.col("amount") / HIGH_AMOUNT, F.lit(1.0))).alias("high_amount"),
        *[count(c) for c in ("payments_before", "failed_before", "merchants_before")],
        F.log1p("amount_before").alias("log_amount_before"),
        F.col("new_merchant").cast("double").alias("first_visit"),
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("currency", F.lit("")).alias("currency"),
    )


def train(payments: DataFrame, location: str) -> PipelineModel | None:
    """Learn from all ``payments`` (of :func:`scored_inputs`) and store the model at ``location``; None if there are none.

    If no payment is flagged, the model gives every payment 0, and 1 if all are.
    """
    if payments.isEmpty():
        return None
    stages = [
        FeatureHasher(inputCols=["category", "currency"], outputCol="texts", numFeatures=TEXT_COLUMNS),
        VectorAssembler(inputCols=[*NUMBERS, "texts"], outputCol="features"),
        LogisticRegression(regParam=0.001),
    ]
    Pipeline(stages=stages).fit(payments).write().save(location)
    return PipelineModel.load(location)


def score(payments: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``transaction_id``, ``score`` (0 to 1; higher is more likely suspicious) and ``label`` of each payment. Without a model, scores are 0."""
    if model is None:
        return payments.select("transaction_id", F.lit(0.0).alias("score"), "label")
    return model.transform(payments).select("transaction_id", F.get(vector_to_array("probability"), F.lit(1)).alias("score"), "label")


def quality(scored: DataFrame) -> float:
    """The share of pairs of a flagged and an unflagged payment in which the flagged one has the higher score, ties counted half."""
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(scored)
