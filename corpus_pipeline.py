"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the documents that the one before it left, as a table of the
same columns, and the last one returns their tokens:

1. ``language``: documents in no known language go.
2. ``lines``: lines that repeat an earlier line, exactly or nearly, go, and with
   them documents that have no other line.
3. ``near_duplicates``: of each group of near copies the first document stays.
4. ``mix``: documents are taken, left out or repeated so that the sources reach
   their target weights, in training order.
5. ``tokens``: the texts become token ids.

``run`` writes every stage's result as Parquet and reads it for the next one. Rows
without an id and rows that repeat one are documents of their own in every stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnvault.llm.bpe import encode_documents
from txnvault.llm.jobs import tokenizer_file
from txnvault.llm.language import known_languages
from txnvault.llm.line_duplicates import repeated_lines, without_lines
from txnvault.llm.mixing import mix_documents
from txnvault.llm.near_duplicates import near_duplicate_groups
from txnvault.llm.store import stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_own_ids(stage: Stage) -> Stage:
    """Run a stage that needs a unique ``doc_id``; if ids are missing or repeated, on rows numbered in the order of their ids."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
            return stage(spark, docs, sf_dir)
        ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        numbered = ordered.withColumns({"__given_id": F.col("doc_id"), "doc_id": F.monotonically_increasing_id()})
        done = stage(spark, stored(numbered, "numbered-documents"), sf_dir)
        return done.withColumn("doc_id", F.col("__given_id")).select(docs.columns)

    return run_stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that no language of the labelled ones explains."""
    return known_languages(docs)


@with_own_ids
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one; a document made of nothing else goes."""
    return without_lines(docs, repeated_lines(docs))


@with_own_ids
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi")


@with_own_ids
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each copy that the mix takes, in training order."""
    _, mix = mix_documents(docs)
    taken = mix.select(F.col("doc_id").alias("__taken_id"), F.col("position").alias("__position"))
    return docs.join(taken, F.col("doc_id") == F.col("__taken_id")).orderBy("__position").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each row's text, and the text they decode to."""
    return encode_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
