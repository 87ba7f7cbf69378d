"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnvault.llm import bpe, host_quality, language, mixing, token_shards, url_rules
from txnvault.llm.centroids import cluster_vectors, with_inertia
from txnvault.llm.embedding_duplicates import linked_embeddings
from txnvault.llm.line_duplicates import repeated_lines
from txnvault.llm.near_duplicates import near_duplicate_groups
from txnvault.llm.passage_duplicates import without_repeated_passages
from txnvault.session import run_dir

#: Domains and paths the crawl must leave out, and the exceptions.
CRAWL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rank_file() -> str:
    """The same vocabulary as ranks."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the longest URL rule that fits it."""
    rules = spark.createDataFrame(CRAWL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    encoded = bpe.encode_documents(_documents(spark, data_dir), tokenizer_file())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of each document, repeats counted."""
    sizes, mix = mixing.mix_documents(_documents(spark, data_dir))
    taken = mix.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and whether it and its host pass the rules."""
    return host_quality.judge_documents(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_duplicate_groups(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that a quarter of the documents had no part in."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train_languages(docs.where(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors each embedding nearly equals, its group, and whether it is the one to keep."""
    return linked_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document with a word, its number of lines and the places of those that repeat an earlier line."""
    return repeated_lines(_documents(spark, data_dir))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order; return where each document lies in them."""
    return token_shards.write_shards(_documents(spark, data_dir), f"{run_dir(spark, 'token-shards')}/shards", rank_file())


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, with a digest of the words left."""
    left = without_repeated_passages(_documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, its distance from the centroid, and how tight the clusters are."""
    return with_inertia(cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")))
