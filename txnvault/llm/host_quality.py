"""Quality rules for documents and for the hosts they come from.

Simple counts on each text fail single documents. The failures are then
aggregated by host (the ``source`` column), and each host's failure rate is
shrunk towards the rate of all hosts with a beta prior fitted to them, so that
a host with few documents isn't judged on chance. A host whose shrunk rate is
above the limit takes its remaining documents with it. All steps are built-in
DataFrame functions, and a text never leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnvault.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 5


def _length_without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the counts that the rules use, one row per document.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words inside any five-word window that the text
    holds at least twice. Windows are compared by a 64-bit hash. A null text
    counts like an empty one.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n", -1), lambda line: _length_without(line, SPACES) > 0)
    split = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "source",
        _length_without(text, SPACES).cast("long").alias("word_chars"),
        (F.char_length(text) - _length_without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("words"),
    )
    measures = ["doc_id", "source", "word_chars", "n_symbols"]
    last = F.size("words") - WINDOW
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))))
    hashed = split.select(
        *measures,
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(windows, F.array().cast("array<long>")).alias("windows"),
    )
    measures += ["n_words", "n_dup_lines"]
    # Only a text that repeats a window is sorted, to find where.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    by_hash = hashed.select(*measures, F.when(repeats, placed).alias("placed"))
    same = lambda x, i: F.coalesce(F.get("placed", i)["h"] == x["h"], F.lit(False))
    found = F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    starts = by_hash.select(*measures, F.sort_array(F.transform(found, lambda x: x["i"])).alias("starts"))
    covered = F.transform("starts", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return starts.select(*measures, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """``source``, ``n_docs``, ``n_failed`` and ``failure_rate``, shrunk with an empirical beta prior.

    The prior's mean and strength come from the hosts' own rates by the method
    of moments. Hosts that differ no more than chance allows give a strong
    prior, with a strength of at most a thousand documents.
    """
    hosts = judged.where("source is not null").groupBy("source").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_pop(rate).alias("variance"),
        F.avg(1 / F.col("n_docs")).alias("noise"),
    ).first()
    if total.mean is None:
        return hosts.withColumn("failure_rate", F.lit(None).cast("double"))
    # The variance between hosts is the prior's plus that of counting a few documents.
    chance = total.mean * (1 - total.mean)
    excess = total.variance - chance * total.noise
    prior_docs = max(chance / excess - 1, 1.0) if excess > chance / 1000 else 1000.0
    return hosts.withColumn("failure_rate", (F.col("n_failed") + total.mean * prior_docs) / (F.col("n_docs") + prior_docs))


def judge_documents(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, max_host_failure_rate: float = 0.5
) -> DataFrame:
    """Judge every document by its own text and by its host.

    A document fails its own rules (``base_failed``) with fewer than
    ``min_words`` words, or when more than ``max_repeat_percent`` of its words
    lie in repeated windows. It is ``kept`` if it passes and its host's shrunk
    failure rate is at most ``max_host_failure_rate``. A document without a
    host is judged by its own text alone.

    Returns one row per row of ``docs``: ``doc_id``, the counts of
    :func:`text_measures`, ``base_failed``, ``kept`` and ``host_failure_rate``.
    Columns of ``docs`` other than ``doc_id``, ``text`` and ``source`` are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    # Stored, so that the texts are measured once for both the hosts and the documents.
    judged = stored(text_measures(docs).withColumn("base_failed", failed), "text-measures")
    hosts = host_failure_rates(judged).select("source", F.col("failure_rate").alias("host_failure_rate"))
    return judged.join(hosts, "source", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce("host_failure_rate", F.lit(0.0)) <= max_host_failure_rate)).alias("kept"),
        "host_failure_rate",
    )
