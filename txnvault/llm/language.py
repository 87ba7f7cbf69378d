"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: N-grams of one to three characters fall into this many buckets; one more bucket takes what doesn't count.
N_BUCKETS = 1 << 16
N_GRAMS = (1, 2, 3)
#: Labelled documents per language that a model learns from, and the most languages it can tell apart.
TRAINING_DOCS = 5_000
MAX_LANGUAGES = 200
#: Characters scored at a time; a longer text is scored on its own.
RUN_CHARS = 1_000_000
#: A text's fit counts as many typical n-grams besides its own, so that a short one isn't judged by a few rare words.
TYPICAL_GRAMS = 50
#: How far a text's mean log-probability may lie below that of the lowest thousandth of known texts.
FLOOR_MARGIN = 1.5
#: One labelled document in so many is kept out of training, to set the floors.
HELD_OUT = 10
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

PREDICTED = "doc_id long, lang_pred string, score double"


def text_runs(texts: list[str]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of texts: which they are, their buckets for each n (rows) and character (columns), and where each text starts.

    Texts are lower-cased, with two line breaks after each, so no n-gram joins two texts.
    """
    start = 0
    while start < len(texts):
        end, chars = start, 0
        while end < len(texts) and (end == start or chars + len(texts[end]) <= RUN_CHARS):
            chars += len(texts[end])
            end += 1
        lowered = [t.lower() for t in texts[start:end]]
        codes = np.frombuffer("".join(t + "\n\n" for t in lowered).encode("utf-32-le", "replace"), np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(t) + 2 for t in lowered])])
        padded = np.concatenate([codes, np.zeros(max(N_GRAMS), np.uint32)])
        buckets = np.empty((len(N_GRAMS), len(codes)), np.int32)
        gram = np.zeros(len(codes), np.uint32)
        for n in range(1, max(N_GRAMS) + 1):
            gram = (gram + padded[n - 1 : n - 1 + len(codes)] + np.uint32(n)) * np.uint32(0x9E3779B1)
            gram ^= gram >> np.uint32(15)
            if n in N_GRAMS:
                buckets[N_GRAMS.index(n)] = gram % np.uint32(N_BUCKETS)
        for gap in (1, 2):
            buckets[:, starts[1:] - gap] = N_BUCKETS
        yield slice(start, end), buckets, starts[:-1]
        start = end


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter or a mark on one."""
    return np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(N_BUCKETS + 1, np.int64))
    for batch in batches:
        texts, languages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for language in set(languages):
            for _, buckets, _ in text_runs([t for t, x in zip(texts, languages) if x == language]):
                counts[language] += np.bincount(buckets.reshape(-1), minlength=N_BUCKETS + 1)
    for language, count in counts.items():
        found = np.flatnonzero(count[:N_BUCKETS])
        columns = [pa.array([language] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(count[found])]
        yield pa.record_batch(columns, ["lang", "bucket", "n"])


@dataclass
class LanguageModel:
    """Log-probabilities of the buckets (rows) in each language (columns), and of the languages."""

    languages: list[str]
    buckets: np.ndarray
    prior: np.ndarray

    def _totals(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of the texts with a letter: which they are, their buckets and starts, and each one's log-probability in each language."""
        lettered = np.array([i for i, t in enumerate(texts) if t and LETTER.search(t)], np.int64)
        for run, buckets, starts in text_runs([texts[i] for i in lettered]) if self.languages else ():
            total = np.tile(self.prior, (len(starts), 1))
            for row in buckets:
                total += np.add.reduceat(self.buckets[row], starts, dtype=np.float64)
            yield lettered[run], buckets, starts, total

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, and its probability; ``und`` and 0 for a text without a letter."""
        names = np.array([*self.languages, UNKNOWN], object)
        best, score = np.full(len(texts), len(self.languages)), np.zeros(len(texts))
        for at, _, _, total in self._totals(texts):
            best[at] = total.argmax(1)
            score[at] = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return names[best], score

    def fit(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The likeliest language of each text, and number and summed log-probability of its n-grams there.

        Only the longest n-grams count, and only those all of letters: numbers,
        addresses and markup say nothing about the language.
        """
        names = np.array([*self.languages, UNKNOWN], object)
        best, n_grams, fit = np.full(len(texts), len(self.languages)), np.zeros(len(texts)), np.zeros(len(texts))
        for at, buckets, starts, total in self._totals(texts):
            best[at] = total.argmax(1)
            lowered = "".join(texts[i].lower() + "\n\n" for i in at)
            letter = _letters()[np.frombuffer(lowered.encode("utf-32-le", "replace"), np.uint32)]
            whole = letter.copy()
            for n in range(1, max(N_GRAMS)):
                whole[:-n] &= letter[n:]
            language = np.repeat(best[at], np.diff([*starts, len(letter)]))
            n_grams[at] = np.add.reduceat(whole, starts, dtype=np.float64)
            fit[at] = np.add.reduceat(np.where(whole, self.buckets[buckets[-1], language], 0), starts, dtype=np.float64)
        return names[best], n_grams, fit


def train_languages(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Learn a model from ``doc_id``, ``text`` and ``lang``; rows without a text or a language are passed over.

    About ``docs_per_language`` documents of each language are used, chosen by
    a hash of their doc_id, so the same rows give the same model. The model has
    ``N_BUCKETS`` rows and at most ``MAX_LANGUAGES`` columns, whatever the
    size of the corpus; all languages are equally likely beforehand.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = labelled.where("lang is not null").groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("lang") == row.lang, F.lit(docs_per_language / row["count"])).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    counted = chosen.select("text", "lang").mapInArrow(_count_ngrams, "lang string, bucket int, n long")
    counts = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((N_BUCKETS + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"].to_numpy(dtype=object))] = counts["n"]
    smoothed = np.log((table + 0.1) / (table + 0.1).sum(0, keepdims=True))
    smoothed[N_BUCKETS] = 0
    return LanguageModel(languages, smoothed.astype(np.float32), np.zeros(len(languages)))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``lang_pred`` and
    ``score``, the language's probability among those of the model. A text
    that is null or has no letter gets ``und`` and 0, and so does every text if
    the model knows no language. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = shared.value.predict(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, PREDICTED)


def language_floors(labelled: DataFrame, model: LanguageModel) -> dict[str, tuple[float, float]]:
    """Typical and lowest fit of texts in each language, from labelled documents that the model didn't learn from."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, n, total = shared.value.fit(batch.column(0).to_pylist())
            told = (names == np.array(batch.column(1).to_pylist(), object)) & (n >= TYPICAL_GRAMS)
            yield pa.record_batch([pa.array(names[told], pa.string()), pa.array(total[told] / n[told])], ["lang", "fit"])

    found = labelled.where("lang is not null and text is not null").select("text", "lang").mapInArrow(fits, "lang string, fit double")
    rows = found.groupBy("lang").agg(F.percentile_approx("fit", [0.001, 0.5], 10_000).alias("fit")).collect()
    return {r.lang: (r.fit[1], r.fit[0] - FLOOR_MARGIN) for r in rows}


def in_known_language(texts: list[str | None], model: LanguageModel, floors: dict[str, tuple[float, float]]) -> np.ndarray:
    """Whether each text has a letter and fits its likeliest language; a language without a floor fits every text."""
    names, n, total = model.fit(texts)
    typical, lowest = np.array([floors.get(name, (0.0, -np.inf)) for name in names]).reshape(-1, 2).T
    lettered = np.array([bool(t and LETTER.search(t)) for t in texts], bool)
    return lettered & ((total + TYPICAL_GRAMS * typical) / (n + TYPICAL_GRAMS) >= lowest)


def known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that some of them are labelled with.

    A text goes if it has no letter, or if its n-grams are far less likely in
    its likeliest language than those of labelled texts. Without labels, every
    text with a letter stays. All columns stay as they are, and no text is shuffled.
    """
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(HELD_OUT)) == 0
    model = train_languages(docs.where(~held_out))
    shared = docs.sparkSession.sparkContext.broadcast((model, language_floors(docs.where(held_out), model)))

    # Only the texts go to Python, and only the verdicts come back.
    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series(in_known_language(texts.tolist(), *shared.value))

    return docs.where(known("text"))
