"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.llm.sampling import held_out, sample_rows

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 20_000
LONGEST_NGRAM = 5
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Scored words that a task remembers.
MEMORY = 200_000


class Model(NamedTuple):
    """Languages, and the log frequencies of words and n-grams in each."""

    languages: list[str]
    terms: dict[str, np.ndarray]
    missing: np.ndarray


def ngrams(word: str, n: int) -> list[str]:
    """Character n-grams of a word, its ends marked by spaces."""
    word = f" {word} "
    return [word[k:k + n] for k in range(len(word) - n + 1)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (length 0) and n-grams (their length) of each language, with their counts."""
    found = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found[lang].update(LETTERS.findall((text or "").lower()))
    for lang, counts in found.items():
        grams = [Counter() for _ in range(LONGEST_NGRAM)]
        for word, n in counts.items():
            for k, own in enumerate(grams):
                for gram in ngrams(word, k + 1):
                    own[gram] += n
        for length, own in enumerate([counts, *grams]):
            yield pa.record_batch({"lang": pa.array([lang] * len(own), pa.string()),
                                   "length": pa.array([length] * len(own), pa.int32()),
                                   "term": pa.array(list(own), pa.string()), "n": pa.array(list(own.values()), pa.int64())})


def fit_language_model(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                       max_terms: int | None = MAX_TERMS) -> Model:
    """Learn from about ``max_rows`` labelled documents outside the held-out quarter.

    The commonest ``max_terms`` words and n-grams of each length are kept per language, all with None; n-grams
    have keys that start with a space, so none is taken for a word.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out())
    counts = (sample_rows(known, "doc_id", max_rows).select("lang", "text")
              .mapInArrow(_count_terms, "lang string, length int, term string, n long")
              .groupBy("lang", "length", "term").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "term")
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy("lang", "length")))
    if max_terms is not None:
        counts = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_terms).drop("place")
    rows = counts.toArrow().to_pylist()
    languages = sorted({row["lang"] for row in rows})
    column = {lang: k for k, lang in enumerate(languages)}
    totals = np.ones(len(languages))
    terms: dict[str, np.ndarray] = {}
    for row in rows:
        k = column[row["lang"]]
        totals[k] = max(totals[k], row["total"])
        key = " " + row["term"] if row["length"] else row["term"]
        terms.setdefault(key, np.full(len(languages), np.nan))[k] = math.log(row["n"] / row["total"])
    missing = -np.log(totals) - 1
    for value in terms.values():
        np.copyto(value, missing, where=np.isnan(value))
    return Model(languages, terms, missing)


class WordScores(dict):
    """Row of each word in a matrix of scores per language; unseen words back off when first met."""

    def __init__(self, model: Model):
        self.model, self.matrix = model, np.empty((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.empty_like(self.matrix)])
        self.matrix[row] = self.score(word)
        return row

    def score(self, word: str) -> np.ndarray:
        terms = self.model.terms
        if word in terms:
            return terms[word]
        for n in range(LONGEST_NGRAM, 0, -1):
            known = [terms[key] for gram in ngrams(word, n) if (key := " " + gram) in terms]
            if known:
                return np.mean(known, axis=0)
        return self.model.missing


def _predictor(shared):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = WordScores(model)
        for batch in batches:
            names, values = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                found = LETTERS.findall(text.lower()) if model.languages else []
                if not found or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    values.append(0.0)
                    continue
                rows = np.fromiter(map(scores.__getitem__, found), np.int64, len(found))
                mean = scores.matrix[rows].mean(axis=0)
                chance = np.exp(mean - mean.max())
                best = int(mean.argmax())
                names.append(model.languages[best])
                values.append(float(chance[best] / chance.sum()))
                if len(scores) > MEMORY:
                    scores = WordScores(model)
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()),
                                   "score": pa.array(values, pa.float64())})

    return predict


def detect_languages(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS, max_terms: int | None = MAX_TERMS) -> DataFrame:
    """Predict the language of each whole text from those that labelled documents have.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``lang`` only serves for training.  Returns a
    row per document: ``doc_id``, ``held_out`` (true for the quarter of ids kept from training),
    ``lang_pred`` and ``score``, the winner's share from 0 to 1.

    ``max_terms`` bounds the model's memory: the commonest terms kept of each length and language, or
    None for all.  A word that the model knows counts with its log frequency in each language, an unseen one with
    the mean of its longest known character n-grams.  Texts that are null or have no letter get
    ``und`` with a score of 0, and so does every text if no document is labelled.  Ties go to the
    first language by code point.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_language_model(docs, max_rows, max_terms))
    return (docs.select("doc_id", "text").mapInArrow(_predictor(shared), "doc_id long, lang_pred string, score double")
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score"))
