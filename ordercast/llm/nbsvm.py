"""Quality classifier: a linear support vector machine on naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.sampling import held_out, sample_rows
from ordercast.llm.tables import broadcast_if_small
from ordercast.llm.words import LOWER, U64, chunks, range_hashes, windows, words

SLOTS = 1 << 18
MAX_TRAINING_ROWS = 10_000
THRESHOLD = 0.7
COST = 1.0
PASSES = 15

#: Word shapes: letters by case, digits and other bytes as they are.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[97:123] = SHAPE[128:] = ord("a")
SHAPE[65:91] = ord("A")
SHAPE[48:58] = ord("0")


class Model(NamedTuple):
    """Weight per slot, the log-count ratio included; bias; slope and offset of the score."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _shape_hashes(data: np.ndarray, found) -> np.ndarray:
    """Hash of each word's first and last three shape bytes."""
    shape = SHAPE[data].astype(U64)
    last = found.end - 1
    total = np.zeros(len(last), U64)
    for at in (found.start, np.minimum(found.start + 1, last), np.maximum(last - 2, found.start),
               np.maximum(last - 1, found.start), last):
        total = total * U64(257) + shape[at]
    return total


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, sizes, slots)`` for chunks of texts: the distinct hashed n-grams of each.

    The n-grams are words, and runs of one and two word shapes; a shape also tells whether the
    word repeats the one before it.
    """
    for first, data, offsets in chunks(texts):
        rows = len(offsets) - 1
        found = words(data, offsets)
        hashes = range_hashes(LOWER[data], found.start, found.end)
        again = np.zeros(len(hashes), U64)
        again[1:] = (hashes[1:] == hashes[:-1]) & (found.doc[1:] == found.doc[:-1])
        shapes = _shape_hashes(data, found) * U64(2) + again
        one, _ = windows(shapes, found.doc, 1)
        two, at = windows(shapes, found.doc, 2)
        slots = np.concatenate([hashes, one, two]) % U64(SLOTS)
        owner = np.concatenate([found.doc, found.doc, found.doc[at]]).astype(U64)
        keys = np.unique(owner * U64(SLOTS) + slots)
        yield (first, np.bincount((keys // U64(SLOTS)).astype(np.int64), minlength=rows),
               (keys % U64(SLOTS)).astype(np.int32))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sizes, slots in text_features(batch["text"]):
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, len(sizes)),
                                   "label": batch["label"].slice(first, len(sizes)),
                                   "slots": pa.ListArray.from_arrays(ends, slots)})


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of how much likelier each n-gram is in good texts than in others, with add-one smoothing."""
    counts = [np.ones(SLOTS), np.ones(SLOTS)]
    for slots, label in zip(rows, good, strict=True):
        counts[int(label)][slots] += 1
    bad, fine = (c / c.sum() for c in counts)
    return np.log(fine / bad)


def _unit(values: np.ndarray) -> np.ndarray:
    length = np.sqrt((values * values).sum())
    return values / length if length else values


def fit_svm(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray,
            cost: float = COST, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Hinge-loss weights and bias by dual coordinate descent, one example's multiplier at a time."""
    weights, bias, dual = np.zeros(SLOTS), 0.0, np.zeros(len(rows))
    values = [_unit(ratios[slots]) for slots in rows]
    sign = np.where(good, 1.0, -1.0)
    # each class weighs the same in total
    limit = np.where(good, cost * len(good) / max(1, 2 * good.sum()), cost * len(good) / max(1, 2 * (~good).sum()))
    shuffled = np.random.default_rng(0)
    for _ in range(passes):
        for k in shuffled.permutation(len(rows)):
            slots, x = rows[k], values[k]
            slope = sign[k] * (weights[slots] @ x + bias) - 1
            moved = min(max(dual[k] - slope / ((x @ x) + 1), 0.0), limit[k])
            if moved != dual[k]:
                step = (moved - dual[k]) * sign[k]
                weights[slots] += step * x
                bias += step
                dual[k] = moved
    return weights, bias


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margin to the chance of a good text, by Newton steps."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    n_good = good.sum()
    aim = np.where(good, (n_good + 1) / (n_good + 2), 1 / (len(good) - n_good + 2))
    theta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta - np.linalg.solve(hessian, x.T @ (p - aim) + 1e-3 * (theta - [1.0, 0.0]))
    return float(max(theta[0], 1e-3)), float(theta[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Fit on about ``max_rows`` labelled documents outside the held-out quarter.

    The sample's hashed n-grams are a few megabytes per thousand documents and are fitted on the
    driver.  A fifth of them only sets the curve from margins to scores.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", (F.col("quality") == 1).alias("label"))
    chosen = broadcast_if_small(sample_rows(known, "doc_id", max_rows))
    table = (docs.select("doc_id", "text").join(chosen, "doc_id")
             .mapInArrow(_training_rows, "doc_id long, label boolean, slots array<int>").toArrow().sort_by("doc_id"))
    rows = [row.values.to_numpy() for chunk in table["slots"].chunks for row in chunk]
    good = table["label"].to_numpy().astype(bool)
    if not good.any() or good.all():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(SLOTS), np.zeros(SLOTS), 0.0, 1.0, float(np.log(share / (1 - share))))
    last = np.arange(len(rows)) % 5 == 4
    fitted = [row for row, later in zip(rows, last, strict=True) if not later]
    ratios = log_count_ratios(fitted, good[~last])
    weights, bias = fit_svm(fitted, good[~last], ratios)
    margins = np.array([weights[row] @ _unit(ratios[row]) + bias for row, later in zip(rows, last, strict=True) if later])
    return Model(ratios, weights, bias, *_calibrate(margins, good[last]))


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, sizes, slots in text_features(batch["text"]):
                ratios = model.ratios[slots]
                owner = np.repeat(np.arange(len(sizes)), sizes)
                length = np.sqrt(np.bincount(owner, ratios * ratios, len(sizes)))
                margin = np.bincount(owner, ratios * model.weights[slots], len(sizes)) / np.where(length > 0, length, 1)
                value = 1 / (1 + np.exp(-np.clip(model.slope * (margin + model.bias) + model.offset, -30, 30)))
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, len(sizes)), "score": value})

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score whole texts for quality with a model learned from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns a row per document: ``doc_id``, ``held_out`` (true for the quarter of ids kept from
    training), ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on).  Only the text
    enters a score; an empty or null one gets what the bias alone gives.  Labels of one class, or
    none, give every text the same score.  Documents with a null id are scored, not held out.
    """
    model = fit_quality_model(docs, labels, max_rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select("doc_id", "text").mapInArrow(_scorer(shared), "doc_id long, score double")
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
