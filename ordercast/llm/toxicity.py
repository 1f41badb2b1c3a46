"""Toxicity: many weak voters, a label model that weighs them, and a linear classifier taught by it."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.sampling import held_out, sample_rows
from ordercast.llm.tables import broadcast_if_small
from ordercast.llm.words import LOWER, U64, chunks, mix, range_hashes, words

MAX_TRAINING_ROWS = 10_000
THRESHOLD = 0.3
#: Bytes of a word's beginning that count as a pattern.
STARTS = (4, 6, 8)
KINDS = 1 + len(STARTS)
#: Each kind of term is dealt to so many voters.
VOTERS_PER_KIND = 3
VOTERS = KINDS * VOTERS_PER_KIND
#: A term joins a lexicon if it stands in so many toxic texts, and its share of them is so many times that of others.
MIN_TOXIC_TEXTS = 3
MIN_RATIO = 20
#: A voter objects to a text with one hit, and this many times what clean texts of its length have.
MARGIN = 4
EM_STEPS = 50
SLOTS = 1 << 18
PASSES = 8
RATE = 0.3
NO_LABEL = -1


class Lexicons(NamedTuple):
    """Ascending hashes of all terms, the voter that each belongs to, and the voters' hits per word in clean texts."""

    terms: np.ndarray
    voter: np.ndarray
    usual: np.ndarray


class LabelModel(NamedTuple):
    """Chance of a toxic text, and of each vote given the text's kind and the vote of the voter's parent.

    ``vote[v, y, u]`` is the chance that voter ``v`` objects if the text is toxic (``y``) and its
    parent has objected (``u``); the first voter is its own parent and ignores ``u``.
    """

    toxic: float
    parent: np.ndarray
    vote: np.ndarray


class Classifier(NamedTuple):
    weights: np.ndarray
    bias: float


def word_terms(data: np.ndarray, found) -> np.ndarray:
    """A row of hashes for each kind of term: whole words in lower case, then their beginnings."""
    data = LOWER[data]
    start = np.zeros(len(found.start), U64)
    for k in range(max(STARTS)):
        at = found.start + k
        inside = at < found.end
        start |= np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(U64) << U64(8 * k)
    kinds = [range_hashes(data, found.start, found.end)]
    kinds += [mix(start & U64((1 << 8 * n) - 1)) * U64(n) for n in STARTS]
    return np.stack(kinds)


def _chunk_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, rows, document of each word, its terms by kind)``."""
    for first, data, offsets in chunks(texts):
        found = words(data, offsets)
        yield first, len(offsets) - 1, found.doc, word_terms(data, found)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that have a term, and how often clean texts have it; kind -1 counts texts and words."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
        for first, rows, doc, terms in _chunk_terms(batch["text"]):
            own = toxic[first:first + rows]
            yield pa.record_batch({"kind": pa.array([-1], pa.int32()), "term": pa.array([0], pa.int64()),
                                   "n_toxic": [int(own.sum())], "n_clean": [int((~own).sum())],
                                   "uses": [int((~own[doc]).sum())]})
            for kind, hashes in enumerate(terms):
                order = np.argsort(hashes, kind="stable")
                term, of = hashes[order], doc[order]
                if not len(term):
                    continue
                new_term = np.append(True, term[1:] != term[:-1])
                new_pair = new_term | np.append(True, of[1:] != of[:-1])
                group, at = np.cumsum(new_term) - 1, np.flatnonzero(new_term)
                yield pa.record_batch({
                    "kind": pa.array(np.full(len(at), kind, np.int32)), "term": term[at].view(np.int64),
                    "n_toxic": np.bincount(group, new_pair & own[of]).astype(np.int64),
                    "n_clean": np.bincount(group, new_pair & ~own[of]).astype(np.int64),
                    "uses": np.bincount(group, ~own[of]).astype(np.int64)})


def learn_lexicons(labelled: DataFrame) -> Lexicons:
    """Terms that stand mostly in toxic texts (``text``, ``toxic boolean``), dealt to voters by hash."""
    counts = (labelled.select("text", "toxic").mapInArrow(_count_terms, "kind int, term long, n_toxic long, n_clean long, uses long")
              .groupBy("kind", "term").agg(*[F.sum(c).alias(c) for c in ("n_toxic", "n_clean", "uses")]))
    found = counts.where(f"kind < 0 or n_toxic >= {MIN_TOXIC_TEXTS}").toPandas()
    total = found[found["kind"] < 0].sum()
    found = found[found["kind"] >= 0]
    share = (found["n_toxic"] + 0.5) / (total["n_toxic"] + 1)
    found = found[share >= MIN_RATIO * (found["n_clean"] + 0.5) / (total["n_clean"] + 1)]
    terms = found["term"].to_numpy().view(U64)
    order = np.argsort(terms)
    voter = found["kind"].to_numpy() * VOTERS_PER_KIND + (mix(terms) % U64(VOTERS_PER_KIND)).astype(np.int64)
    uses = np.bincount(voter, found["uses"], VOTERS)
    return Lexicons(terms[order], voter[order], uses / max(1, total["uses"]))


def cast_votes(lexicons: Lexicons, rows: int, doc: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Which voters object to each text, as the bits of a number."""
    n_words = np.bincount(doc, minlength=rows)
    hits = np.zeros(rows * VOTERS, np.int64)
    if len(lexicons.terms):
        for hashes in terms:
            at = np.minimum(np.searchsorted(lexicons.terms, hashes), len(lexicons.terms) - 1)
            hit = np.flatnonzero(lexicons.terms[at] == hashes)
            hits += np.bincount(doc[hit] * VOTERS + lexicons.voter[at[hit]], minlength=len(hits))
    objects = hits.reshape(rows, VOTERS) >= 1 + MARGIN * lexicons.usual * n_words[:, None]
    return objects @ (1 << np.arange(VOTERS))


def _voter(shared):
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, doc, terms in _chunk_terms(batch["text"]):
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, rows),
                                       "votes": cast_votes(shared.value, rows, doc, terms)})

    return vote


def _posterior(model: LabelModel, votes: np.ndarray) -> np.ndarray:
    """Chance that a text with these votes (a row of 0 and 1 per text) is toxic."""
    chance = np.log([[1 - model.toxic, model.toxic]]).repeat(len(votes), axis=0)
    for v, parent in enumerate(model.parent):
        objects = model.vote[v][:, votes[:, parent]].T
        chance += np.log(np.where(votes[:, [v]] > 0, objects, 1 - objects))
    return 1 / (1 + np.exp(np.clip(chance[:, 0] - chance[:, 1], -50, 50)))


def _spanning_tree(votes: np.ndarray, weight: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Parent of each voter: the tree of those that agree most beyond what the text's kind explains."""
    n = votes.shape[1]
    shared = np.zeros((n, n))
    for side in (toxic * weight, (1 - toxic) * weight):
        both = (votes * side[:, None]).T @ votes / max(side.sum(), 1e-9)
        one = np.diag(both)
        for a, b, joint in ((one, one, both), (one, 1 - one, one[:, None] - both), (1 - one, one, one - both),
                            (1 - one, 1 - one, 1 - one[:, None] - one + both)):
            joint, apart = np.clip(joint, 1e-12, 1), np.clip(np.outer(a, b), 1e-12, 1)
            shared += side.sum() * joint * np.log(joint / apart)
    parent, best = np.zeros(n, np.int64), shared[0].copy()
    left = set(range(1, n))
    while left:
        new = max(left, key=lambda v: best[v])
        left.remove(new)
        for v in left:
            if shared[new, v] > best[v]:
                best[v], parent[v] = shared[new, v], new
    return parent


def fit_label_model(votes: np.ndarray, label: np.ndarray, count: np.ndarray, steps: int = EM_STEPS) -> LabelModel:
    """Accuracies and pairwise correlations of voters by expectation maximisation.

    Each row is a pattern of votes that ``count`` texts share; ``label`` is 0, 1 or ``NO_LABEL``.
    Known labels stay as they are, other texts get the chance that the model gives them.
    """
    known, weight = label != NO_LABEL, count.astype(float)
    toxic = np.where(known, label, votes.mean(axis=1) > 0.25).astype(float)
    for _ in range(steps):
        parent = _spanning_tree(votes, weight, toxic)
        table = np.zeros((votes.shape[1], 2, 2))
        for y, side in enumerate(((1 - toxic) * weight, toxic * weight)):
            for v, up in enumerate(parent):
                for u in (0, 1):
                    own = side if up == v else side * (votes[:, up] == u)
                    table[v, y, u] = ((own * votes[:, v]).sum() + 0.1) / (own.sum() + 0.2)
        model = LabelModel(float((toxic @ weight + 1) / (weight.sum() + 2)), parent, table)
        last, toxic = toxic, np.where(known, label, _posterior(model, votes))
        if np.abs(last - toxic).max(initial=0) < 1e-6:
            break
    return model


def vote_bits(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(VOTERS)) & 1


def text_features(rows: int, doc: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(sizes, slots, values)``: the hashed terms of each text, by the root of their share of its words."""
    n_words = np.bincount(doc, minlength=rows)
    keys = np.concatenate([doc.astype(U64) * U64(SLOTS) + hashes % U64(SLOTS) for hashes in terms])
    keys, times = np.unique(keys, return_counts=True)
    owner = (keys // U64(SLOTS)).astype(np.int64)
    return (np.bincount(owner, minlength=rows), (keys % U64(SLOTS)).astype(np.int32),
            np.sqrt(times / n_words[owner]).astype(np.float32))


def term_ratios(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Log of how much likelier each slot is in toxic texts than in others, with add-one smoothing."""
    counts = np.ones((2, SLOTS))
    for slots, chance in zip(rows, toxic, strict=True):
        counts[0, slots] += 1 - chance
        counts[1, slots] += chance
    clean, bad = np.log(counts) - np.log(2 + np.array([[(1 - toxic).sum()], [toxic.sum()]]))
    return bad - clean


def fit_classifier(rows: list[np.ndarray], values: list[np.ndarray], toxic: np.ndarray, passes: int = PASSES) -> Classifier:
    """Logistic regression on chances instead of labels, by adaptive gradient steps one text at a time.

    Terms enter by their log ratios, so that the telling ones learn fastest; the returned weights include them.
    """
    ratios = term_ratios(rows, toxic)
    weights, squares = np.zeros(SLOTS), np.full(SLOTS, 1.0)
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3)
    bias, bias_squares = float(np.log(share / (1 - share))), 1.0
    scaled = [ratios[slots] * x for slots, x in zip(rows, values, strict=True)]
    shuffled = np.random.default_rng(0)
    for _ in range(passes):
        for k in shuffled.permutation(len(rows)):
            slots, x = rows[k], scaled[k]
            slope = 1 / (1 + np.exp(-np.clip(weights[slots] @ x + bias, -30, 30))) - toxic[k]
            step = slope * x
            squares[slots] += step * step
            weights[slots] -= RATE * step / np.sqrt(squares[slots])
            bias_squares += slope * slope
            bias -= RATE * slope / np.sqrt(bias_squares)
    return Classifier(weights * ratios, bias)


def _teach(shared):
    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons, model = shared.value
        for batch in batches:
            known = batch["toxic"].cast(pa.int32()).fill_null(NO_LABEL).to_numpy()
            for first, rows, doc, terms in _chunk_terms(batch["text"]):
                label = known[first:first + rows]
                guess = _posterior(model, vote_bits(cast_votes(lexicons, rows, doc, terms)))
                sizes, slots, values = text_features(rows, doc, terms)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, rows), "toxic": np.where(label == NO_LABEL, guess, label),
                    "slots": pa.ListArray.from_arrays(ends, slots), "shares": pa.ListArray.from_arrays(ends, values)})

    return teach


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Classifier:
    """Learn lexicons from about ``max_rows`` labelled documents, let them vote on all, and fit on ``max_rows`` texts.

    The label model needs only how many documents share each pattern of votes, at most
    ``3 * 2 ** VOTERS`` rows.  Labels of the held-out quarter are never read.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", "text")
    known = (labels.where(F.col("toxic").isNotNull() & ~held_out())
             .groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")))
    lexicons = learn_lexicons(docs.join(broadcast_if_small(sample_rows(known, "doc_id", max_rows)), "doc_id"))
    known = broadcast_if_small(known)
    patterns = (docs.mapInArrow(_voter(context.broadcast(lexicons)), "doc_id long, votes long").join(known, "doc_id", "left")
                .groupBy("votes", F.coalesce(F.col("toxic").cast("int"), F.lit(NO_LABEL)).alias("label"))
                .agg(F.count("*").alias("n")).orderBy("votes", "label").toPandas())
    model = fit_label_model(vote_bits(patterns["votes"].to_numpy()), patterns["label"].to_numpy(), patterns["n"].to_numpy())
    texts = sample_rows(docs.where(~F.coalesce(held_out(), F.lit(False))), "doc_id", max_rows)
    table = (texts.join(known, "doc_id", "left").select("doc_id", "text", "toxic")
             .mapInArrow(_teach(context.broadcast((lexicons, model))),
                         "doc_id long, toxic double, slots array<int>, shares array<float>").toArrow().sort_by("doc_id"))
    rows, values = ([row.values.to_numpy() for chunk in table[name].chunks for row in chunk] for name in ("slots", "shares"))
    return fit_classifier(rows, values, table["toxic"].to_numpy())


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, rows, doc, terms in _chunk_terms(batch["text"]):
                sizes, slots, values = text_features(rows, doc, terms)
                margin = np.bincount(np.repeat(np.arange(rows), sizes), model.weights[slots] * values, rows) + model.bias
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, rows),
                                       "score": 1 / (1 + np.exp(-np.clip(margin, -30, 30)))})

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                    max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score whole texts for toxicity, taught by voters that ``labels`` (``doc_id``, ``toxic`` 0 or 1) gave their lexicons.

    Returns a row per document: ``doc_id``, ``held_out`` (true for the quarter of ids whose labels
    are never read), ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on).  Only the
    text enters a score; an empty or null one gets what the bias alone gives.  A document that
    labels call both toxic and clean counts as toxic.  Without labels every score is close to 0.
    Documents with a null id are scored, not held out; repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity_model(docs, labels, max_rows))
    return (docs.select("doc_id", "text").mapInArrow(_scorer(shared), "doc_id long, score double")
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
