"""Near-duplicate documents: fast similarity sketches, banding, exact verification, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.components import connected_components
from ordercast.llm.shingles import shingle_sets
from ordercast.llm.tables import broadcast_if_small
from ordercast.llm.words import U64, mix, randoms
from ordercast.session import materialize

BANDS = 32
ROWS_PER_BAND = 4
MIN_PERCENT = 75
#: Shingles of a bucket that one comparison holds in memory.
BLOCK_SHINGLES = 1 << 20
#: Standard deviations by which a sketch may underrate a pair that is then still checked.
SLACK = 5.0
EMPTY = np.iinfo(U64).max


def sketch(sizes: np.ndarray, hashes: np.ndarray, bins: int) -> np.ndarray:
    """Sketch many sets at once: one row of ``bins`` coordinates per set.

    In each of the first ``bins`` rounds every element is thrown into a hashed bin, which keeps
    the smallest value; in round ``bins + k`` all elements go to bin ``k``, so every coordinate of
    a non-empty set is filled at the latest then.  A value from an earlier round beats any from a
    later one, hence a set is done after the first round that leaves it no empty bin: expected
    time is ``O(n + bins log bins)`` instead of ``O(n * bins)``.  Two sets agree in a coordinate
    with a probability equal to their Jaccard similarity, concentrated as with independent hashes.
    """
    found = np.full(len(sizes) * bins, EMPTY, U64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for turn, seed in enumerate(randoms(2 * bins, 7)):
        if not len(owner):
            break
        value = mix(hashes ^ seed)
        place = (value % U64(bins)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(found, owner * bins + place, (U64(turn) << U64(48)) | (value >> U64(16)))
        open_sets = (found.reshape(-1, bins) == EMPTY).any(axis=1)[owner]
        hashes, owner = hashes[open_sets], owner[open_sets]
    return found.reshape(-1, bins)


def _sketch_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = randoms(ROWS_PER_BAND, 11)
    for batch in batches:
        for first, sizes, hashes in shingle_sets(batch["text"]):
            rows = len(sizes)
            bands = sketch(sizes, hashes, BANDS * ROWS_PER_BAND).reshape(rows, BANDS, ROWS_PER_BAND)
            keys = mix((bands * weights).sum(axis=2) + np.arange(BANDS, dtype=U64))
            filled = sizes > 0
            begin = (np.cumsum(sizes) - sizes)[filled]
            sums = np.zeros((2, rows), U64)
            for k in range(2) if len(begin) else ():
                sums[k, filled] = np.add.reduceat(mix(hashes ^ U64(k + 1)), begin)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(first, rows), "n_shingles": sizes.astype(np.int64),
                "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
                "sketch": pa.array([row.tobytes() for row in bands.reshape(rows, -1).astype(np.uint8)], pa.binary()),
                "bands": pa.ListArray.from_arrays(np.arange(0, rows * BANDS + 1, BANDS, dtype=np.int32),
                                                  keys.reshape(-1).view(np.int64))})


def _list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sizes, hashes in shingle_sets(batch["text"]):
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, len(sizes)),
                                   "shingles": pa.ListArray.from_arrays(ends, hashes.view(np.int64))})


def _links_across(min_percent: int):
    """For buckets of ``(doc_id, component, sketch, shingles)`` lists: the links between components.

    Two sets agree in a share of their coordinates near their similarity, which rules out most
    pairs; the full sets of the others are compared.
    """
    bins, share = BANDS * ROWS_PER_BAND, min_percent / 100
    least = bins * share - SLACK * (bins * share * (1 - share)) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for bucket in batch["bucket"]:
                ids, components, sketches, shingles = bucket.values.flatten()
                ids, components = ids.to_numpy(), components.to_numpy()
                coords = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, bins)
                sets = [row.values.to_numpy().view(U64) for row in shingles]
                for k, own in enumerate(sets[:-1]):
                    near = (coords[k + 1:] == coords[k]).sum(axis=1) >= least
                    near = k + 1 + np.flatnonzero(near & (components[k + 1:] != components[k]))
                    if not len(near):
                        continue
                    sizes = np.array([len(sets[j]) for j in near])
                    others = np.concatenate([sets[j] for j in near])
                    inside = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
                    both = np.add.reduceat(inside, np.cumsum(sizes) - sizes, dtype=np.int64)
                    other = ids[near[100 * both >= min_percent * (sizes + len(own) - both)]]
                    found.append(np.stack([np.maximum(other, ids[k]), np.minimum(other, ids[k])]))
            a, b = np.concatenate(found, axis=1)
            yield pa.record_batch({"a": a, "b": b})

    return compare


def _sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ascending ``shingles`` of the documents that ``ids`` lists once each."""
    wanted = broadcast_if_small(materialize(ids, "neardup"))
    return materialize(docs.join(wanted, "doc_id", "left_semi").mapInArrow(
        _list_sets, "doc_id long, shingles array<long>"), "neardup")


def _verified(pairs: DataFrame, docs: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    sets = _sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), docs)
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other"))
    both = F.size(F.array_intersect("one", "other"))
    return (pairs.join(one, "a").join(other, "b")
            .where(100 * both >= min_percent * (F.size("one") + F.size("other") - both)).select("a", "b"))


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose sets of 5-word shingles overlap by ``min_percent`` percent or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id it is linked to, directly or
    through others) and ``kept`` (true for that smallest document).

    1. Documents with equal sets collapse to the one with the smallest id.
    2. The others are sketched and banded.  A pair at the threshold shares one of the 32 bands of
       4 coordinates with a probability of 1 - 6e-6.
    3. In each band's bucket every document is checked against the smallest one, which joins
       large groups of copies at a cost in proportion to their size.
    4. In buckets that still hold several components, documents of different ones are compared
       block by block: by their sketches first, and those that look alike by their full sets.

    All links are confirmed on the full sets.  Texts that are null or have no words have an empty
    set and no link; rows with a null id get a null ``component_id`` and are kept.  Repeated rows
    of an id count as one document.
    """
    docs = docs.select("doc_id", "text")
    known = materialize(docs.mapInArrow(
        _sketch_documents, "doc_id long, n_shingles long, set_a long, set_b long, "
                           "sketch binary, bands array<long>"), "neardup")
    filled = known.where("n_shingles > 0 and doc_id is not null")
    alike = materialize(filled.groupBy("set_a", "set_b", "n_shingles")
                        .agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")), "neardup")
    copies = (filled.select(F.col("doc_id").alias("a"), "set_a", "set_b", "n_shingles")
              .join(alike.where("b < last").drop("last"), ["set_a", "set_b", "n_shingles"])
              .where("a <> b").select("a", "b"))

    firsts = filled.join(alike.select(F.col("b").alias("doc_id")), "doc_id", "left_semi")
    rows = firsts.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = rows.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
    shared = materialize(rows.join(hubs.where("hub < last").drop("last"), "band"), "neardup")
    close = F.expr(f"100 * least(n_shingles, n_other) >= {min_percent} * greatest(n_shingles, n_other)")
    hub_sizes = shared.where("doc_id = hub").select("hub", F.col("n_shingles").alias("n_other")).distinct()
    stars = materialize(shared.where("doc_id <> hub").select("doc_id", "n_shingles", "hub").distinct()
                        .join(hub_sizes, "hub").where(close)
                        .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")), "neardup")
    linked = materialize(_verified(stars, docs, min_percent), "neardup")

    joined = connected_components(linked)
    placed = (shared.join(joined, shared["doc_id"] == joined["node"], "left")
              .select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))
    mixed = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
             .where("low < high").select("band", "blocks"))
    unsettled = materialize(placed.join(mixed, "band").drop("n_shingles"), "neardup")
    sets = _sets(unsettled.select("doc_id").distinct(), docs).join(firsts.select("doc_id", "sketch"), "doc_id")
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    buckets = (unsettled.join(sets, "doc_id")
               .select("band", F.struct("doc_id", "component", "sketch", "shingles").alias("row"), block.alias("own"),
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .groupBy("band", F.least("own", "other"), F.greatest("own", "other"))
               .agg(F.collect_list("row").alias("bucket")))
    late = buckets.select("bucket").mapInArrow(_links_across(min_percent), "a long, b long")

    groups = connected_components(copies.union(linked).union(late))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (known.select("doc_id", "n_shingles")
            .join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
