"""Mix overlapping sources to target weights: route words as a min-cost flow, then pick documents."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercast.session import materialize

MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
BUCKET_DOCS = 1000
MAX_BUCKETS = 1024
PLAN = pa.schema({"pattern": pa.string(), "whole": pa.int32(), "left": pa.int64(), "n_coarse": pa.int32(), "n_fine": pa.int32()})
SOURCES = pa.schema({"source": pa.string(), "size": pa.int64(), "target": pa.float64(), "routed": pa.int64()})


class Mix(NamedTuple):
    """``documents``: doc_id, size, copies, taken, pattern.  ``sources``: source, size, target, routed."""

    documents: DataFrame
    sources: DataFrame


def quotas(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight, none above ``max_repeats`` times its size.

    What a full source cannot take is shared among the others by weight, until none is above.
    """
    limits = [max_repeats * size for size in sizes]
    found, left, open_ones = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_ones:
        total = sum(weights[k] for k in open_ones)
        full = {k for k in open_ones if left * weights[k] >= limits[k] * total}
        if not full:
            for k in open_ones:
                found[k] = left * weights[k] / total
            break
        for k in full:
            found[k] = float(limits[k])
        left = max(0.0, left - sum(limits[k] for k in full))
        open_ones -= full
    return found


def route(capacity: Sequence[int], members: Sequence[Sequence[int]], quota: Sequence[int],
          max_repeats: int = MAX_REPEATS) -> list[dict[int, int]]:
    """Words that each pattern gives to each of its sources, at the least cost of repetition.

    ``members`` lists the sources of each pattern and ``capacity`` its words.  The first use of a
    pattern's words is free, and every further one costs more than the last.  As only the number
    of uses has a price, filling the network one use at a time, with all rerouting that shortest
    augmenting paths allow, gives the cheapest of the largest flows.
    """
    flow: list[dict[int, int]] = [dict.fromkeys(own, 0) for own in members]
    givers: list[set[int]] = [set() for _ in quota]
    open_quota = list(quota)
    for _ in range(max_repeats):
        spare = list(capacity)
        for start in range(len(capacity)):
            while spare[start]:
                # breadth first over patterns and the sources they reach, until one has room
                came: dict[int, int] = {}
                via, queue, end = {start: -1}, deque([start]), None
                while queue and end is None:
                    pattern = queue.popleft()
                    for source in members[pattern]:
                        if source in came:
                            continue
                        came[source] = pattern
                        if open_quota[source]:
                            end = source
                            break
                        for other in givers[source]:
                            if other not in via:
                                via[other] = source
                                queue.append(other)
                if end is None:
                    break
                path, source = [], end
                while source != -1:
                    path.append((came[source], source))
                    source = via[came[source]]
                amount = min([spare[start], open_quota[end],
                              *(flow[pattern][source] for (_, source), (pattern, _) in zip(path[1:], path, strict=False))])
                for k, (pattern, source) in enumerate(path):
                    flow[pattern][source] += amount
                    givers[source].add(pattern)
                    if k + 1 < len(path):
                        taken_back = path[k + 1][1]
                        flow[pattern][taken_back] -= amount
                        if not flow[pattern][taken_back]:
                            givers[taken_back].discard(pattern)
                spare[start] -= amount
                open_quota[end] -= amount
    return flow


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Pick documents in hashed order as long as they fit, then make the one change that ends nearest the aim.

    The change is to add a document or to swap a chosen one for another.
    """
    rows = rows.sort_values(["ordinal", "doc_id"], ignore_index=True)
    sizes, chosen, left = rows["size"].to_numpy(), np.zeros(len(rows), bool), int(rows["left"].iloc[0])
    for k, size in enumerate(sizes):
        if 0 < size <= left:
            chosen[k] = True
            left -= size
    others = np.flatnonzero(~chosen & (sizes > 0))
    if left and len(others):
        others = others[np.argsort(sizes[others], kind="stable")]
        dropped = np.append(np.flatnonzero(chosen), -1)
        aim = left + np.where(dropped < 0, 0, sizes[dropped])
        above, change = np.searchsorted(sizes[others], aim), None
        for near in (np.minimum(above, len(others) - 1), np.maximum(above - 1, 0)):
            miss = np.abs(aim - sizes[others][near])
            best = int(miss.argmin())
            if miss[best] < abs(left):
                change, left = (dropped[best], others[near[best]]), int(miss[best])
        if change:
            chosen[change[1]] = True
            if change[0] >= 0:
                chosen[change[0]] = False
    return rows.assign(extra=chosen.astype(np.int32))[["doc_id", "size", "pattern", "whole", "extra"]]


def _cut(sums: DataFrame, by: list[str], bucket: str) -> DataFrame:
    """The bucket in which the running total of sizes passes what is ``left``, and what is left there."""
    order = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sums.withColumn("reached", F.sum("size").over(order)).where("reached > left and reached - size <= left")
            .withColumn("left", F.expr("left - (reached - size)")).drop("reached", "size"))


def _table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """A small table by way of Arrow, which starts no Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema))


def mix_sources(docs: DataFrame, sources: Column, weights: Sequence[float], seed: int = 0,
                max_repeats: int = MAX_REPEATS) -> Mix:
    """Choose how often to take each document so that every source gets its share of all words.

    ``docs`` has ``doc_id`` and ``text``; ``sources`` is an array of the source names a document
    belongs to, null being a source like any other.  The names, by code point with null last, have
    ``weights``, which repeat if there are more names; see ``quotas`` for the targets.

    Documents are counted by the set of sources they belong to.  Only these patterns, their sizes
    and the sources reach the driver, where ``route`` assigns words to sources.  A pattern's
    documents are then all taken as often as its words fit, and the rest is filled with documents
    in an order hashed from ``seed`` and ``doc_id``: whole buckets first, then single documents of
    the bucket in which the aim lies.  Reruns choose the same documents.

    Documents without words are never taken, and documents with no source at all neither.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"}).alias("pattern")), "mixing")
    patterns = (sized.groupBy("pattern").agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
                .orderBy("pattern").collect())
    names_of = [json.loads(row["pattern"] or "[]") for row in patterns]
    names = sorted({name for own in names_of for name in own}, key=lambda name: (name is None, name or ""))
    place = {name: k for k, name in enumerate(names)}
    sizes = [0] * len(names)
    for row, own in zip(patterns, names_of, strict=True):
        for name in own:
            sizes[place[name]] += row["size"]
    targets = quotas(sizes, [weights[k % len(weights)] for k in range(len(names))], max_repeats)
    flow = route([row["size"] for row in patterns], [[place[name] for name in own] for own in names_of],
                 [round(target) for target in targets], max_repeats)

    plan = []
    for row, own in zip(patterns, flow, strict=True):
        whole, left = divmod(sum(own.values()), row["size"]) if row["size"] else (0, 0)
        coarse = min(MAX_BUCKETS, row["docs"] // BUCKET_DOCS + 1)
        plan.append((row["pattern"], whole, left, coarse, min(MAX_BUCKETS, row["docs"] // BUCKET_DOCS // coarse + 1)))
    plan = _table(spark, plan, PLAN)
    ordinal = F.xxhash64(F.lit(seed), "doc_id")
    placed = (sized.withColumn("ordinal", ordinal).join(plan, sized["pattern"].eqNullSafe(plan["pattern"]))
              .drop(plan["pattern"])
              .withColumn("coarse", F.expr("pmod(ordinal, n_coarse)"))
              .withColumn("fine", F.expr("pmod(shiftright(ordinal, 32), n_fine)")).drop("n_coarse", "n_fine"))
    coarse = _cut(placed.groupBy("pattern", "coarse", "left").agg(F.sum("size").alias("size")), ["pattern"], "coarse")
    fine = _cut(placed.drop("left").join(coarse, ["pattern", "coarse"])
                .groupBy("pattern", "coarse", "fine", "left").agg(F.sum("size").alias("size")), ["pattern"], "fine")
    fine = materialize(fine.toDF("pattern", "cut_coarse", "cut_fine", "cut_left"), "mixing")
    placed = placed.join(fine, "pattern", "left")
    at_cut = F.expr("coalesce(coarse = cut_coarse and fine = cut_fine, false)")
    before = F.expr("coalesce(size > 0 and (coarse < cut_coarse or coarse = cut_coarse and fine < cut_fine), false)")
    filled = (placed.where(at_cut).select("doc_id", "size", "pattern", "whole", "ordinal", F.col("cut_left").alias("left"))
              .groupBy("pattern").applyInPandas(_fill, "doc_id long, size long, pattern string, whole int, extra int"))
    documents = (placed.where(~at_cut).select("doc_id", "size", "pattern", "whole", before.cast("int").alias("extra"))
                 .union(filled)
                 .select("doc_id", "size", F.expr("if(size > 0, whole + extra, 0)").alias("copies"),
                         F.expr("size * (whole + extra)").alias("taken"), "pattern"))
    routed = [sum(own.get(k, 0) for own in flow) for k in range(len(names))]
    return Mix(documents, _table(spark, list(zip(names, sizes, targets, routed, strict=True)), SOURCES))
