"""Merkle manifest of a dataset: a digest for the whole, and for each row the proof that it belongs to it."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordercast.llm.tables import broadcast_if_small
from ordercast.session import materialize

#: Nodes that become one node of the next level.
FAN = 8
#: Of so many levels only the lowest is stored; those between are computed again when proofs need them.
STORED_EVERY = 3
#: Stored nodes below one stored node further up.
SPAN = FAN ** STORED_EVERY
PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns' values, each led by its length in bytes, ``-`` for null."""
    def part(column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that a digest leads to along a path of siblings."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest,
                       lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def siblings_digest(path: Column | str) -> Column:
    """SHA-256 over all siblings of a path, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _next_level(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[k:k + FAN]).encode()).hexdigest() for k in range(0, len(digests), FAN)]


def _levels_in(subtree: pa.Table, level: int) -> int:
    """Levels from stored nodes up to the next stored node, or to the root if that comes first."""
    return min(STORED_EVERY, subtree["height"][0].as_py() - level)


def _climb(level: int):
    """One row for the top of each subtree of stored nodes."""
    def climb(subtree: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("at")
        digests = subtree["digest"].to_pylist()
        for _ in range(_levels_in(subtree, level)):
            digests = _next_level(digests)
        return pa.table({"tree": subtree["tree"][:1], "at": subtree["up"][:1], "height": subtree["height"][:1], "digest": digests})

    return climb


def _descend(level: int, kept: Iterable[str]):
    """The path to the root of each node in a subtree, given that of the subtree's top."""
    def descend(subtree: pa.Table, top: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("at")
        digests, at = subtree["digest"].to_pylist(), np.arange(subtree.num_rows)
        before, after, places = [], [], []
        for _ in range(_levels_in(subtree, level)):
            places.append(at + len(before))
            for k in range(len(digests)):
                run = k - k % FAN
                before.append("".join(digests[run:k]))
                after.append("".join(digests[k + 1:run + FAN]))
            digests, at = _next_level(digests), at // FAN
        for step in top["path"][0].as_py():
            places.append(np.full(len(at), len(before)))
            before.append(step["before"])
            after.append(step["after"])
        place = pa.array(np.stack(places, axis=1).ravel() if places else np.zeros(0, np.int64))
        steps = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(place) for side in (before, after)], ["before", "after"])
        ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(places))
        return pa.table({**{name: subtree[name] for name in kept},
                         "subroot": pa.array([top["subroot"][0].as_py()] * len(at), pa.string()),
                         "path": pa.ListArray.from_arrays(ends, steps)})

    return descend


def _place(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each row's position ``at`` within its ``tree``, and the tree's ``height``.

    Rows are sorted over all tasks by range, so a tree with most of the rows is spread too.
    """
    keys = ("tree", *order)
    rows = materialize(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row_no", F.monotonically_increasing_id()),
                       "manifest").withColumn("task", F.shiftright("row_no", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    last = F.sum("n").over(tree) - 1
    runs = (rows.groupBy("tree", "task").agg(F.min("row_no").alias("first"), F.count("*").alias("n"))
            .select("tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                    # one level for each octal digit of the last position
                    F.when(last == 0, 0).otherwise(F.length(F.conv(last.cast("string"), 10, FAN))).alias("height")))
    return (rows.join(broadcast_if_small(runs), ["tree", "task"])
            .withColumn("at", F.col("row_no") + F.col("shift")).drop("row_no", "task", "shift"))


def _subtrees(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("up", F.floor(F.col("at") / SPAN))


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Stored levels of all trees from the leaves up, without roots of higher ones, and the roots."""
    levels, roots = [leaves], leaves.where("height = 0").select("tree", "height", "digest")
    highest = leaves.agg(F.max("height")).first()[0] or 0
    for level in range(0, highest, STORED_EVERY):
        nodes = _subtrees(levels[-1].where(F.col("height") > level)).select("tree", "up", "at", "height", "digest")
        tops = materialize(nodes.groupBy("tree", "up").applyInArrow(_climb(level), "tree string, at long, height int, digest string"),
                           "manifest")
        reached = level + STORED_EVERY
        roots = roots.union(tops.where(F.col("height") <= reached).select("tree", "height", "digest"))
        if reached < highest:
            levels.append(tops.where(F.col("height") > reached))
    return levels, roots


def _prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Each leaf with its ``path``; ``roots`` has the ``path`` and ``subroot`` that all leaves of a tree share."""
    paths = None
    for level in range(STORED_EVERY * (len(levels) - 1), -1, -STORED_EVERY):
        lowest = level if level else -1
        tops = (roots.where((F.col("height") > lowest) & (F.col("height") <= level + STORED_EVERY))
                .select(F.col("tree").alias("top_tree"), F.lit(0).cast("long").alias("top_at"), "subroot", "path"))
        if paths is not None:
            tops = tops.union(paths.select("tree", "at", "subroot", "path"))
        nodes = _subtrees(levels[level // STORED_EVERY])
        kept = nodes.drop("up", "height", "digest")
        schema = T.StructType([*kept.schema.fields, T.StructField("subroot", T.StringType()), T.StructField("path", PATH)])
        paths = (nodes.groupBy("tree", "up").cogroup(tops.groupBy("top_tree", "top_at"))
                 .applyInArrow(_descend(level, kept.columns), schema))
    return paths


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Prove that each row belongs to the dataset.

    ``leaves`` has ``doc_id``, ``lang``, the row's digest ``leaf``, and any other columns, which are passed
    on.  The leaves of a ``lang`` form a tree by ascending ``doc_id``, eight nodes making one of the next
    level; their roots, by ``lang``, form another.  Adds ``subroot``, ``root`` and ``path``: for
    each level the digests before and after the row's own node, which lead from its leaf to the root.

    A null ``lang`` is a tree of its own and comes first, as does a null ``doc_id``.  Rows with the same
    ``doc_id`` are ordered by digest.  An empty table has no root and gives no rows.
    """
    # "" for null sorts before all others
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("row"))
    levels, subroots = _grow(_place(materialize(rows, "manifest"), "doc_id", "digest").drop("doc_id"))
    shared = F.struct("tree", "height", F.col("digest").alias("subroot")).alias("row")
    upper, top = _grow(_place(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", shared), "key").drop("key"))
    found = top.first()
    above = _prove(upper, top.select("tree", "height", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path")))
    return (_prove(levels, materialize(above.select("row.*", "path"), "manifest"))
            .select("row.*", "subroot", F.lit(found and found["digest"]).cast("string").alias("root"), "path"))
