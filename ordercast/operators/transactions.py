"""Operators over the raw transaction log.

A document is identified by ``txn_id``.  The log repeats documents
(re-deliveries are exact copies, updates change ``status``/``byte_size``), so
counts are always of distinct ``txn_id`` and "the current version" is the row
that comes last in stored order.  Both are hash aggregations with a map-side
partial step, so a hot sender (a tenth of all rows) never lands in one task:
the shuffle keys include the high-cardinality ``txn_id`` or the hour.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trimmed
from ..functions.timecols import hour_start
from ..sources.tables import ROW_ORDER, TXN_COLUMNS

ORDER_DOC_CODE = "940"


def current_versions(txn: DataFrame, key: str = "txn_id", order_col: str = ROW_ORDER,
                     columns: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """One row per ``key``: the row that comes last in stored order.

    ``txn`` must carry ``_row_order`` (see ``read_table(..., with_row_order=True)``).
    Uses ``max_by`` over the row-order struct: a partial aggregate per task,
    then one merge per key, instead of a sort-based window.
    """
    others = [c for c in columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_cur")
    return txn.groupBy(key).agg(latest).select(key, *[F.col(f"_cur.{c}").alias(c) for c in others])


def documents_of_type(txn: DataFrame, doc_code: str = ORDER_DOC_CODE,
                      ts: str = "source_insert_date") -> DataFrame:
    """Rows whose trimmed ``doc_code`` equals ``doc_code`` and whose time is known."""
    return txn.where((trimmed("doc_code") == F.lit(doc_code)) & F.col(ts).isNotNull())


def filter_transactions(txn: DataFrame, senders, doc_code: str = ORDER_DOC_CODE,
                        after=None, ts: str = "source_insert_date") -> DataFrame:
    """Rows of the given senders and document type strictly after ``after``.

    ``senders`` is a list of ids or a one-column DataFrame of ids (semi-joined,
    so the list never passes through the driver).  The time bound is typed and
    compared on the raw column, so Parquet receives it as a pushed filter.
    """
    cond = trimmed("doc_code") == F.lit(doc_code)
    if after is not None:
        bound = after if isinstance(after, Column) else F.lit(after).cast("timestamp_ntz")
        cond = cond & (F.col(ts) > bound)
    out = txn.where(cond)
    if isinstance(senders, DataFrame):
        ids = senders.select(F.col(senders.columns[0]).alias("_sender_id")).distinct()
        out = (out.join(ids, trimmed(out["sender"]) == ids["_sender_id"], "left_semi"))
    else:
        out = out.where(trimmed("sender").isin(list(senders)))
    return out


def hourly_counts(txn: DataFrame, keys: Iterable[str] = ("sender",), ts: str = "source_insert_date",
                  doc_code: str | None = ORDER_DOC_CODE, value: str = "orders",
                  trim_keys: bool = True) -> DataFrame:
    """Distinct documents per key and hour; hours without documents have no row.

    Keys are trimmed of blanks (ids compare exactly otherwise, leading zeros
    kept); ``doc_code=None`` counts every document type.
    """
    keys = list(keys)
    src = txn.where(F.col(ts).isNotNull())
    if doc_code is not None:
        src = src.where(trimmed("doc_code") == F.lit(doc_code))
    key_cols = [(trimmed(k) if trim_keys else F.col(k)).alias(k) for k in keys]
    return (src.select(*key_cols, hour_start(ts).alias("ds"), "txn_id")
            .groupBy(*keys, "ds")
            .agg(F.count_distinct("txn_id").alias(value)))


def pair_doc_hourly_counts(txn: DataFrame, ts: str = "source_insert_date") -> DataFrame:
    """Hourly distinct documents per (sender, receiver, doc_code), all trimmed.

    A NULL receiver or document code forms its own group.
    """
    return hourly_counts(txn, keys=("sender", "receiver", "doc_code"), ts=ts,
                         doc_code=None, value="docs")


def sender_receiver_pairs(txn: DataFrame, ts: str = "source_insert_date") -> DataFrame:
    """Trading pairs with document volume, active period and sorted document types."""
    src = (txn.where(F.col(ts).isNotNull() & F.col("receiver").isNotNull())
           .select(trimmed("sender").alias("sender"), trimmed("receiver").alias("receiver"),
                   trimmed("doc_code").alias("doc_code"), F.col(ts).alias("ts"), "txn_id"))
    return (src.groupBy("sender", "receiver")
            .agg(F.count_distinct("txn_id").alias("docs"),
                 F.min("ts").alias("first_seen"),
                 F.max("ts").alias("last_seen"),
                 F.array_sort(F.collect_set("doc_code")).alias("doc_codes")))


def doc_mix_daily(txn: DataFrame, ts: str = "source_insert_date") -> DataFrame:
    """Distinct documents per day and trimmed type, and each type's share of the day."""
    src = (txn.where(F.col(ts).isNotNull())
           .select(F.to_date(ts).alias("day"), trimmed("doc_code").alias("doc_code"), "txn_id")
           .distinct())
    per_type = src.groupBy("day", "doc_code").agg(F.count(F.lit(1)).alias("docs"))
    per_day = src.groupBy("day").agg(F.count_distinct("txn_id").alias("_day_docs"))
    return (per_type.join(per_day, "day")
            .select("day", "doc_code", "docs",
                    (F.col("docs") / F.col("_day_docs")).alias("share")))
