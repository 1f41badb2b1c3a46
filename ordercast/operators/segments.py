"""Partner-level reports: order history, RFM scores, segments and failure rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import status_key, trimmed
from ..functions.timecols import month_start
from ..session import materialize
from .partners import assign_partner
from .ranking import count_smaller
from ..sources.tables import ROW_ORDER
from .transactions import current_versions


def order_documents(txn: DataFrame, doc_codes: DataFrame, lookup: DataFrame,
                    ts: str = "source_insert_date") -> DataFrame:
    """One row per order document, labelled with its partner.

    Rows with a known time and an order type (flagged ``is_order`` in the
    document-type table, a fixed table of a dozen rows, so it is broadcast)
    are reduced to the last one per ``txn_id`` in stored order, which supplies
    the amount.  ``txn`` must carry ``_row_order``.
    """
    kinds = doc_codes.where(F.col("is_order")).select(F.col("doc_code").alias("_code"))
    rows = (txn.where(F.col(ts).isNotNull())
            .join(F.broadcast(kinds), trimmed(txn["doc_code"]) == kinds["_code"], "left_semi"))
    return assign_partner(current_versions(rows), lookup, "sender", day=F.to_date(ts))


def order_history(txn: DataFrame, doc_codes: DataFrame, lookup: DataFrame,
                  ts: str = "source_insert_date") -> DataFrame:
    """Per partner: first and last order time, number of orders, summed amount.

    Orders are first reduced to one row per trimmed sender and day (the
    partner of an id is fixed within a day), so the join to the partner
    lookup sees a few rows per sender-day, never a hot sender's documents.
    """
    kinds = doc_codes.where(F.col("is_order")).select(F.col("doc_code").alias("_code"))
    rows = (txn.where(F.col(ts).isNotNull())
            .join(F.broadcast(kinds), trimmed(txn["doc_code"]) == kinds["_code"], "left_semi"))
    docs = current_versions(rows)
    daily = (docs.groupBy(trimmed("sender").alias("sender"), F.to_date(ts).alias("_day"))
             .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"),
                  F.sum("amount").alias("_amount")))
    mapped = assign_partner(daily, lookup, "sender", day=F.col("_day"))
    return (mapped.groupBy("tp_code")
            .agg(F.min("_first").alias("first_order"), F.max("_last").alias("last_order"),
                 F.sum("_n").alias("orders"),
                 F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("monetary")))


def pair_history(txn: DataFrame, doc_codes: DataFrame, ts: str = "source_insert_date") -> DataFrame:
    """First and last order time and number of orders of each trimmed (sender, receiver), in that direction.

    Copies and updates of a document count once, by its last row in stored order.
    """
    kinds = doc_codes.where(F.col("is_order")).select(F.col("doc_code").alias("_code"))
    rows = (txn.where(F.col(ts).isNotNull() & F.col("receiver").isNotNull())
            .join(F.broadcast(kinds), trimmed(txn["doc_code"]) == kinds["_code"], "left_semi"))
    return (current_versions(rows).groupBy(trimmed("sender").alias("sender"), trimmed("receiver").alias("receiver"))
            .agg(F.min(ts).alias("first_order"), F.max(ts).alias("last_order"), F.count(F.lit(1)).alias("orders")))


def segment_partners(history: DataFrame, as_of: str, churn_days: int = 365, new_days: int = 365,
                     loyal_orders: int = 10, keys: Sequence[str] = ("tp_code",)) -> DataFrame:
    """Label each partner, or other ``keys``; the first matching rule wins.

    churned: last order more than ``churn_days`` before ``as_of``;
    new: first order at most ``new_days`` before it; loyal: at least
    ``loyal_orders`` orders; regular: everyone else.
    """
    asof = F.lit(as_of).cast("timestamp_ntz")
    seg = (F.when(F.col("last_order") < F.timestamp_add("DAY", F.lit(-churn_days), asof), "churned")
           .when(F.col("first_order") >= F.timestamp_add("DAY", F.lit(-new_days), asof), "new")
           .when(F.col("orders") >= loyal_orders, "loyal")
           .otherwise("regular"))
    return history.select(*keys, "first_order", "last_order", "orders", seg.alias("segment"))


def rfm_scores(history: DataFrame, as_of: str, quantiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary value, each scored 1..5 by position.

    ``score = 1 + floor(5 * (partners ranked before) / N)``: for recency the
    partners with more days since their last order, for frequency and money
    those with smaller values.  Ties score alike.  Positions come from
    ``count_smaller``, which never gathers all partners into one task.
    """
    asof_date = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    base = materialize(history.select(
        "tp_code",
        F.datediff(asof_date, F.to_date("last_order")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary")), "rfm_base")
    n = base.select(F.count(F.lit(1))).scalar()

    def position(col, out, descending=False):
        return count_smaller(base.select("tp_code", col), col, out, descending).select("tp_code", out)

    ranked = (base.join(position("recency_days", "_r", descending=True), "tp_code")
              .join(position("frequency", "_f"), "tp_code")
              .join(position("monetary", "_m"), "tp_code"))

    def score(c):
        return (F.lit(1) + F.floor(F.lit(quantiles) * F.col(c) / n)).cast("int")

    return ranked.select("tp_code", "recency_days", "frequency", "monetary",
                         score("_r").alias("r_score"), score("_f").alias("f_score"),
                         score("_m").alias("m_score"))


def failure_rates(txn: DataFrame, lookup: DataFrame, ts: str = "source_insert_date") -> DataFrame:
    """Monthly share of each partner's documents whose current status is FAILED.

    A document counts when one of its rows has a time; its status is that of
    its row last in stored order.  ``txn`` must carry ``_row_order``.  NULL
    status is not failed.
    """
    cur = (txn.groupBy("txn_id")
           .agg(F.max_by("status", ROW_ORDER).alias("status"),
                F.max_by("sender", ROW_ORDER).alias("sender"),
                F.max(ts).alias(ts))
           .where(F.col(ts).isNotNull()))
    failed = F.coalesce(status_key("status") == F.lit("FAILED"), F.lit(False))
    # one row per sender-day before the partner join (see order_history)
    daily = (cur.groupBy(trimmed("sender").alias("sender"), F.to_date(ts).alias("_day"))
             .agg(F.count(F.lit(1)).alias("_docs"), F.count_if(failed).alias("_failed")))
    mapped = assign_partner(daily, lookup, "sender", day=F.col("_day"))
    return (mapped.groupBy("tp_code", month_start("_day").alias("month"))
            .agg(F.sum("_docs").alias("docs"), F.sum("_failed").alias("failed"))
            .withColumn("rate", F.col("failed") / F.col("docs")))
