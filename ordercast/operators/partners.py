"""Mapping sender ids to trading partners.

An EDI id belongs to a partner for a validity period ``[valid_from,
valid_to)``; ids can move between partners.  The lookup grows with the number
of partners, not with the log, so the joins are left to Catalyst: it
broadcasts the lookup while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trimmed
from .transactions import hourly_counts


def partner_lookup(partner_ids: DataFrame, trading_partners: DataFrame) -> DataFrame:
    """``edi_id, valid_from, valid_to, tp_id, tp_code``: one row per id and period."""
    ids = partner_ids.dropDuplicates(["edi_id", "valid_from"])
    tps = trading_partners.select("tp_id", "tp_code")
    return ids.join(tps, "tp_id").select("edi_id", "valid_from", "valid_to", "tp_id", "tp_code")


def assign_partner(df: DataFrame, lookup: DataFrame, sender: str = "sender",
                   day=None, keep_sender: bool = True) -> DataFrame:
    """Add ``tp_code`` for rows whose (trimmed) sender id is valid on ``day``.

    ``day`` is a date column (default: the date of ``ds``).  Rows of unknown
    ids, or outside every validity period, are dropped (inner join).
    """
    day_col = day if day is not None else F.to_date(F.col("ds"))
    left = df.withColumn("_ap_day", day_col).withColumn("_ap_sid", trimmed(sender))
    lk = lookup.select(F.col("edi_id").alias("_ap_edi"), F.col("valid_from").alias("_ap_vf"),
                       F.col("valid_to").alias("_ap_vt"), "tp_code")
    cond = ((left["_ap_sid"] == lk["_ap_edi"]) & (lk["_ap_vf"] <= left["_ap_day"])
            & (lk["_ap_vt"].isNull() | (left["_ap_day"] < lk["_ap_vt"])))
    out = left.join(lk, cond, "inner").drop("_ap_day", "_ap_sid", "_ap_edi", "_ap_vf", "_ap_vt")
    return out if keep_sender else out.drop(sender)


def label_series(df: DataFrame, lookup: DataFrame, value: str = "orders",
                 out_value: str = "y") -> DataFrame:
    """Label (sender, ds, value) rows with partners and add the ids of a partner per hour.

    Two ids of one partner in the same hour are summed, not kept apart.
    """
    labelled = assign_partner(df, lookup, "sender")
    return (labelled.groupBy("tp_code", "ds")
            .agg(F.sum(value).cast("double").alias(out_value)))


def partner_hourly_series(txn: DataFrame, lookup: DataFrame, doc_code: str = "940") -> DataFrame:
    """Hourly distinct documents per partner, summed over its ids: ``tp_code, ds, y``.

    Counts per (sender, hour) first — the log shrinks to one row per sender-hour
    before it meets the lookup — then labels and sums per partner.
    """
    counts = hourly_counts(txn, keys=("sender",), doc_code=doc_code)
    return label_series(counts, lookup, "orders", "y")
