"""Labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of ids that models never learn from."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def sample_rows(rows: DataFrame, id_column: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows, chosen by a hash of their id; all of them if there are fewer."""
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(1 << 20)) < round(share * (1 << 20)))
