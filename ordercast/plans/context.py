"""Access to the stored tables of one data folder, shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.partners import partner_hourly_series, partner_lookup
from ..session import configure, materialize
from ..sources.tables import read_table


class Tables:
    """Reads the stored tables of ``data_dir`` with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def read(self, name: str, with_row_order: bool = False) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, with_row_order)

    def txn(self, with_row_order: bool = False) -> DataFrame:
        return self.read("edi_txn", with_row_order)

    def mirror(self, with_row_order: bool = False) -> DataFrame:
        return self.read("txn_mirror", with_row_order)

    def stats(self) -> DataFrame:
        return self.read("txn_stats")

    def doc_codes(self) -> DataFrame:
        return self.read("doc_codes")

    def saved_models(self) -> DataFrame:
        return self.read("saved_models")

    def lookup(self) -> DataFrame:
        return partner_lookup(self.read("partner_ids"), self.read("trading_partners"))

    def partner_series(self, first: Column | None = None, last: Column | None = None) -> DataFrame:
        """Hourly '940' documents per partner: ``tp_code, ds, y``.

        With ``first`` and ``last`` only documents between these times are
        read; the hours of both may be counted in part.
        """
        txn = self.txn()
        if first is not None:
            txn = txn.where(F.col("source_insert_date") >= first)
        if last is not None:
            txn = txn.where(F.col("source_insert_date") <= last)
        return partner_hourly_series(txn, self.lookup())

    def stored_partner_series(self) -> DataFrame:
        """The same series stored once, for jobs that read it several times: the log is scanned once."""
        return materialize(self.partner_series(), "partner_series")
