"""Ingestion and data-quality jobs over the transaction log, its mirror and the rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_digits, status_key, trimmed_or_null
from ..operators import ingest as I
from ..operators import transactions as TX
from ..session import new_work_path
from ..sources.tables import TXN_COLUMNS
from .context import Tables


def stats_high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest hour held by the stored rollup (NULL when it is empty)."""
    return I.high_watermark(Tables(spark, data_dir).stats(), "ds", "mark")


def mirror_high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirror's latest source time at full precision and the rows stamped then."""
    return I.mark_with_count(Tables(spark, data_dir).mirror())


def missed_by_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source documents at or before the mirror's mark that the mirror lacks."""
    t = Tables(spark, data_dir)
    return I.missed_by_mark(t.txn(), t.mirror())


def mirror_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose mirrored current version differs from the source's."""
    t = Tables(spark, data_dir)
    return I.version_drift(t.txn(with_row_order=True), t.mirror(with_row_order=True))


def dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rollup without exact repeats of (sender, hour, count)."""
    return I.distinct_rows(Tables(spark, data_dir).stats())


def dedupe_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per transaction id (last in stored order)."""
    return TX.current_versions(Tables(spark, data_dir).txn(with_row_order=True))


def stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against recounted hourly counts where they disagree."""
    t = Tables(spark, data_dir)
    # hours from the mark on are not compared, so their documents need not be counted
    mark = t.stats().select(F.max("ds")).scalar()
    return I.reconcile_rollup(t.stats(), TX.hourly_counts(t.txn().where(F.col("source_insert_date") < mark)))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, rows arriving more than an hour behind rows stored before them."""
    return I.late_arrivals(Tables(spark, data_dir).txn(with_row_order=True))


def order_txn_filter(spark: SparkSession, data_dir: str, tp_code: str = "TP100000",
                     after: str = "2023-06-30 12:00:00") -> DataFrame:
    """One partner's '940' transactions strictly after a time bound.

    The sender list is every id the partner ever held; it is semi-joined, not
    collected.
    """
    t = Tables(spark, data_dir)
    ids = t.lookup().where(F.col("tp_code") == tp_code).select("edi_id")
    return TX.filter_transactions(t.txn(), ids, "940", after).select(*TXN_COLUMNS)


def ingest_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored hourly rollup up to date from the log and return it.

    The stored rollup is first taken into a day-partitioned table in the
    shared folder (normalised: trimmed ids, largest of repeated counts); the
    incremental sync then recounts from its mark and replaces those hours.
    """
    t = Tables(spark, data_dir)
    path = new_work_path(spark, "hourly_rollup")
    I.create_rollup(t.stats(), path)
    return I.sync_hourly_rollup(spark, t.txn(), path)


def rollup_partner_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The up-to-date rollup labelled with partners and summed per hour."""
    from ..operators.partners import label_series
    t = Tables(spark, data_dir)
    return label_series(ingest_hourly_stats(spark, data_dir), t.lookup(), "orders", "y")


def mirror_raw_txn(spark: SparkSession, data_dir: str, mirror: str | None = None) -> DataFrame:
    """Copy into the mirror every source row it lacks, then return the mirror as a set.

    ``mirror`` is the folder of a mirror that lasts between runs.  It is made from the stored copy
    of the log when it does not exist yet; later runs only append.  By default each run makes its own.
    """
    t = Tables(spark, data_dir)
    path = mirror or new_work_path(spark, "mirror")
    if not I.path_exists(spark, path):
        I.create_mirror(t.mirror(), path)
    I.sync_raw_mirror(spark, t.txn(), path)
    return spark.read.parquet(path).select(*TXN_COLUMNS)


def validate_transactions(txn: DataFrame, doc_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise text and split rows into (valid, quarantined with a reason).

    sender, receiver and doc_code are trimmed, status trimmed and upper-cased,
    empty strings become NULL.  Invalid: no time, a sender that is not all
    ASCII digits, or an unknown document type.  Valid rows are reduced to the
    last version per ``txn_id`` in stored order.  ``txn`` must carry ``_row_order``.
    """
    norm = txn.withColumns({
        "sender": trimmed_or_null("sender"),
        "receiver": trimmed_or_null("receiver"),
        "doc_code": trimmed_or_null("doc_code"),
        "status": trimmed_or_null(status_key("status")),
    })
    codes = doc_codes.select(F.col("doc_code").alias("_known"))
    tagged = norm.join(F.broadcast(codes), norm["doc_code"] == codes["_known"], "left")
    reason = (F.when(F.col("source_insert_date").isNull(), "missing source_insert_date")
              .when(F.col("sender").isNull(), "missing sender")
              .when(~is_digits("sender"), "sender not numeric")
              .when(F.col("_known").isNull(), "unknown doc_code"))
    tagged = tagged.withColumn("reason", reason).drop("_known")
    valid = TX.current_versions(tagged.where(F.col("reason").isNull()))
    bad = tagged.where(F.col("reason").isNotNull()).select(*TXN_COLUMNS, "reason")
    return valid, bad


def load_validated_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log with its declared schema, normalise, deduplicate, quarantine.

    Writes the clean table and the quarantine table to the shared folder and
    returns the clean table read back.
    """
    t = Tables(spark, data_dir)
    valid, bad = validate_transactions(t.txn(with_row_order=True), t.doc_codes())
    base = new_work_path(spark, "validated_txn")
    bad.write.parquet(f"{base}/quarantine")
    valid.write.parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/clean")
