"""Volume jobs: hourly counts, partner series and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.holidays import holiday_calendar
from ..functions.fourier import fourier_array
from ..functions.timecols import LONG_LABEL_PATTERN, SHORT_LABEL_PATTERN
from ..operators import series as S
from ..operators import transactions as TX
from ..operators.patterns import pattern_groups
from .context import Tables


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct '940' documents per trimmed sender and hour over the whole log."""
    return TX.hourly_counts(Tables(spark, data_dir).txn())


def partner_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly '940' documents per trading partner, summed over its sender ids."""
    return Tables(spark, data_dir).partner_series()


def pair_doc_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly documents per (sender, receiver, document type)."""
    return TX.pair_doc_hourly_counts(Tables(spark, data_dir).txn())


def sender_receiver_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading pairs with their volume, active period and document types."""
    return TX.sender_receiver_pairs(Tables(spark, data_dir).txn())


def doc_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per day and type, with each type's share of the day."""
    return TX.doc_mix_daily(Tables(spark, data_dir).txn())


def series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners with at least one '940' document: first and last hour, hour count."""
    return S.series_keys(Tables(spark, data_dir).partner_series())


def top_partners_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty partners with the most '940' documents, ranked."""
    return S.top_by_total(Tables(spark, data_dir).partner_series(), n=20)


def gap_filled_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly partner series, zero where no document arrived."""
    return S.gap_fill(Tables(spark, data_dir).partner_series())


def daily_volume_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily partner totals with empty days as zero."""
    return S.resample(Tables(spark, data_dir).partner_series(), "day")


def weekly_volume_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) partner totals with empty weeks as zero."""
    return S.resample(Tables(spark, data_dir).partner_series(), "week")


def monthly_volume_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly partner totals with empty months as zero."""
    return S.resample(Tables(spark, data_dir).partner_series(), "month")


def unusual_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a partner's volume is far from that weekday's recent level, sudden silence included."""
    return S.unusual_days(Tables(spark, data_dir).stored_partner_series())


def partner_pattern_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners in four groups that order in similar weekly, monthly and daily patterns."""
    return pattern_groups(Tables(spark, data_dir).partner_series())


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner volume by weekday, month and hour of day."""
    return S.calendar_profile(Tables(spark, data_dir).partner_series())


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner hours with year, weekday number and name, day of month, month and hour."""
    return S.calendar_features(Tables(spark, data_dir).partner_series())


def future_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed partner hours plus the 500 hours after each partner's last."""
    return S.future_frame(Tables(spark, data_dir).partner_series(), periods=500)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split by time per partner; the last fifth is held out."""
    return S.time_split(Tables(spark, data_dir).partner_series())


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate trend changepoints per partner series."""
    return S.trend_changepoints(Tables(spark, data_dir).partner_series())


def fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80 seasonal Fourier features of every partner hour."""
    series = Tables(spark, data_dir).partner_series()
    return series.select("tp_code", "ds", fourier_array("ds").alias("features"))


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner hours that fall on a US federal holiday or its observed day."""
    series = Tables(spark, data_dir).partner_series()
    cal = holiday_calendar(spark)
    return (series.join(F.broadcast(cal), F.to_date(series["ds"]) == cal["date"])
            .select("tp_code", "ds", "holiday").distinct())


def hour_text_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted hour as long and short text, and the long text parsed back.

    Parsing uses the four-digit year, so no century is lost.
    """
    counts = TX.hourly_counts(Tables(spark, data_dir).txn())
    long_label = F.date_format("ds", LONG_LABEL_PATTERN)
    return counts.select(
        "sender", "ds",
        long_label.alias("long_label"),
        F.date_format("ds", SHORT_LABEL_PATTERN).alias("short_label"),
        F.to_timestamp_ntz(long_label, F.lit(LONG_LABEL_PATTERN)).alias("parsed"))


def approx_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each partner's hourly counts.

    ``percentile_approx`` keeps a bounded sketch per group (accuracy 10,000:
    rank error at most n/10,000), so it scales to any number of hours.
    """
    series = Tables(spark, data_dir).partner_series()
    pct = F.percentile_approx("y", [0.5, 0.95], 10000)
    return (series.groupBy("tp_code")
            .agg(F.count(F.lit(1)).alias("n_hours"), pct.alias("_p"))
            .select("tp_code", "n_hours", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95")))


def approx_distinct_receivers(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct receivers per partner and month, from mergeable HLL sketches.

    A sketch is built per trimmed sender and day, the sketches are labelled
    with partners (the join sees one row per sender-day) and unioned per
    partner and month.  ``lg_k = 14`` gives about 0.8% relative standard error;
    small cardinalities are exact.
    """
    from ..functions.text import trimmed
    from ..functions.timecols import month_start
    from ..operators.partners import assign_partner
    t = Tables(spark, data_dir)
    ts = "source_insert_date"
    daily = (t.txn().where(F.col(ts).isNotNull())
             .groupBy(trimmed("sender").alias("sender"), F.to_date(ts).alias("_day"))
             .agg(F.hll_sketch_agg(trimmed("receiver"), lg_k).alias("_sk")))
    mapped = assign_partner(daily, t.lookup(), "sender", day=F.col("_day"))
    return (mapped.groupBy("tp_code", month_start("_day").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("receivers")))


def unmapped_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sender id belongs to no partner on the document's date, per sender and month.

    These documents drop out of every partner series; the list shows which
    ids are missing from the partner master (or used outside their validity)
    and how much volume they carry.  Columns: ``sender, month, docs, first_seen, last_seen``.
    """
    from ..functions.text import trimmed
    from ..functions.timecols import month_start
    t = Tables(spark, data_dir)
    ts = "source_insert_date"
    daily = (t.txn().where(F.col(ts).isNotNull())
             .select(trimmed("sender").alias("sender"), F.to_date(ts).alias("_day"), F.col(ts).alias("_ts"),
                     "txn_id")
             .groupBy("sender", "_day")
             .agg(F.count_distinct("txn_id").alias("_docs"), F.min("_ts").alias("_first"),
                  F.max("_ts").alias("_last")))
    lk = t.lookup()
    cond = ((daily["sender"] == lk["edi_id"]) & (lk["valid_from"] <= daily["_day"])
            & (lk["valid_to"].isNull() | (daily["_day"] < lk["valid_to"])))
    missing = daily.join(lk, cond, "left_anti")
    return (missing.groupBy("sender", month_start("_day").alias("month"))
            .agg(F.sum("_docs").alias("docs"), F.min("_first").alias("first_seen"),
                 F.max("_last").alias("last_seen")))
