"""US federal holiday calendar, generated by Spark from the holiday rules.

Each holiday is a fixed date or an n-th (or last) weekday of a month.  A
holiday on a Saturday is also observed on the Friday before, one on a Sunday
on the Monday after; the observed day can fall in the previous year
(Saturday 1 January).  The calendar has one row per (date, holiday), at most
22 rows per year, so it is a proven-small table that joins by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# US federal holidays: (name, month, day of month or None, weekday, n-th).
# weekday follows Spark's dayofweek (1 = Sunday ... 7 = Saturday);
# nth = -1 means the last such weekday of the month.
US_FEDERAL_HOLIDAYS = [
    ("New Year's Day", 1, 1, None, None),
    ("Martin Luther King Jr. Day", 1, None, 2, 3),
    ("Washington's Birthday", 2, None, 2, 3),
    ("Memorial Day", 5, None, 2, -1),
    ("Juneteenth", 6, 19, None, None),
    ("Independence Day", 7, 4, None, None),
    ("Labor Day", 9, None, 2, 1),
    ("Columbus Day", 10, None, 2, 2),
    ("Veterans Day", 11, 11, None, None),
    ("Thanksgiving", 11, None, 5, 4),
    ("Christmas Day", 12, 25, None, None),
]

# Juneteenth became a federal holiday in 2021.
FIRST_YEAR = {"Juneteenth": 2021}

HOLIDAY_NAMES = [h[0] for h in US_FEDERAL_HOLIDAYS]

# Years covered when a job does not name its own range: 300 years, about
# 6,600 rows, small enough to broadcast to every task.
DEFAULT_YEARS = (1900, 2199)

_DAY_ABBR = {1: "SU", 2: "MO", 3: "TU", 4: "WE", 5: "TH", 6: "FR", 7: "SA"}


def _rule_date(year: Column, month: int, day, weekday, nth) -> Column:
    if day is not None:
        return F.make_date(year, F.lit(month), F.lit(day))
    first = F.make_date(year, F.lit(month), F.lit(1))
    if nth > 0:
        # first such weekday on or after the 1st, then (nth - 1) weeks later
        first_match = F.next_day(F.date_sub(first, 1), _DAY_ABBR[weekday])
        return F.date_add(first_match, 7 * (nth - 1))
    last = F.last_day(first)
    return F.date_sub(F.next_day(last, _DAY_ABBR[weekday]), 7)


def holiday_calendar(spark: SparkSession, first_year: int = DEFAULT_YEARS[0],
                     last_year: int = DEFAULT_YEARS[1]) -> DataFrame:
    """US federal holidays and their observed days for ``first_year..last_year``.

    Columns ``date date, holiday string``; a holiday on a weekend has two rows,
    the actual date and the observed weekday.
    """
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    rules = []
    for name, month, day, weekday, nth in US_FEDERAL_HOLIDAYS:
        d = _rule_date(F.col("year"), month, day, weekday, nth)
        keep = F.col("year") >= F.lit(FIRST_YEAR.get(name, 0))
        rules.append(F.when(keep, F.struct(F.lit(name).alias("holiday"), d.alias("date"))))
    exploded = years.select(F.explode(F.filter(F.array(*rules), lambda x: x.isNotNull())).alias("h"))
    actual = exploded.select(F.col("h.date").alias("date"), F.col("h.holiday").alias("holiday"))
    dow = F.dayofweek("date")
    observed = (actual
                .where(dow.isin(1, 7))
                .select(F.when(dow == 7, F.date_sub("date", 1)).otherwise(F.date_add("date", 1)).alias("date"),
                        "holiday"))
    return actual.unionByName(observed)


def holidays_by_date(calendar: DataFrame) -> DataFrame:
    """One row per date with the sorted array of holiday names on it."""
    return calendar.groupBy("date").agg(F.array_sort(F.collect_set("holiday")).alias("holidays"))


def with_holidays(df: DataFrame, ts: str = "ds", calendar: DataFrame | None = None,
                  out: str = "holidays") -> DataFrame:
    """Attach the array of holiday names on the date of ``ts`` (empty if none).

    The calendar is bounded by its year range, so it is broadcast.
    """
    if calendar is None:
        calendar = holiday_calendar(df.sparkSession)
    by_date = holidays_by_date(calendar).withColumnRenamed("holidays", out)
    joined = df.join(F.broadcast(by_date), F.to_date(df[ts]) == by_date["date"], "left").drop("date")
    return joined.withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))
