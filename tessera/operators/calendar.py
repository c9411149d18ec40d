"""Dating rows that carry only a day of month and a weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_spine, days_in_range, weekday_number
from tessera.operators.joins import bounded_broadcast


def latest_date_lookup(
    spark: SparkSession,
    start: str,
    end: str,
    week_start: str = "sunday",
    dow: str = "day_of_week",
    dom: str = "day_of_month",
    out: str = "flight_date",
) -> DataFrame:
    """For each (weekday, day of month) pair in the range, the latest date having it."""
    spine = date_spine(spark, start, end)
    return spine.groupBy(
        weekday_number("date", week_start).alias(dow), F.dayofmonth("date").alias(dom)
    ).agg(F.max("date").alias(out))


def impute_dates(
    df: DataFrame,
    start: str = "2020-01-01",
    end: str = "2020-12-31",
    week_start: str = "sunday",
    how: str = "inner",
    dow: str = "day_of_week",
    dom: str = "day_of_month",
    out: str = "flight_date",
) -> DataFrame:
    """Add ``out``: the latest date in [start, end] with the row's weekday and day of month.

    With ``how='inner'`` rows whose pair is null or never occurs in the range drop. The
    lookup has at most one row per calendar day, a bound known before any job runs, so
    it is broadcast and the fact side is never shuffled.
    """
    lookup = latest_date_lookup(df.sparkSession, start, end, week_start, dow, dom, out)
    bound = min(days_in_range(start, end), 7 * 31)
    joined = df.join(bounded_broadcast(lookup, bound), [dom, dow], how)
    return joined.select(*df.columns, out)
