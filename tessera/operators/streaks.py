"""Runs of consecutive days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_streaks(
    df: DataFrame,
    keys: Sequence[str] = ("Carrier", "origin_airport_id", "dest_airport_id"),
    date: str = "flight_date",
    start_col: str = "start_range",
    end_col: str = "end_range",
    length_col: str = "num_of_flights",
) -> DataFrame:
    """Maximal runs of consecutive calendar days per key (null keys are values too).

    Distinct (key, day) pairs are numbered by day; within a run, day minus number is
    constant, which labels the run. After the distinct step a key holds at most one
    row per calendar day, so the numbering window is bounded by the date range no
    matter how many rows a key has. The run length counts days, not rows.
    """
    keys = list(keys)
    days = df.select(*keys, date).where(F.col(date).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(date)
    labelled = days.withColumn("_run", F.date_sub(F.col(date), F.row_number().over(w)))
    runs = labelled.groupBy(*keys, "_run").agg(
        F.min(date).alias(start_col), F.max(date).alias(end_col), F.count("*").alias(length_col)
    )
    return runs.select(*keys, start_col, end_col, length_col).orderBy(
        F.col(length_col).desc(), *[F.col(k).asc_nulls_first() for k in keys], F.col(start_col)
    )
