"""Arrival delays predicted at take-off, from what earlier flights made up or lost in the air."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.flights import DATED_COLUMNS, dated_flights

FORECAST_FROM = "2020-12-01"
# From wide to narrow: each level corrects the one before it.
LEVELS = (("Carrier",), ("origin_airport_id", "dest_airport_id"), ("Carrier", "origin_airport_id", "dest_airport_id"))
# A level's median counts as much as the wider level's estimate once it rests on this many flights.
PRIOR_FLIGHTS = 300


def usual_value(
    flights: DataFrame, history: DataFrame, value: Column, name: str,
    levels: Sequence[Sequence[str]] = LEVELS, prior: int = PRIOR_FLIGHTS,
) -> DataFrame:
    """Add ``name``: the median of ``value`` over flights of ``history`` like this one.

    Starts from the median of all flights and moves towards that of each narrower level, the
    more so the more flights it has. Null or unseen keys keep the wider estimate, and an
    empty history gives 0. Medians are mergeable sketches, so a large carrier is summed up by many tasks.
    """
    known = history.withColumn("_value", value).where("_value is not null")
    median = F.percentile_approx("_value", 0.5, 10_000)
    found = flights.withColumn(name, F.coalesce(known.agg(median).scalar(), F.lit(0)).cast("double"))
    for level in map(list, levels):
        here = known.groupBy(*level).agg(F.count("*").alias("_flights"), median.alias("_median"))
        moved = (F.col("_flights") * F.col("_median") + prior * F.col(name)) / (F.col("_flights") + prior)
        found = found.join(here, level, "left").withColumn(name, F.coalesce(moved, name)).drop("_flights", "_median")
    return found


def delay_forecast(dated: DataFrame, forecast_from: str = FORECAST_FROM) -> DataFrame:
    """Flights from ``forecast_from`` on with ``predicted_arr_delay``, learned from all earlier flights.

    A flight is expected to arrive with its departure delay plus the time that flights like
    it usually lose in the air. Without a departure delay it gets their usual arrival delay.
    """
    history, coming = dated.where(F.col("flight_date") < forecast_from), dated.where(F.col("flight_date") >= forecast_from)
    coming = usual_value(coming, history, F.col("arr_delay") - F.col("dep_delay"), "_lost")
    coming = usual_value(coming, history, F.col("arr_delay"), "_usual")
    return coming.select(*DATED_COLUMNS, F.coalesce(F.col("dep_delay") + F.col("_lost"), "_usual").alias("predicted_arr_delay"))


def delay_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delays of the last month's flights."""
    return delay_forecast(dated_flights(spark, data_dir))
