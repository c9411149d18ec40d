"""Calendar and clock expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_number(c: str | Column, week_start: str = "sunday") -> Column:
    """Weekday of a date as 1..7, counting from Sunday (default) or Monday."""
    sunday_based = F.dayofweek(_col(c))
    if week_start == "sunday":
        return sunday_based
    if week_start == "monday":
        return F.pmod(sunday_based - 2, F.lit(7)) + 1
    raise ValueError(f"week_start must be 'sunday' or 'monday', not {week_start!r}")


def weekday_name(c: str | Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_col(c), "EEEE")


def midnight_utc(c: str | Column) -> Column:
    """The instant of UTC midnight at the start of a date, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(c)).cast("bigint") * 86400)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column ``date``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))).alias("date")
    )


def days_in_range(start: str | dt.date, end: str | dt.date) -> int:
    """Number of rows ``date_spine`` yields; known on the driver without a job."""
    return (dt.date.fromisoformat(str(end)) - dt.date.fromisoformat(str(start))).days + 1


def time_parts(c: str | Column) -> dict[str, Column]:
    """Hour, minute and second of a timestamp (or timestamp text)."""
    ts = _col(c)
    return {"hourd": F.hour(ts), "minuted": F.minute(ts), "secondd": F.second(ts)}


def stamp_events(
    df: DataFrame, key: str, at: str | None = None, time_col: str = "event_time", id_col: str = "event_id"
) -> DataFrame:
    """Stamp rows with an event time and an id made of the key followed by the epoch seconds.

    The time is the query's current timestamp, or the fixed instant ``at`` (for
    reproducible runs and tests).
    """
    stamp = F.current_timestamp() if at is None else F.to_timestamp(F.lit(at))
    stamped = df.withColumn(time_col, stamp)
    return stamped.withColumn(id_col, F.concat(F.col(key).cast("string"), F.unix_seconds(F.col(time_col)).cast("string")))
