"""Delay anomaly detectors over dated rows.

None of them runs a window over a whole carrier: per-day or per-carrier summaries are
computed with partial aggregation, windows run over those small summaries (at most one
row per calendar day and carrier), and the summaries are joined back behind a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import midnight_utc
from tessera.operators.joins import broadcast_if_small, null_safe_join
from tessera.operators.ordering import ordered_positions
from tessera.session import materialize


def _ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or the divisor is zero."""
    return F.try_divide(num.cast("double"), den)


def running_ratio_outliers(
    df: DataFrame,
    key: str = "Carrier",
    date: str = "flight_date",
    value: str = "arr_delay",
    threshold: float = 3.0,
    mean_col: str = "avg_till_now",
    score_col: str = "avg_diff_percent",
) -> DataFrame:
    """Keep rows with |value / running mean| > threshold.

    The running mean covers every row of the key dated on or before this row's date,
    same-day rows included (a RANGE frame). It is computed from daily sums and counts,
    so the window runs over one row per (key, day).
    """
    daily = df.groupBy(key, date).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
    upto = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        key, date, F.try_divide(F.sum("_s").over(upto), F.sum("_c").over(upto)).alias(mean_col)
    )
    running = broadcast_if_small(materialize(running, "running-mean"))
    joined = null_safe_join(df, running, [key, date], null_safe=[key])
    scored = joined.withColumn(score_col, _ratio(F.col(value), F.col(mean_col)))
    return scored.where(F.abs(F.col(score_col)) > threshold)


def running_excess_outliers(
    df: DataFrame,
    key: str = "Carrier",
    order: Sequence[str] = (
        "flight_date",
        "origin_airport_id",
        "dest_airport_id",
        "dep_delay",
        "arr_delay",
        "day_of_month",
        "day_of_week",
    ),
    value: str = "arr_delay",
    threshold: float = 3.0,
    mean_col: str = "avg_till_now",
    score_col: str = "excess_ratio",
) -> DataFrame:
    """Keep rows with (|value| - |running mean|) / |running mean| > threshold.

    The running mean covers the key's rows up to and including this one in ``order``
    (a ROWS frame). Running sums come from the skew-safe ordered scan.
    """
    ordered = ordered_positions(df, [key], [F.col(c).asc_nulls_first() for c in order], running=[value])
    mean = F.when(F.col(f"_run_cnt_{value}") > 0, F.col(f"_run_sum_{value}") / F.col(f"_run_cnt_{value}"))
    scored = ordered.select(*df.columns, mean.alias(mean_col)).withColumn(
        score_col, _ratio(F.abs(F.col(value)) - F.abs(F.col(mean_col)), F.abs(F.col(mean_col)))
    )
    return scored.where(F.col(score_col) > threshold)


def group_stats(
    df: DataFrame,
    key: str,
    value: str,
    stats: dict[str, str],
) -> DataFrame:
    """Attach whole-group statistics of ``value`` to every row (null group keys match).

    ``stats`` maps an output column to one of avg, sum, min, max. Equivalent to the
    aggregate over an unbounded window partitioned by ``key``, without gathering a
    group in one task.
    """
    fns = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max}
    summary = df.groupBy(key).agg(*[fns[fn](value).alias(name) for name, fn in stats.items()])
    summary = broadcast_if_small(materialize(summary, "group-stats"))
    return null_safe_join(df, summary, [key])


def overall_ratio_outliers(
    df: DataFrame,
    key: str = "Carrier",
    value: str = "arr_delay",
    threshold: float = 5.0,
    mean_col: str = "avg_all_time",
    score_col: str = "avg_diff_percent",
) -> DataFrame:
    """Keep rows with |value / mean of the key| > threshold."""
    joined = group_stats(df, key, value, {mean_col: "avg"})
    scored = joined.withColumn(score_col, _ratio(F.col(value), F.col(mean_col)))
    return scored.where(F.abs(F.col(score_col)) > threshold)


def window_change_outliers(
    df: DataFrame,
    key: str = "Carrier",
    date: str = "flight_date",
    values: Sequence[str] = ("dep_delay", "arr_delay"),
    size_days: int = 10,
    threshold: float = 0.3,
) -> DataFrame:
    """Sliding windows (``size_days`` long, one per day) whose total changed sharply.

    ``total_delay`` sums the row totals of ``values`` (a row counts only when all are
    non-null) per key and window; ``last_window_delay`` is the total of the key's
    nearest earlier window holding rows. Rows are summed per day first, then each day
    is copied into its ``size_days`` windows, so the expansion touches one row per
    (key, day) instead of every row.
    """
    row_total = None
    for v in values:
        row_total = F.col(v).cast("bigint") if row_total is None else row_total + F.col(v).cast("bigint")
    daily = df.groupBy(key, date).agg(F.sum(row_total).alias("_day_total"))
    windows = daily.select(
        key,
        F.explode(F.sequence(F.lit(0), F.lit(size_days - 1))).alias("_back"),
        "_day_total",
        date,
    ).select(key, F.date_sub(F.col(date), F.col("_back")).alias("_start_day"), "_day_total")
    totals = windows.groupBy(key, "_start_day").agg(F.sum("_day_total").alias("total_delay"))
    prev = Window.partitionBy(key).orderBy("_start_day")
    scored = totals.select(
        key,
        midnight_utc("_start_day").alias("window_start"),
        midnight_utc(F.date_add(F.col("_start_day"), size_days)).alias("window_end"),
        F.col("total_delay").cast("bigint").alias("total_delay"),
        F.lag("total_delay").over(prev).cast("bigint").alias("last_window_delay"),
    )
    scored = scored.withColumn(
        "change_percent", F.abs(1 - _ratio(F.col("total_delay"), F.col("last_window_delay")))
    )
    return scored.where(F.col("change_percent") > threshold)
