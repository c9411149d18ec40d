"""Flights workload: typed ingest, reconciliation, dating, rankings, anomalies, streaks.

Raw extracts arrive as text. The chain is

    raw extracts -> typed extracts -> reconciled (matched / one-sided)
                 -> dated flights (matched rows with a 2020 calendar date)
                 -> rankings, delay statistics, anomaly detectors, daily streaks

Each ``*_job(spark, data_dir)`` function reads the raw tables of a data folder, runs
the chain, writes the stages a production run persists (under the session's shared
checkpoint folder unless an output path is given) and returns the result DataFrame.
The analytic functions themselves take DataFrames, so they can run on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.casts import integer_part
from tessera.functions.dates import weekday_number
from tessera.functions.text import capitalize_first
from tessera.operators.calendar import impute_dates
from tessera.operators.joins import role_join
from tessera.operators.ordering import neighbours, rank_measures
from tessera.operators.outliers import (
    group_stats,
    overall_ratio_outliers,
    running_excess_outliers,
    running_ratio_outliers,
    window_change_outliers,
)
from tessera.operators.reconcile import matched_rows, reconcile, unmatched_rows
from tessera.operators.streaks import daily_streaks
from tessera.session import materialize, work_path
from tessera.sources.files import overwrite_parquet, read_table

# Raw header name -> typed column name of a flight extract.
FLIGHT_COLUMNS = {
    "DayofMonth": "day_of_month",
    "DayOfWeek": "day_of_week",
    "Carrier": "Carrier",
    "OriginAirportID": "origin_airport_id",
    "DestAirportID": "dest_airport_id",
    "DepDelay": "dep_delay",
    "ArrDelay": "arr_delay",
}
TYPED_COLUMNS = list(FLIGHT_COLUMNS.values())
DATED_COLUMNS = TYPED_COLUMNS + ["flight_date"]
# Total order of dated flights within a carrier (dated flights are distinct rows).
CARRIER_ORDER = [
    "flight_date",
    "origin_airport_id",
    "dest_airport_id",
    "dep_delay",
    "arr_delay",
    "day_of_month",
    "day_of_week",
]
EXTRACT_LABELS = ("flights", "flights_raw")
YEAR_START, YEAR_END = "2020-01-01", "2020-12-31"


# ---------------------------------------------------------------- typing and ingest


def type_flights(raw: DataFrame) -> DataFrame:
    """Typed flights: renamed columns; every value but Carrier read as a lenient integer."""
    return raw.select(
        *[(F.col(src) if dst == "Carrier" else integer_part(src)).alias(dst) for src, dst in FLIGHT_COLUMNS.items()]
    )


def type_airports(raw: DataFrame) -> DataFrame:
    """Typed airport dimension: integer ``airport_id``; city, state and name unchanged."""
    return raw.select(integer_part("airport_id").alias("airport_id"), "city", "state", "name")


def ingest_airports_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Type the raw airport list and store it as the airport dimension (overwrite)."""
    typed = type_airports(read_table(spark, data_dir, "airports"))
    return overwrite_parquet(typed, out or work_path(spark, "airports"))


def ingest_flights_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Type both raw extracts, store each as its own dataset, return both tagged by ``extract``."""
    root = out or work_path(spark, "typed-flights")
    stored = []
    for name in EXTRACT_LABELS:
        typed = overwrite_parquet(type_flights(read_table(spark, data_dir, name)), f"{root}/{name}")
        stored.append(typed.select(F.lit(name).alias("extract"), *TYPED_COLUMNS))
    return stored[0].unionByName(stored[1])


def typed_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(type_flights(read_table(spark, data_dir, name)) for name in EXTRACT_LABELS)


# ---------------------------------------------------------------- reconcile and date


def reconcile_extracts_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Compare the typed extracts; store matched and one-sided rows as two datasets.

    Returns every distinct row of either extract with ``source_of_data`` null for rows
    in both, otherwise the label of the only extract holding it.
    """
    root = out or work_path(spark, "reconciled")
    flights, flights_raw = typed_extracts(spark, data_dir)
    both = materialize(reconcile(flights, flights_raw, EXTRACT_LABELS), "reconciled-all")
    overwrite_parquet(matched_rows(both), f"{root}/matched")
    overwrite_parquet(unmatched_rows(both), f"{root}/unmatched")
    return both


def date_flights(typed: DataFrame, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Typed flights with the latest date in range having their weekday and day of month."""
    return impute_dates(typed, start, end)


def matched_dated_flights(flights: DataFrame, flights_raw: DataFrame) -> DataFrame:
    """The distinct flights that both typed extracts hold, with their dates.

    The extracts are dated before they are compared. A date says both the day of month and
    the weekday, so it stands for them in the shuffle, which flights without a date never reach.
    """
    dated = [date_flights(typed).drop("day_of_month", "day_of_week") for typed in (flights, flights_raw)]
    days = {"day_of_month": F.dayofmonth("flight_date"), "day_of_week": weekday_number("flight_date")}
    return matched_rows(reconcile(*dated, EXTRACT_LABELS)).withColumns(days).select(*DATED_COLUMNS)


def dated_flights(spark: SparkSession, data_dir: str, reused: bool = True) -> DataFrame:
    """The dated flights of a data folder.

    With ``reused`` (for analytics that read the flights more than once, such as a
    summary joined back to every row) the stage is written once to the shared work
    folder; single-pass analytics read it straight from the raw extracts.
    """
    dated = matched_dated_flights(*typed_extracts(spark, data_dir))
    return materialize(dated, "dated-flights") if reused else dated


def impute_flight_dates_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Date the matched flights and store them as Parquet (overwrite)."""
    dated = matched_dated_flights(*typed_extracts(spark, data_dir))
    return overwrite_parquet(dated, out or work_path(spark, "dated-flights"))


# ---------------------------------------------------------------- rankings


def airport_traffic(dated: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, arrivals and mean delays of every airport that has flights.

    An airport that the list lacks keeps its row, with a null name.
    """
    ends = F.inline(F.array(
        F.struct(F.col("origin_airport_id").alias("airport_id"), F.lit(1).alias("_out"), F.lit(0).alias("_in"),
                 F.col("dep_delay").alias("_dep"), F.lit(None).cast("int").alias("_arr")),
        F.struct(F.col("dest_airport_id").alias("airport_id"), F.lit(0).alias("_out"), F.lit(1).alias("_in"),
                 F.lit(None).cast("int").alias("_dep"), F.col("arr_delay").alias("_arr")),
    ))
    counts = dated.select(ends).where("airport_id is not null").groupBy("airport_id").agg(
        F.sum("_out").alias("number_of_departures"), F.sum("_in").alias("number_of_arrivals"),
        F.avg("_dep").alias("avg_dep_delay"), F.avg("_arr").alias("avg_arr_delay"),
    )
    named = counts.join(airports.select("airport_id", F.col("name").alias("airport_name")), "airport_id", "left")
    return named.select("airport_id", "airport_name", "number_of_departures", "number_of_arrivals", "avg_dep_delay", "avg_arr_delay")


def top_airports(
    dated: DataFrame, airports: DataFrame, by: str, count_col: str, k: int = 10, how: str = "inner"
) -> DataFrame:
    """Airports with the most flights by ``by`` (origin or destination), with names.

    With ``how="left"``, airports that the list lacks compete too, without a name.
    """
    counts = dated.where(F.col(by).isNotNull()).groupBy(F.col(by).alias("airport_id")).agg(
        F.count("*").alias(count_col)
    )
    named = counts.join(airports.select("airport_id", F.col("name").alias("airport_name")), "airport_id", how)
    return named.orderBy(F.col(count_col).desc(), F.col("airport_id")).limit(k).select(
        "airport_id", count_col, "airport_name"
    )


def top_routes(dated: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """Most flown directed routes; ``track`` is 'origin name -> destination name'."""
    counts = (
        dated.where(F.col("origin_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull())
        .groupBy("origin_airport_id", "dest_airport_id")
        .agg(F.count("*").alias("number_of_tracks"))
    )
    named = role_join(
        counts,
        airports,
        "airport_id",
        {"origin_airport_id": {"name": "origin_name"}, "dest_airport_id": {"name": "dest_name"}},
    )
    routes = named.select(
        F.concat(F.col("origin_name"), F.lit(" -> "), F.col("dest_name")).alias("track"), "number_of_tracks"
    )
    return routes.orderBy(F.col("number_of_tracks").desc(), F.col("track")).limit(k)


def delay_by_carrier(dated: DataFrame) -> DataFrame:
    """Per carrier: flights, total and mean delays, largest arrival delay, latest date."""
    return dated.groupBy("Carrier").agg(
        F.count("*").alias("num_of_flights"),
        F.sum("arr_delay").cast("bigint").alias("total_arr_delay"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.max("arr_delay").alias("max_arr_delay"),
        F.max("flight_date").alias("latest_flight_date"),
    )


def delay_subtotals(dated: DataFrame) -> DataFrame:
    """Flights and mean delays by carrier, departure airport and month, with every subtotal and the total.

    A flag for each column says whether a row covers all its values, which tells a subtotal
    from a real null. Flights are summed per finest group first, so only these few rows are
    copied to the eight levels; the means stay means over single flights.
    """
    keys = {"Carrier": "all_carriers", "origin_airport_id": "all_airports", "month": "all_months"}
    finest = dated.withColumn("month", F.trunc("flight_date", "month").cast("date")).groupBy(*keys).agg(
        F.count("*").alias("flights"),
        *[f(c).alias(f"{name}_{c}") for c in ("dep_delay", "arr_delay") for name, f in (("sum", F.sum), ("known", F.count))],
    )
    return finest.cube(*keys).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in keys.items()], F.sum("flights").alias("num_of_flights"),
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"known_{c}")).alias(f"avg_{c}") for c in ("dep_delay", "arr_delay")],
    )


def daily_delay_sketches(dated: DataFrame, size: int = 1_000) -> DataFrame:
    """One quantile sketch of the arrival delays per carrier and day, and how many flights it holds.

    Sketches of any days merge into one. With ``size`` 1,000 a quantile is off by about a
    third of a percentage point of rank.
    """
    return dated.where("arr_delay is not null").groupBy("Carrier", "flight_date").agg(
        F.count("*").alias("flights"), F.kll_sketch_agg_bigint(F.col("arr_delay").cast("bigint"), size).alias("sketch")
    )


def delay_percentiles(sketches: DataFrame, size: int = 1_000) -> DataFrame:
    """Usual and extreme arrival delays per carrier and month, from the daily sketches alone."""
    months = sketches.groupBy("Carrier", F.trunc("flight_date", "month").cast("date").alias("month")).agg(
        F.sum("flights").alias("num_of_flights"), F.kll_merge_agg_bigint("sketch", size).alias("sketch")
    )
    shares = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int").alias(name) for name, share in shares.items()]
    return months.select("Carrier", "month", "num_of_flights", *quantiles)


def delay_ranks(dated: DataFrame) -> DataFrame:
    """Every ranking measure of arrival delay within each carrier (skew-safe)."""
    tie_break = ["flight_date", "origin_airport_id", "dest_airport_id", "dep_delay", "day_of_month", "day_of_week"]
    return rank_measures(dated.select(*DATED_COLUMNS), ["Carrier"], "arr_delay", tie_break, buckets=2)


def delay_neighbours(dated: DataFrame) -> DataFrame:
    """Arrival delays of the one and two previous and next flights of the same carrier."""
    order = [F.col(c).asc_nulls_first() for c in CARRIER_ORDER]
    return neighbours(dated.select(*DATED_COLUMNS), ["Carrier"], order, "arr_delay", offsets=(1, 2))


def carrier_delay_stats(dated: DataFrame) -> DataFrame:
    """The carrier's mean, total, minimum and maximum arrival delay on every flight."""
    out = group_stats(
        dated.select(*DATED_COLUMNS),
        "Carrier",
        "arr_delay",
        {"carrier_avg": "avg", "carrier_sum": "sum", "carrier_min": "min", "carrier_max": "max"},
    )
    return out.select(*DATED_COLUMNS, "carrier_avg", F.col("carrier_sum").cast("bigint").alias("carrier_sum"), "carrier_min", "carrier_max")


def capitalize_cities(airports: DataFrame) -> DataFrame:
    """City with its first character upper-cased and the rest unchanged."""
    return airports.select("airport_id", "city", capitalize_first("city").alias("city_capitalized"))


# ---------------------------------------------------------------- jobs over a data folder


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_airports(read_table(spark, data_dir, "airports"))


def airport_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic and mean delays of every airport among dated flights."""
    return airport_traffic(dated_flights(spark, data_dir, reused=False), _airports(spark, data_dir))


def top_departures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airports with the most departures among dated flights."""
    return top_airports(dated_flights(spark, data_dir, reused=False), _airports(spark, data_dir), "origin_airport_id", "number_of_departures")


def top_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airports with the most arrivals among dated flights."""
    return top_airports(dated_flights(spark, data_dir, reused=False), _airports(spark, data_dir), "dest_airport_id", "number_of_arrivals")


def top_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most flown directed routes among dated flights, by airport names."""
    return top_routes(dated_flights(spark, data_dir, reused=False), _airports(spark, data_dir))


def delay_by_carrier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_by_carrier(dated_flights(spark, data_dir, reused=False))


def running_ratio_outliers_job(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Flights whose arrival delay is over ``threshold`` times the carrier's running daily mean."""
    out = running_ratio_outliers(dated_flights(spark, data_dir), threshold=threshold)
    return out.select(*DATED_COLUMNS, "avg_till_now", "avg_diff_percent")


def running_excess_outliers_job(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Flights whose |delay| exceeds the carrier's running row mean by over ``threshold`` times."""
    out = running_excess_outliers(dated_flights(spark, data_dir), order=CARRIER_ORDER, threshold=threshold)
    return out.select(*DATED_COLUMNS, "avg_till_now", "excess_ratio")


def overall_ratio_outliers_job(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Flights whose arrival delay is over ``threshold`` times the carrier's overall mean."""
    out = overall_ratio_outliers(dated_flights(spark, data_dir), threshold=threshold)
    return out.select(*DATED_COLUMNS, "avg_all_time", "avg_diff_percent")


def window_change_outliers_job(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Carrier 10-day sliding windows whose total delay moved over ``threshold`` from the last one."""
    return window_change_outliers(dated_flights(spark, data_dir, reused=False), threshold=threshold)


def daily_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive flying days per carrier and route, longest first."""
    return daily_streaks(dated_flights(spark, data_dir, reused=False))


def delay_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_ranks(dated_flights(spark, data_dir))


def delay_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_neighbours(dated_flights(spark, data_dir))


def carrier_delay_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_delay_stats(dated_flights(spark, data_dir))


def unmatched_by_carrier(reconciled: DataFrame) -> DataFrame:
    """Per extract and carrier, how many distinct rows only that extract holds.

    A quick drift monitor for two extracts of the same log: a carrier whose one-sided
    count jumps points at a feed problem.
    """
    return (
        unmatched_rows(reconciled)
        .groupBy("source_of_data", "Carrier")
        .agg(F.count("*").alias("num_of_rows"))
    )


def unmatched_by_carrier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, flights_raw = typed_extracts(spark, data_dir)
    return unmatched_by_carrier(reconcile(flights, flights_raw, EXTRACT_LABELS))


def capitalize_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return capitalize_cities(_airports(spark, data_dir))


def delay_subtotals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays at every level from single carriers, airports and months up to all flights."""
    return delay_subtotals(dated_flights(spark, data_dir, reused=False))


def delay_percentiles_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the daily delay sketches and make the months from them."""
    sketches = daily_delay_sketches(dated_flights(spark, data_dir, reused=False))
    return delay_percentiles(overwrite_parquet(sketches, out or work_path(spark, "daily-delay-sketches")))
