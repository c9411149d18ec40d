"""Taxi trips: cleaning the trip stream, and document-style search and bucket queries.

Trip messages are JSON objects whose fields are all text. ``clean_trips`` decodes,
types and filters them; the document functions keep every message as a row with its
fields in a text map and answer exact-term searches and bucket aggregations over it,
with exact counts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.casts import lenient_number
from tessera.functions.dates import time_parts, weekday_name
from tessera.functions.messages import decode_json, json_text_map, project_once
from tessera.session import materialize
from tessera.sources.files import read_table

# The fields of a trip message, in source order; every value is text.
TRIP_FIELDS = [
    "vendorid",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "store_and_fwd_flag",
    "ratecodeid",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
]
TRIP_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TRIP_FIELDS])
CLEAN_TRIP_COLUMNS = [
    "vendorid",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "tip_amount",
    "total_amount",
    "hourd",
    "minuted",
    "secondd",
    "dayofweek",
    "week_day_full",
]
CLEAN_TRIP_SCHEMA = (
    "vendorid string, passenger_count string, trip_distance double, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, tip_amount string, "
    "total_amount string, hourd int, minuted int, secondd int, dayofweek int, week_day_full string"
)
DOCUMENT_COLUMNS = ["msg_offset", "arrived_at", "raw", "doc"]


def decode_trips(messages: DataFrame) -> DataFrame:
    """The 20 text fields of each message; malformed messages give all nulls."""
    return project_once(messages, [F.from_json("value", TRIP_SCHEMA).alias("_t")]).select("_t.*")


def trip_bounds() -> dict[str, Column]:
    """For each field that must be plausible, whether it is; null if it is missing or unreadable."""
    passengers, tip, fare, distance = map(lenient_number, ("passenger_count", "tip_amount", "fare_amount", "trip_distance"))
    return {
        "passenger_count": (passengers > 0) & (passengers < 8),
        "tip_amount": (tip >= 0) & (tip < 30),
        "fare_amount": (fare >= 1) & (fare < 150),
        "trip_distance": (distance > 0) & (distance < 100),
    }


def clean_trips(messages: DataFrame) -> DataFrame:
    """Decoded, typed and plausible trips with pickup time parts.

    Kept when, read as numbers, 0 < passengers < 8, 0 <= tip < 30, 1 <= fare < 150 and
    0 < distance < 100; an unreadable number fails its test. Bounds are compared as
    numbers before any column is dropped.
    """
    kept = decode_trips(messages).where(reduce(and_, trip_bounds().values()))
    pickup = F.col("lpep_pickup_datetime").try_cast("timestamp_ntz")
    parts = time_parts(pickup)
    return kept.select(
        "vendorid",
        "passenger_count",
        *[
            lenient_number(c).alias(c)
            for c in ("trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
        ],
        "tip_amount",
        "total_amount",
        parts["hourd"].alias("hourd"),
        parts["minuted"].alias("minuted"),
        parts["secondd"].alias("secondd"),
        F.dayofweek(F.to_date(pickup)).alias("dayofweek"),
        weekday_name(F.to_date(pickup)).alias("week_day_full"),
    )


def rejected_trips(messages: DataFrame) -> DataFrame:
    """The messages that ``clean_trips`` drops, unchanged, with the fields that miss their bound.

    A missing or unreadable field misses its bound, so a malformed message misses all.
    """
    rows = decode_json(messages, TRIP_SCHEMA, keep=["msg_offset", "arrived_at", "value"])
    missed = [F.when(F.coalesce(~kept, F.lit(True)), F.lit(field)) for field, kept in trip_bounds().items()]
    rejected = rows.select("msg_offset", "arrived_at", "value", F.array_compact(F.array(*missed)).alias("failed_fields"))
    return rejected.where(F.size("failed_fields") > 0)


def trip_demand_by_hour(trips: DataFrame) -> DataFrame:
    """Number, mean distance and mean amount of clean trips per weekday (Sunday is 1) and pickup hour.

    Trips without a readable pickup time share one row; unreadable amounts are left out of the mean.
    """
    return trips.groupBy("dayofweek", "hourd").agg(
        F.count("*").alias("num_of_trips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg(lenient_number("total_amount")).alias("avg_total_amount"),
    )


def pickup_hotspots(trips: DataFrame) -> DataFrame:
    """Cells of a hundredth of a degree with their pickups and how far the area around exceeds chance.

    ``z_score`` compares the pickups of a cell and its up to eight neighbours with what as
    many average cells would have (the Getis-Ord statistic): high scores are hot spots. Cells
    without trips play no part. Each cell is sent to its neighbours, so no cells are joined.
    """
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    known = trips.where(lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0)))
    # As decimals, because -73.93 times 100 is a little less than -7393 as a double.
    place = lambda c: F.floor(c.cast("decimal(21,17)") * 100).cast("int")
    cells = materialize(known.groupBy(place(lon).alias("cell_x"), place(lat).alias("cell_y")).agg(F.count("*").alias("trips")), "pickup-cells")
    n, mean, spread = cells.agg(F.count("*"), F.avg("trips"), F.stddev_pop("trips")).first()
    around = F.expr("inline(flatten(transform(array(-1, 0, 1), x -> transform(array(-1, 0, 1), y -> struct(x, y)))))")
    near = cells.select("*", around).groupBy((F.col("cell_x") + F.col("x")).alias("cell_x"), (F.col("cell_y") + F.col("y")).alias("cell_y")).agg(
        F.max(F.expr("if(x = 0 and y = 0, trips, null)")).alias("num_of_trips"), F.sum("trips").alias("total"), F.count("*").alias("w")
    )
    width = F.try_divide(F.lit(n) * F.col("w") - F.col("w") * F.col("w"), F.lit(n - 1))
    score = F.try_divide(F.col("total") - F.lit(mean) * F.col("w"), F.lit(spread) * F.sqrt(width))
    return near.where("num_of_trips is not null").select("cell_x", "cell_y", "num_of_trips", score.alias("z_score"))


def trip_documents(messages: DataFrame) -> DataFrame:
    """Every message as a document: offset, arrival time, raw text and a field map.

    No id is derived from the content, so repeated messages stay separate documents.
    """
    return project_once(
        messages, [F.col("msg_offset"), F.col("arrived_at"), F.col("value").alias("raw"), json_text_map("value").alias("doc")]
    )


def term_filter(docs: DataFrame, terms: dict[str, str], size: int = 10, order: str = "msg_offset") -> DataFrame:
    """Documents whose fields equal every term exactly (as text); the first ``size`` by offset."""
    cond = None
    for field, value in terms.items():
        part = F.col("doc").getItem(field) == value
        cond = part if cond is None else cond & part
    return docs.where(cond).orderBy(order).limit(size)


def terms_buckets(docs: DataFrame, field: str, size: int = 10, metric: str | None = None) -> DataFrame:
    """Exact document counts per distinct non-null value of ``field``; largest ``size``.

    With ``metric`` each bucket also gets ``avg_fare``-style mean of that field read
    as a number (unreadable values are left out).
    """
    key = F.col("doc").getItem(field)
    aggs = [F.count("*").alias("doc_count")]
    if metric is not None:
        aggs.append(F.avg(lenient_number(F.col("doc").getItem(metric))).alias("_metric"))
    buckets = docs.where(key.isNotNull()).groupBy(key.alias("key")).agg(*aggs)
    return buckets.orderBy(F.col("doc_count").desc(), F.col("key").asc()).limit(size)


# ---------------------------------------------------------------- jobs over a data folder


def messages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_messages")


def clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(messages_of(spark, data_dir))


def rejected_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rejected trip messages as a dataset of their own; return it read back."""
    return materialize(rejected_trips(messages_of(spark, data_dir)), "rejected-trips")


def trip_demand_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When taxis are in demand: clean trips per weekday and pickup hour."""
    return trip_demand_by_hour(clean_trips_job(spark, data_dir))


def trip_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_documents(messages_of(spark, data_dir))


def trip_term_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with one passenger paid by payment type 2, first ten hits by offset."""
    docs = trip_documents(messages_of(spark, data_dir))
    return term_filter(docs, {"passenger_count": "1", "payment_type": "2"}, size=10)


def trip_vendor_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent vendor ids with their document counts."""
    return terms_buckets(trip_documents(messages_of(spark, data_dir)), "vendorid", size=10)


def fare_by_payment_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per payment type for the ten largest payment type buckets."""
    out = terms_buckets(trip_documents(messages_of(spark, data_dir)), "payment_type", size=10, metric="fare_amount")
    return out.withColumnRenamed("_metric", "avg_fare")


def pickup_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in the city pickups cluster more than chance explains."""
    return pickup_hotspots(clean_trips(messages_of(spark, data_dir)))
