"""Trip streams: cleaned trips to partitioned files or a database, and trip documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.trips import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, clean_trips, trip_documents
from tessera.session import work_path
from tessera.streaming.runner import AVAILABLE_NOW, begin_at_latest, console_sink, jdbc_sink, parquet_sink, run
from tessera.sources.files import read_table
from tessera.streaming.surges import rocksdb_state
from tessera.streaming.topics import FolderTopic, stream_table

MESSAGE_SCHEMA = "msg_offset bigint, arrived_at timestamp, value string"


def folder_name(text: Column) -> Column:
    """Text as a partition value: folders cannot tell empty from null, so empty text is ``~``."""
    return F.when((text == "") | text.startswith("~"), F.concat(F.lit("~"), text)).otherwise(text)


def folder_text(name: Column) -> Column:
    """The text that ``folder_name`` turned into a partition value."""
    return F.when(name.startswith("~"), F.substring(name, 2, 1 << 30)).otherwise(name)


def trips_to_partitions(messages: DataFrame, path: str, checkpoint: str, by: str = "vendorid",
                        every: str | None = AVAILABLE_NOW):
    """Clean the trip stream and append it as Parquet with one folder per ``by`` value.

    Read the column back through ``folder_text``.
    """
    trips = clean_trips(messages)
    return run(parquet_sink(trips.withColumn(by, folder_name(trips[by])), path, checkpoint, partition_by=[by]), every)


def trips_to_database(messages: DataFrame, url: str, table: str, properties: dict[str, str], checkpoint: str,
                      every: str | None = None):
    """Clean the trip stream and append each micro-batch to a database table."""
    return run(jdbc_sink(clean_trips(messages), url, table, properties, checkpoint), every)


def documents_to_parquet(messages: DataFrame, path: str, checkpoint: str, every: str | None = AVAILABLE_NOW):
    """Keep every trip message as a document row in Parquet."""
    return run(parquet_sink(trip_documents(messages), path, checkpoint), every)


def watch_trips(messages: DataFrame, path: str, checkpoint: str, every: str | None = AVAILABLE_NOW):
    """Print the cleaned trips of each micro-batch and keep them under ``path``."""
    return run(console_sink(clean_trips(messages), path, checkpoint), every)


def unique_trips(messages: DataFrame, path: str, checkpoint: str, every: str | None = AVAILABLE_NOW):
    """Store each cleaned trip once, however often and however far apart its message arrives.

    Spark's state keeps a digest of every different message for good, so there is no
    watermark; it lies in RocksDB, outside the executors' heap.
    """
    once = messages.withColumn("_digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["_digest"])
    with rocksdb_state(messages.sparkSession):
        return run(parquet_sink(clean_trips(once), path, checkpoint), every)


# ---------------------------------------------------------------- jobs over a data folder


def trips_to_partitions_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the trip messages of a data folder into vendor folders; return the dataset read back."""
    root = out or work_path(spark, "trips-by-vendor")
    trips_to_partitions(stream_table(spark, data_dir, "trip_messages", MESSAGE_SCHEMA), f"{root}/data", f"{root}/_checkpoint")
    # The declared schema keeps vendor ids as text when they are read back from folder names.
    trips = spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(f"{root}/data").select(*CLEAN_TRIP_COLUMNS)
    return trips.withColumn("vendorid", folder_text(F.col("vendorid")))


def clean_trips_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the trip messages of a data folder into a table of plausible trips; return it read back."""
    root = out or work_path(spark, "clean-trips")
    messages = stream_table(spark, data_dir, "trip_messages", MESSAGE_SCHEMA)
    run(parquet_sink(clean_trips(messages), f"{root}/data", f"{root}/_checkpoint"))
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(f"{root}/data")


def ingest_trip_documents_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the trip messages of a data folder into a document table; return it read back."""
    root = out or work_path(spark, "trip-documents")
    documents_to_parquet(stream_table(spark, data_dir, "trip_messages", MESSAGE_SCHEMA), f"{root}/data", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/data")


def watch_new_trips_job(spark: SparkSession, data_dir: str, start: str = "2026-03-08 00:00:00") -> DataFrame:
    """Watch a topic that is in use: only trips whose messages arrive from ``start`` on.

    Earlier messages are on the topic when the watch begins, the others follow.
    """
    root = work_path(spark, "watched-trips")
    topic, messages = FolderTopic(f"{root}/trip-topic"), read_table(spark, data_dir, "trip_messages")
    later = F.col("arrived_at") >= F.to_timestamp(F.lit(start))
    topic.publish(messages.where(~later))
    begin_at_latest(topic.stream(spark), f"{root}/_checkpoint")
    topic.publish(messages.where(later))
    watch_trips(topic.stream(spark), f"{root}/data", f"{root}/_checkpoint")
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(f"{root}/data").select(*CLEAN_TRIP_COLUMNS)


def unique_trips_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the trip messages of a data folder into a table that has each trip once; return it read back."""
    root = out or work_path(spark, "unique-trips")
    unique_trips(stream_table(spark, data_dir, "trip_messages", MESSAGE_SCHEMA), f"{root}/data", f"{root}/_checkpoint")
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(f"{root}/data")
