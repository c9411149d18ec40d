"""Message topics for streaming jobs.

A topic carries one JSON message per row in a string column ``value``. Two transports
have the same shape:

* ``FolderTopic``: a folder of Parquet files, written by Spark's exactly-once file sink
  (or by ``foreachBatch`` into one sub-folder per batch), read with the file source.
  It needs nothing beyond a shared file system.
* Kafka, through Spark's Kafka connector (``kafka_stream`` / ``kafka_sink``); the
  connector jar must be on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

VALUE_SCHEMA = "value string"


class FolderTopic:
    """A topic stored as Parquet files under ``path`` (sub-folders included).

    Once the streaming sink has written a folder, Spark reads only the files in the sink's
    log. A topic is therefore written either by ``sink`` or by ``publish`` and
    ``write_batch``; mixing them raises an error instead of losing messages.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every message published so far (batch read)."""
        return spark.read.schema(VALUE_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """Messages as a stream, from the earliest file on."""
        reader = spark.readStream.schema(VALUE_SCHEMA).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path)

    def _refuse_mix(self, spark: SparkSession, sink: bool) -> None:
        root = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        logged = files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_spark_metadata"))
        if logged != sink and files.exists(root) and len(files.listStatus(root)):
            raise ValueError(f"{self.path} is written by {'batches' if sink else 'a streaming sink'}; use another topic")

    def publish(self, messages: DataFrame) -> None:
        """Append a bounded table of messages (column ``value``)."""
        self._refuse_mix(messages.sparkSession, sink=False)
        messages.select("value").write.mode("append").parquet(self.path)

    def sink(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Append-mode writer of a message stream; the file sink's log makes it exactly once."""
        self._refuse_mix(messages.sparkSession, sink=True)
        return (
            messages.select("value")
            .writeStream.format("parquet")
            .option("path", self.path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Write one micro-batch into its own sub-folder, replacing an earlier attempt.

        Used from ``foreachBatch``: a replayed batch overwrites its own folder instead
        of adding the messages again.
        """
        self._refuse_mix(messages.sparkSession, sink=False)
        messages.select("value").write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files.

    A table may be a single Parquet file (``<dir>/<name>.parquet``) or a folder of them;
    a single file is streamed through its parent folder with a file-name filter.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 fail_on_data_loss: bool = True) -> DataFrame:
    """Subscribe to a Kafka topic; key and value come back as strings."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
        .load()
    )
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "offset", "timestamp")


def kafka_sink(messages: DataFrame, servers: str, topic: str, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    """Writer of a message stream (column ``value``) to a Kafka topic."""
    return (
        messages.select("value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
    )


def kafka_publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write a bounded table of messages (column ``value``) to a Kafka topic."""
    messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()
