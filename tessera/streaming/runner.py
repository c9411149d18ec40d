"""Starting streaming queries with a trigger, and sinks that need ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "available-now"


def start(writer: DataStreamWriter, every: str | None = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Start a query.

    ``every`` is a processing-time interval such as ``'1 minute'`` for a continuous
    job, ``None`` for Spark's default (next batch as soon as the last one ends), or
    ``AVAILABLE_NOW`` to process everything present now (in bounded batches) and stop.
    """
    if name:
        writer = writer.queryName(name)
    if every == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif every is not None:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def run(writer: DataStreamWriter, every: str | None = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Start a query; an available-now run is awaited until it has caught up and stopped.

    Continuous runs (an interval or ``None``) return the running query at once.
    """
    query = start(writer, every, name)
    if every == AVAILABLE_NOW:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Writer that hands each micro-batch to ``write_batch(batch, batch_id)``.

    Batch-only work (joins after an aggregation, window functions, JDBC) runs here.
    The checkpoint is required, so a restart resumes from the saved offsets and state;
    ``write_batch`` should make a replayed batch id idempotent where the sink allows.
    """
    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode(mode)


def parquet_sink(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> DataStreamWriter:
    """Append-only Parquet sink; its commit log means a restart writes no file twice."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def console_sink(stream: DataFrame, path: str, checkpoint: str, rows: int = 20) -> DataStreamWriter:
    """Store each micro-batch under its id and print its first rows, for watching a job by hand."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        print(f"Batch {batch_id}")
        batch.sparkSession.read.schema(batch.schema).parquet(f"{path}/batch_id={batch_id}").show(rows, truncate=False)

    return for_each_batch(stream, write_batch, checkpoint)


def begin_at_latest(stream: DataFrame, checkpoint: str) -> None:
    """On the first start, mark what the source holds as done, without reading it.

    A query that then runs with the same checkpoint sees only what arrives later. Where the
    checkpoint has offsets already, nothing is skipped.
    """
    jvm = stream.sparkSession._jvm
    offsets = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/offsets")
    if not offsets.getFileSystem(stream.sparkSession._jsc.hadoopConfiguration()).exists(offsets):
        run(for_each_batch(stream, lambda batch, batch_id: None, checkpoint))


def jdbc_sink(stream: DataFrame, url: str, table: str, properties: dict[str, str], checkpoint: str) -> DataStreamWriter:
    """Append each micro-batch to a database table (at least once across failures)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(url, table, mode="append", properties=properties)

    return for_each_batch(stream, write_batch, checkpoint)
