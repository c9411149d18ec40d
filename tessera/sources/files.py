"""Batch readers and writers for files and literal lookup tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Parquet on any Hadoop path (local, ``hdfs://``, ``s3a://``); footer or declared schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV file or folder with every column read as text."""
    return spark.read.csv(path, header=True, inferSchema=False)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred (an extra pass over the data)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def scan_json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Landed JSON files holding arrays (or single objects): one row per element."""
    return spark.read.schema(schema).json(path, multiLine=True)


def literal_table(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A small lookup table from tuples or ``Row`` objects."""
    return spark.createDataFrame(list(rows), schema)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the dataset at ``path`` and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_parquet(df: DataFrame, path: str) -> DataFrame:
    """Add the rows to the dataset at ``path`` and return the whole dataset read back.

    Nothing is deduplicated: running the same load twice stores its rows twice.
    """
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)
