"""Token ids of a corpus in Parquet files that allow selective reads."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.chunks import text_rows
from tessera.llm.tokenizer import word_tokenizer
from tessera.session import work_path
from tessera.sources import read_table

# Ids repeat, so they are stored through a dictionary; keys and positions rise, so they
# are stored as deltas. Small pages with an index let a reader skip to a few documents.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of every text, in ascending key order, to a new folder ``path``.

    ``path/tokens`` holds rows (shard, doc_id, start_in_shard, n_tokens, ids), one for
    each row of ``docs``; ``path/shards`` holds the ids before each shard. A null or empty
    text is its end id alone; null keys come first, and rows that share a key are ordered
    by text. Documents are range partitioned by key, so no step sees the whole corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard, start = word_tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        for keys, texts in text_rows(batches, "doc_id", "text"):
            ids, bounds = tokenizer.encode(texts, end_id)
            columns = [
                pa.array([shard] * len(keys), pa.int32()),
                pa.array(keys, pa.int64()),
                pa.array(start + bounds[:-1]),
                pa.array(bounds[1:] - bounds[:-1]),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
            ]
            yield pa.record_batch(columns, ["shard", "doc_id", "start_in_shard", "n_tokens", "ids"])
            start += len(ids)

    ordered = (
        docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    tokens = ordered.mapInArrow(run, "shard int, doc_id long, start_in_shard long, n_tokens long, ids array<int>")
    tokens.write.options(**FILE_OPTIONS).parquet(f"{path}/tokens")
    # One row for each file, so a single ordered window over them stays small.
    sizes = docs.sparkSession.read.parquet(f"{path}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("shard", F.coalesce(before, F.lit(0)).alias("ids_before")).coalesce(1).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids); ``start`` counts the ids of all documents before.

    Columns that are not used are not read, and filters on ``doc_id`` skip row groups and pages.
    """
    tokens, shards = spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/shards")
    return tokens.join(shards, "shard").select(
        "doc_id", (F.col("ids_before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, bounds = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        crcs = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        columns = [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crcs, pa.int64())]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) of what ``read_token_files`` returns.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids of the 49k word vocabulary, read the files back and check them."""
    path = work_path(spark, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=1)
    return token_checksums(read_token_files(spark, path))
