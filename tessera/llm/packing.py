"""Best-two-fit packing of documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.chunks import SMALL_SLICE_CHARS, text_rows
from tessera.llm.tokenizer import ByteTokenizer
from tessera.session import materialize
from tessera.sources import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


def cut_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool = False,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32, ids): each text's ids, cut only where too long.

    A text of more than ``capacity`` ids gives pieces of exactly that many; only the first
    may be shorter. ``ids`` is null unless asked for. A null or empty text is its end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_file)
        for keys, texts in text_rows(batches, key, text, SMALL_SLICE_CHARS):
            ids, bounds = tokenizer.encode(texts, end_id)
            ids, rows = ids.astype("<u4"), []
            for doc_id, a, b in zip(keys, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                cuts = [a, *range(b - (b - a - 1) // capacity * capacity, b, capacity), b]
                for piece, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    part = ids[x:y]
                    rows.append((doc_id, piece, x - a, y - x, zlib.crc32(part), part.astype(np.int32) if with_ids else None))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(key, text).mapInArrow(run, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Pack lengths, given how often each occurs, into as few sequences as best-two-fit finds.

    A sequence is filled greedily with the longest piece that still fits. Then its
    smallest piece gives way to the two unpacked pieces that fill the widened gap most
    tightly, if they fill it better. The same mix is used as often as the counts allow.
    Work and result depend on the distinct lengths (at most ``capacity``), not on the
    number of pieces.

    Returns rows (length, first, sequence, offset): the pieces of that length from number
    ``first`` on lie at ``offset`` in consecutive sequences from ``sequence`` on.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths = np.arange(capacity + 1)
    used, slots, sequence = np.zeros(capacity + 1, np.int64), [], 0
    while left.any():
        now, mix, gap = left.copy(), [], capacity
        longest = np.maximum.accumulate(np.where(now > 0, lengths, 0))
        while gap and (x := longest[gap]):
            mix.append(int(x))
            now[x], gap = now[x] - 1, gap - x
            if not now[x]:
                longest = np.maximum.accumulate(np.where(now > 0, lengths, 0))
        if gap and len(mix) > 1:
            room = gap + mix[-1]
            one = lengths[1 : room][now[1:room] > 0]
            two = longest[room - one]
            two = np.where((two == one) & (now[one] < 2), longest[np.maximum(two - 1, 0)], two)
            total = np.where(two > 0, one + two, 0)
            if len(total) and total.max() > mix[-1]:
                best = int(total.argmax())
                mix[-1:] = [int(one[best]), int(two[best])]
        kinds, uses = np.unique(mix, return_counts=True)
        times = int((left[kinds] // uses).min())
        offset = 0
        for x in mix:
            slots.append((x, used[x], sequence, offset))
            used[x] += times
            left[x] -= times
            offset += x
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Only the count of each length reaches the driver. Pieces of a length are numbered
    within hashed groups, so that one very common length spreads over many tasks.
    ``pieces`` must be stored, because it is read more than once.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "piece", "ids_crc32"]
    salted = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = salted.groupBy("length", "_group").agg(F.count("*").alias("_count"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(sizes.withColumn("_before", F.coalesce(F.sum("_count").over(before), F.lit(0))), "length-counts")
    slots = plan_sequences(dict(sizes.groupBy("length").agg(F.sum("_count")).collect()), capacity)
    length, first, sequence, offset = slots.T

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = 1 << 50
        keys = length * wide + first
        for batch in batches:
            number = batch.column("_number").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * wide + number, "right") - 1
            columns = [batch.column(c) for c in names]
            columns += [pa.array(sequence[at] + number - first[at], pa.int64()), pa.array(offset[at], pa.int64())]
            yield pa.record_batch(columns, [*names, "sequence_id", "offset"])

    names = pieces.columns
    numbered = salted.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)))
    numbered = numbered.join(sizes.drop("_count"), ["length", "_group"])
    numbered = numbered.select(*names, (F.col("_before") + F.col("_row") - 1).alias("_number"))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(locate, schema)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, with_ids: bool = False,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` ids; one row for each piece.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset), and ``ids``
    with ``with_ids``. Sequences are numbered from 0 and have no gaps inside. Null and
    repeated keys are packed like any other row; an empty table gives no rows.
    """
    pieces = cut_pieces(docs, tokenizer_file, end_id, capacity, with_ids, key, text)
    return place_pieces(materialize(pieces if with_ids else pieces.drop("ids"), "pieces"), capacity)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document, in the 50k byte vocabulary, into sequences of 2048 ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file, end_id=0)
