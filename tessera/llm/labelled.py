"""Labelled rows for fitting text classifiers, with a held-out fifth."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the keys whose labels are only for measuring."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows (text, label) of at most ``max_rows`` labelled texts, none of them held out.

    Labels are taken in the order of a hash of the key, so the same tables give the same
    sample. At most ``max_rows`` keys are broadcast; the texts are filtered where they
    are read. Null labels and labels without a text are not used.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & ~held_out(key))
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_key"), "_key", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "_key").select("text", "label")


def fit_in_task(model: type[Model], fit: Callable[[pa.Table], Model], sample: DataFrame) -> Model:
    """The model (a dataclass) that ``fit`` makes of a bounded sample of (text, label).

    One task fits it, so the driver holds the model but never the texts. The task gets
    the rows in the order of the sample, so the same sample gives the same model.
    """
    none = pa.schema({"text": pa.string(), "label": pa.int32()}).empty_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch.select(["text", "label"]) for batch in batches]
        yield pa.record_batch({"fields": [pickle.dumps(vars(fit(pa.Table.from_batches(rows) if rows else none)))]})

    placed = sample.withColumn("_place", F.monotonically_increasing_id()).repartition(1).sortWithinPartitions("_place")
    fitted = placed.mapInArrow(run, "fields binary").collect()
    return model(**pickle.loads(fitted[0]["fields"])) if fitted else fit(none)
