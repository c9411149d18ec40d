"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all that the stage before it kept and
has its result written as Parquet. All but the last return the columns of ``documents``;
the last returns where each document's ids lie in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.lines import drop_repeated_lines
from tessera.llm.near_documents import keep_one_of_each
from tessera.llm.packing import pack_documents
from tessera.llm.quality import learn_quality, quality_score
from tessera.llm.toxicity import learn_toxicity, toxicity_score
from tessera.session import materialize
from tessera.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity."""
    return docs.where(toxicity_score(learn_toxicity(docs, read_table(spark, data_dir, "labels"))) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score at least 0.3 for quality."""
    return docs.where(quality_score(learn_quality(docs, read_table(spark, data_dir, "labels"))) >= 0.3)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document or line has."""
    return drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' ids in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
