"""Text quality from logistic regression on hashed word n-grams."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chunks import KNOWN_CHUNKS, ChunkCache, encode_texts, score_texts
from tessera.llm.labelled import fit_in_task, held_out, training_sample
from tessera.sources import read_table

FEATURES = 1 << 20
# Largest number of labelled documents the model is fitted on.
SAMPLE_ROWS = 8_000
TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+|\n+")


def _hash_tokens(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each chunk's words and punctuation runs; an upper-case word is preceded by a mark."""
    hashes, ends = [], [0]
    for chunk in chunks:
        for token in TOKEN.findall(chunk):
            if len(token) > 1 and token.isupper():
                hashes.append(zlib.crc32(b"upper case"))
            hashes.append(zlib.crc32(token.lower().encode()))
        ends.append(len(hashes))
    return np.array(hashes, np.int64), np.diff(ends)


def ngram_counts(texts: list[str], cache: ChunkCache, longest: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of hashed n-grams of 1 to ``longest`` words: text, feature and count of each entry."""
    values, bounds = encode_texts(texts, lambda t: t.split(" "), cache)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    gram, keys = np.zeros(len(values), np.uint64), []
    for n in range(longest):
        gram = gram[: len(values) - n] * np.uint64(0x9E3779B97F4A7C15) + values[n:].astype(np.uint64) + np.uint64(1)
        if n == 1:  # a word after itself is one feature, whatever the word
            gram[values[1:] == values[:-1]] = 1
        whole = text[: len(gram)] == text[n:]
        keys.append(text[n:][whole] * FEATURES + ((gram[whole] >> np.uint64(17)) % np.uint64(FEATURES)).astype(np.int64))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys // FEATURES, keys % FEATURES, counts


@dataclass
class QualityModel:
    """Score of a text: sigmoid(bias + weights . n-gram shares); a text without words gives sigmoid(bias).

    The shares of a text are its n-gram counts, scaled to length 1.
    """

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str], cache: ChunkCache) -> np.ndarray:
        row, feature, count = ngram_counts(texts, cache)
        norm = np.sqrt(np.bincount(row, count.astype(float) ** 2, minlength=len(texts)))
        logits = self.bias + np.bincount(row, self.weights[feature] * (count / norm[row]), minlength=len(texts))
        return 1 / (1 + np.exp(-logits))


def fit_quality(
    sample: pa.Table, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.2, l2: float = 1.0
) -> QualityModel:
    """Follow-the-regularised-leader: each text updates only its own features, l1 keeps weights sparse.

    With no sample the score is 0.5 everywhere; with one class only it is that class's share.
    """
    labels = sample["label"].to_numpy().astype(float)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(FEATURES), 0.0 if not len(labels) else float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
    cache = ChunkCache(_hash_tokens, np.int64, max_chunks=KNOWN_CHUNKS)
    rows = []  # all of them stay in memory, so as small integers
    for i in range(0, len(labels), 100):
        texts = sample["text"].slice(i, 100).to_pylist()
        row, feature, count = ngram_counts(texts, cache)
        ends = np.searchsorted(row, np.arange(1, len(texts)))
        rows += zip(np.split(feature.astype(np.int32), ends), np.split(count.astype(np.int32), ends), strict=True)
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    rng = np.random.default_rng(0)

    def weigh(z: np.ndarray, n: np.ndarray, l1: float | np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            feature, count = rows[i]
            at, x = np.append(feature, FEATURES), np.append(count / max(np.sqrt(np.sum(count.astype(float) ** 2)), 1.0), 1.0)
            free = np.where(at == FEATURES, 0.0, l1)  # the bias has no penalty for being there
            w, was = weigh(z[at], n[at], free), n[at]
            slope = (1 / (1 + np.exp(-np.dot(w, x))) - labels[i]) * x
            n[at] = was + slope**2
            z[at] += slope - (np.sqrt(n[at]) - np.sqrt(was)) / alpha * w
    weights, used = np.zeros(FEATURES, np.float32), np.flatnonzero(z[:-1])
    weights[used] = weigh(z[used], n[used], l1)
    return QualityModel(weights, float(weigh(z[-1:], n[-1:], 0.0)[0]))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Score of a text column from 0 to 1; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = ChunkCache(_hash_tokens, np.int64, max_chunks=KNOWN_CHUNKS)
        yield from score_texts(lambda texts: model.scores(texts, cache), batches)

    return score(F.col(text))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on at most ``sample_rows`` texts whose ``quality`` label may be learnt."""
    return fit_in_task(QualityModel, fit_quality, training_sample(docs, labels, "quality", sample_rows))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted)."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
