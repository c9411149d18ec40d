"""Toxicity scores from a sentence model that learns from document labels."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chunks import KNOWN_CHUNKS, ChunkCache, encode_texts, score_texts
from tessera.llm.labelled import fit_in_task, held_out, training_sample
from tessera.sources import read_table

FEATURES = 1 << 18
# Largest number of labelled documents the model is fitted on.
SAMPLE_ROWS = 8_000
TOKEN = re.compile(r"[^\W_]+|[.!?\n]+")
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+|$)")


def _feature(token: str) -> int:
    return zlib.crc32(token.encode()) % (FEATURES - 1) + 1


def _hash_words(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words of each chunk and their stems of 4 and 5 letters, which
    inflected and compound insults share; 0 marks the end of a sentence."""
    features, ends = [], [0]
    for chunk in chunks:
        for token in TOKEN.findall(chunk.lower()):
            if token[0] in ".!?\n":
                features.append(0)
                continue
            features.append(_feature(token))
            features += [_feature(f"{token[:n]}-") for n in (4, 5) if len(token) > n]
        ends.append(len(features))
    return np.array(features, np.int64), np.diff(ends)


def _sentences(texts: list[str], cache: ChunkCache) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word features, the sentence of each word, and the text of each sentence."""
    values, bounds = encode_texts(texts, lambda t: t.split(" "), cache)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    word = values > 0
    breaks = np.concatenate([[0], np.cumsum(~word)])[:-1] + text
    values, text, breaks = values[word], text[word], breaks[word]
    new = np.concatenate([[True], breaks[1:] != breaks[:-1]])[: len(values)]
    return values, np.cumsum(new) - 1, text[new]


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


@dataclass
class ToxicityModel:
    """A sentence is toxic with probability sigmoid(bias + its words' weights).

    A document is toxic if any sentence is (noisy-or): 1 - product of (1 - p). A text
    without words has score 0.
    """

    weights: np.ndarray
    bias: float

    def sentence_logits(self, values: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        return self.bias + np.bincount(sentence, self.weights[values], minlength=count)

    def scores(self, texts: list[str], cache: ChunkCache) -> np.ndarray:
        values, sentence, text = _sentences(texts, cache)
        doubt = _softplus(self.sentence_logits(values, sentence, len(text)))
        return 1 - np.exp(-np.bincount(text, doubt, minlength=len(texts)))


def fit_toxicity(sample: pa.Table, epochs: int = 15, batch: int = 250, min_texts: int = 4, l1: float = 0.01) -> ToxicityModel:
    """Fit by multiple-instance learning: only documents have labels, sentences share them.

    The gradient of the noisy-or likelihood credits a toxic label to the sentences that
    explain it best. Weights are never negative, and a small penalty takes them back to
    zero, so repeating harmless words does not make a text toxic. Words in fewer than ``min_texts`` texts get no weight. With no
    sample, or one class only, every sentence gets the same low score.
    """
    model = ToxicityModel(np.zeros(FEATURES), -6.0)
    labels = sample["label"].to_numpy().astype(float)
    if len(set(labels)) < 2:
        return model
    cache = ChunkCache(_hash_words, max_chunks=KNOWN_CHUNKS)
    ready, seen = [], np.zeros(FEATURES, np.int64)
    for i in range(0, len(labels), batch):
        values, sentence, text = _sentences(sample["text"].slice(i, batch).to_pylist(), cache)
        seen += np.bincount(np.unique(text[sentence] * FEATURES + values) % FEATURES, minlength=FEATURES)
        # All batches stay in memory: a sentence's length takes less than its number at each word.
        ready.append((values, np.bincount(sentence, minlength=len(text)).astype(np.int32), text.astype(np.int32), labels[i : i + batch]))
    known = seen >= min_texts
    rng, squares, bias_square = np.random.default_rng(0), np.full(FEATURES, 1e-2), 1e-2
    for _ in range(epochs):
        for i in rng.permutation(len(ready)):
            values, lengths, text, y = ready[i]
            sentence = np.repeat(np.arange(len(text)), lengths)
            logits = model.sentence_logits(values, sentence, len(text))
            toxic = 1 - np.exp(-np.bincount(text, _softplus(logits), minlength=len(y)))
            pull = (1 - y) - y * (1 - toxic) / np.maximum(toxic, 1e-9)
            slope = pull[text] / (1 + np.exp(-np.maximum(logits, -50)))
            step = np.bincount(values, slope[sentence], minlength=FEATURES) * known
            squares += step**2
            bias_square += slope.sum() ** 2
            model.weights = np.maximum(model.weights - 0.3 * (step + l1) / np.sqrt(squares), 0)
            model.bias -= 0.3 * slope.sum() / np.sqrt(bias_square)
    return model


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Score of a text column from 0 to 1; null and empty texts score 0."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = ChunkCache(_hash_words, max_chunks=KNOWN_CHUNKS)
        yield from score_texts(lambda texts: model.scores(texts, cache), batches)

    return score(F.col(text))


def offending_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows (doc_id, start, sentence, score): the sentences that score at least ``threshold``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = ChunkCache(_hash_words)
        for batch in batches:
            rows = []
            for doc_id, body in zip(batch[key], batch[text].fillna(""), strict=True):
                spans = [m for m in SENTENCE.finditer(body) if m[0]]
                scores = model.scores([m[0] for m in spans], cache) if spans else []
                rows += [(doc_id, m.start(), m[0], s) for m, s in zip(spans, scores, strict=True) if s >= threshold]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "sentence", "score"])

    return docs.select(key, text).mapInPandas(run, "doc_id long, start long, sentence string, score double")


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the model on at most ``sample_rows`` texts whose ``toxic`` label may be learnt."""
    return fit_in_task(ToxicityModel, fit_toxicity, training_sample(docs, labels, "toxic", sample_rows))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted)."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
