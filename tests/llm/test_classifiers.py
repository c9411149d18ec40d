import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.chunks import score_texts
from tessera.llm.quality import learn_quality, quality_score, quality_scores_job
from tessera.llm.toxicity import learn_toxicity, offending_sentences, toxicity_score, toxicity_scores_job
from tests.llm.odd_rows import no_documents, odd_documents


@pytest.mark.parametrize(("job", "label", "least"), [(toxicity_scores_job, "toxic", 0.95), (quality_scores_job, "quality", 0.9)])
def test_held_out_accuracy(spark, tables_root, job, label, least):
    folder = os.path.join(tables_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = job(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.predicted == r[label] for r in rows) / len(rows) > least


@pytest.mark.parametrize(("learn", "score"), [(learn_toxicity, toxicity_score), (learn_quality, quality_score)])
def test_odd_rows_and_no_labels(spark, learn, score):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(14)], "doc_id long, toxic int, quality int")
    for known in (labels, labels.limit(0), labels.where("toxic = 1")):
        scores = docs.select(score(learn(docs, known))).collect()
        assert len(scores) == docs.count() and all(0 <= r[0] <= 1 for r in scores)
    assert no_documents(spark).select(score(learn(no_documents(spark), labels))).count() == 0


@pytest.mark.parametrize("learn", [learn_toxicity, learn_quality])
def test_learning_brings_no_texts_to_the_driver(spark, learn):
    # 30 MB of made-up texts.
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat(concat('word', id % 7, ' '), 17000) AS text")
    labels = spark.range(300).selectExpr("id AS doc_id", "int(id % 2) AS toxic", "int(id % 2) AS quality")
    tracemalloc.start()
    arrow = pa.total_allocated_bytes()
    model = learn(docs, labels)
    peak = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert model.weights.any() or model.bias
    assert peak < 20_000_000


def test_offending_sentences_are_located(spark):
    # Made-up texts with a made-up insult.
    rows = [(i, f"This is fine number {i}. You are a glorbnik! Bye.{i}" if i % 3 == 0 else f"This is fine number {i}. You are kind! Bye.") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = offending_sentences(docs, learn_toxicity(docs, labels)).collect()
    assert {r.doc_id for r in found} == set(range(0, 300, 3))
    assert all("glorbnik" in r.sentence and rows[r.doc_id][1][r.start :].startswith(r.sentence) for r in found)


def test_scoring_copies_few_texts_at_a_time():
    texts = pa.array(["a" * 10_000, None] * 3_000)  # 30 MB
    tracemalloc.start()
    scores = np.concatenate(list(score_texts(lambda part: np.array([float(len(t)) for t in part]), [texts, texts[:0]])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.tolist() == [10_000.0, 0.0] * 3_000
    assert peak < 3_000_000
