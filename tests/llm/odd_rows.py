"""Small document tables with the cases that every corpus operator must handle. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, bucket string, node long, line long, digest string, score double"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(count))


def odd_documents(spark):
    """Nulls, empty and long texts, repeated rows, ties, and extra columns whose names operators use inside."""
    long_text = words(1, 30_000)
    rows = [
        (1, words(2, 60)), (2, words(2, 60)), (3, words(2, 60).upper()), (4, None), (5, ""), (6, " \n "), (7, long_text),
        (8, long_text + " end"), (9, "x" * 50_000), (10, "one"), (11, "日本語 é 😀"), (12, words(3, 60)), (12, words(3, 60)),
        (None, words(4, 60)), (None, None), (13, words(2, 30) + " other " + words(2, 60)[len(words(2, 30)) + 1 :]),
    ]
    return spark.createDataFrame([(i, t, None, "b", 1, 2, "d", 0.5) for i, t in rows], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
