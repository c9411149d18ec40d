import random
import re
from collections import defaultdict

import pytest

from tessera.llm import passages
from tessera.llm.passages import drop_repeated_passages
from tests.llm.odd_rows import no_documents, odd_documents, words


def kept_by_hand(rows, length):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows if i is not None]
    lowest = defaultdict(lambda: float("inf"))
    for i, text in split:
        for at in range(len(text) - length + 1):
            run = tuple(text[at : at + length])
            lowest[run] = min(lowest[run], i)
    found = []
    for i, text in split:
        gone = set()
        for at in range(len(text) - length + 1):
            if lowest[tuple(text[at : at + length])] < i:
                gone.update(range(at, at + length))
        found.append((i, len(text), len(gone), " ".join(w for at, w in enumerate(text) if at not in gone)))
    return sorted(found)


@pytest.mark.parametrize("length", [3, 13, 30])
def test_kept_words_equal_those_found_by_hand(spark, length):
    rng = random.Random(length)
    shared = [words(100 + i, rng.choice([length - 1, length, length + 5, 90])) for i in range(12)]
    rows = []
    for i in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.5 else words(1000 + i * 9 + k, rng.randrange(20)) for k in range(6)]
        rows.append((i, rng.choice([" ", "\n", " \t\r\n"]).join(parts)))
    rows += [(900 + i, "a " * 60 + "é b \x1c " + shared[0]) for i in range(40)]  # repeats itself; odd spaces belong to words
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), length)
    assert sorted(tuple(r) for r in got.collect()) == kept_by_hand(rows, length)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = sorted(tuple(r) for r in drop_repeated_passages(docs).collect())
    assert got == kept_by_hand([(r.doc_id, r.text) for r in docs.collect()], 13)
    assert drop_repeated_passages(no_documents(spark)).count() == 0


def test_different_texts_with_one_key(spark):
    shared, other = words(1, 40), words(2, 40)
    rows = [(1, shared), (2, shared + " " + other), (2, other), (2, words(3, 5) + " " + shared)]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == kept_by_hand(rows, 13)


def test_words_are_hashed_alike_in_every_piece(monkeypatch):
    texts = [words(i, 50) for i in range(4)] + ["", "x" * 500 + " one", " "]
    whole = passages.Words(texts)
    monkeypatch.setattr(passages, "PIECE", 64)
    pieces = passages.Words(texts)
    assert (whole.hashes == pieces.hashes).all()
    assert len(set(whole.hashes.tolist())) == len({w for t in texts for w in t.split()})
