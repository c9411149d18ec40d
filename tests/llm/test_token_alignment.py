import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm.token_alignment import LANE, align_tokenizers, merge_ends
from tests.llm.odd_rows import no_documents, odd_documents, words

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_by_hand(rows):
    """The same figures from the tokenizers' own libraries."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    width = {chr(b): 1 for b in printable} | {chr(256 + i): 1 for i in range(len(others))}
    spelled = lambda i: b"?" if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for key, text in rows:
        text = text or ""
        a = first.encode(" " + text, add_special_tokens=False).ids if text and "▁" not in text else []
        b = second.encode(text) if a else []
        ends_a = np.cumsum([sum(width[c] for c in first.id_to_token(i)) for i in a], dtype=int).tolist()
        ends_b = np.cumsum([len(spelled(i)) for i in b], dtype=int).tolist()
        groups, links, at_a, at_b = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(end, at_a) + 1, ends_b.index(end, at_b) + 1
            groups.append(",".join(map(str, a[at_a:i])) + "|" + ",".join(map(str, b[at_b:j])))
            links.append((a[i - 1], b[j - 1]))
            at_a, at_b = i, j
        counts.update(links)
        found.append((key, len(a), len(b), len(groups), links, ";".join(groups)))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted(
        ((key, a, b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
          hashlib.sha256(groups.encode()).hexdigest() if groups else "") for key, a, b, n, links, groups in found),
        key=str,
    )


def test_figures_equal_those_of_the_libraries(spark):
    rng = random.Random(3)
    marks = ["  ", " ", "\n\n", "\t", "é", "中文", "😀", "<|endoftext|>", "<s>", "'s", "123", "...", " ", "x" * 40, "\0"]
    rows = [(i, "".join(rng.choice([*marks, words(rng.randrange(50), 3)]) for _ in range(rng.randrange(30)))) for i in range(150)]
    rows += [(500, "a ▁ mark"), (501, " leading"), (502, "trailing "), (503, None), (503, "again"), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted((tuple(r) for r in align_tokenizers(docs, *FILES).collect()), key=str) == aligned_by_hand(rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((tuple(r) for r in align_tokenizers(docs, *FILES).collect()), key=str) == aligned_by_hand(rows)
    assert align_tokenizers(no_documents(spark), *FILES).count() == 0


def test_lanes_find_every_shared_end():
    rng = np.random.default_rng(4)
    for size in (1, 5, LANE, 20 * LANE):
        stops = np.cumsum(rng.integers(size, 2 * size + 1, 6))
        a, b = (np.union1d(rng.integers(1, stops[-1] + 1, size * n), stops) for n in (5, 3))
        first = np.searchsorted(a, np.append(0, stops[:-1]), side="right")
        links_a, links_b = merge_ends(a, b, first)
        assert a[links_a].tolist() == b[links_b].tolist() == np.intersect1d(a, b).tolist()
