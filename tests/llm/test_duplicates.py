import hashlib
import random
import textwrap
import time
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from tessera.llm.fingerprints import compare_edited, fingerprint, likeness
from tessera.llm.licenses import KNOWN_LICENSES, MIT, scan_licenses
from tessera.llm import buckets, lines
from tessera.llm.lines import Lines, drop_repeated_lines, within_edits, word_edits
from tessera.llm.near_documents import common_in_order, group_documents, keep_one_of_each, prepare_words, similar
from tessera.llm.vectors import link_vectors
from tests.llm.odd_rows import no_documents, odd_documents, words


def lowest_reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_common_in_order_is_the_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randint(0, 6) for _ in range(rng.randint(0, 25))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        assert common_in_order(np.array(a, np.uint64), np.array(b, np.uint64), 30) == row[-1]


def test_edited_copies_share_a_class_and_others_do_not(spark):
    rng, rows = random.Random(1), []
    for base in range(12):
        text = words(base, 120).split()
        for copy in range(8):
            edited = list(text)
            for _ in range(copy % 4 * 2):
                edited[rng.randrange(len(edited))] = "edited"
            rows.append((base * 100 + copy, " ".join(edited)))
    texts = {i: t.split() for i, t in rows}
    runs = {i: np.array([hash(w) for w in t]).view(np.uint64) for i, t in texts.items()}
    links = []
    for a, b in combinations(runs, 2):
        common = common_in_order(runs[a], runs[b], 200)
        if common >= 0.8 * (len(runs[a]) + len(runs[b]) - common) - 1e-9:
            links.append((a, b))
    expected = lowest_reachable(runs, links)
    got = group_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == expected
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_most_edited_copies_are_found(spark):
    """Copies in which one word in 16 is changed, dropped or added; other texts stay alone."""
    rng, rows = random.Random(5), []
    for base in range(300):
        text = words(1000 + base, rng.randint(60, 300)).split()
        edited = list(text)
        for at in sorted(rng.sample(range(len(text)), len(text) // 16), reverse=True):
            edited[at : at + 1] = rng.choice([["changed"], [], [text[at], "added"]])
        rows += [(base * 2, " ".join(text)), (base * 2 + 1, " ".join(edited).replace(" added", ", Added."))]
    got = {r.doc_id: r.class_id for r in group_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] == i - 1 for i in range(1, 600, 2)) >= 0.9 * 300
    assert all(c in (i, i - i % 2) for i, c in got.items())


def test_very_long_texts_that_differ_at_both_ends():
    text = words(3, 200_000)
    started = time.monotonic()
    a, b = prepare_words()(["first " + text + " last", text + " end"])
    assert similar(a, b)
    assert not similar(a, prepare_words()([words(4, 200_000)])[0])
    assert time.monotonic() - started < 60


def test_near_documents_of_odd_rows(spark):
    docs = odd_documents(spark)
    classes = {r.doc_id: r.class_id for r in group_documents(docs).collect()}
    assert {i: c for i, c in classes.items() if i != c} == {2: 1, 3: 1, 13: 1, 5: 4, 6: 4, 8: 7}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 4, 7, 9, 10, 11, 12]
    assert keep_one_of_each(no_documents(spark)).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_distance_against_brute_force(monkeypatch):
    monkeypatch.setattr(lines, "BLOCK", 5)
    rng = random.Random(3)
    for _ in range(2000):
        a = "".join(rng.choice("abcd") for _ in range(rng.randint(4, 18)))
        b = a[: rng.randint(0, 3)] + rng.choice(["", "a"]) + a[rng.randint(0, 4) :]
        for edits in (0, 1, 2, 3):
            assert within_edits(a, b, edits) == within_edits(list(a), list(b), edits) == (edit_distance(a, b) <= edits)


def test_near_lines_share_a_key():
    rng = random.Random(6)
    for _ in range(1500):
        a = [words(rng.randrange(30), 1) for _ in range(rng.choice([4, 5, 11, 12, 13, 40, 143, 145, 150]))]
        b = list(a)
        for _ in range(word_edits(len(a))):
            at = rng.randrange(len(b))
            b[at : at + rng.randint(0, 1)] = [words(rng.randrange(30), 1)] * rng.randint(0, 1)
        if edit_distance(a, b) <= word_edits(min(len(a), len(b))):
            found = [set(Lines([" ".join(line) + " " * 20]).keys()[2].tolist()) for line in (a, b)]
            assert found[0] & found[1] or min(len(" ".join(line)) for line in (a, b)) < lines.PER_EDIT


def kept_lines_by_hand(rows):
    """Texts without repeated lines, from comparing every two lines."""
    placed = [(i, n, line.lower().split()) for i, text in sorted(rows) for n, line in enumerate(text.split("\n")) if line.split()]
    same = lambda a, b: a == b or (
        edit_distance(a, b) <= word_edits(min(len(a), len(b)))
        and edit_distance(" ".join(a), " ".join(b)) <= max(len(" ".join(a)), len(" ".join(b))) // 20
    )
    links = [(i, j) for (i, a), (j, b) in combinations(enumerate(p[2] for p in placed), 2) if abs(len(a) - len(b)) <= 2 and same(a, b)]
    first = lowest_reachable(range(len(placed)), links)
    dropped = {placed[k][:2] for k, root in first.items() if k != root}
    return {(i, "\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in dropped)) for i, text in rows}


def test_whole_results_equal_those_of_comparing_all_lines(spark):
    rng = random.Random(9)
    pool = [words(200 + i, size) for i, size in enumerate([2, 3, 4, 5, 6, 8, 11, 12, 14, 20, 30, 45])]
    rows = []
    for i in range(45):
        text = []
        for _ in range(4):
            line = rng.choice(pool)
            for _ in range(rng.choice([0, 0, 1, 2])):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(["", "x", "zz", " "]) + line[at + rng.randint(0, 1) :]
            text.append(rng.choice([line, line.upper(), words(300 + rng.randrange(900), 9), ""]))
        rows.append((i, "\n".join(text)))
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {(r.doc_id, r.text) for r in got} == kept_lines_by_hand(rows)


def test_very_long_lines_and_very_many_lines(spark):
    long = words(70, 200_000)
    many = "\n".join(words(1000 + i, 6) for i in range(100_000))
    rows = [(1, "first " + long + " last"), (2, "other " + long + " end"), (3, many), (4, "before\n" + many + "\nafter")]
    started = time.monotonic()
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[2] == "" and got[4] == "before\nafter" and got[1] == rows[0][1]
    assert time.monotonic() - started < 120


def test_repeated_lines_stay_only_where_they_first_occur(spark):
    line, other = words(5, 12), words(6, 12)
    rows = [
        (1, f"{line}\nfirst own line\nok"), (2, f"second own line\n{line.upper()}\nok"), (3, f"{line[:-1]}!\n{other}\n{other}"),
        (4, line), (5, None), (None, line), (6, f"short one\n{line[5:]}"),
    ]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in got} == {
        (1, f"{line}\nfirst own line\nok"), (2, "second own line"), (3, other), (4, ""), (5, None), (None, line),
        (6, f"short one\n{line[5:]}"),
    }


def test_repeated_lines_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    texts = {(r.doc_id, r.text) for r in got.collect()}
    assert {(2, ""), (3, ""), (4, None), (6, " \n "), (12, words(3, 60)), (None, words(4, 60)), (10, "one")} <= texts
    assert drop_repeated_lines(no_documents(spark)).count() == 0


def test_likeness_of_long_texts_counts_all_anchors(spark):
    passage = words(50, 60)
    texts = [" ".join([words(i, 2000), passage, words(i + 10, 2000)]) for i in (51, 52)]
    table = spark.createDataFrame([tuple(texts)], "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    row = table.select("a", "b", likeness(F.col("a"), F.col("b")).alias("near")).first()
    a, b = ({x >> 25 for x in side} for side in (row.a, row.b))
    assert len(row.a) > 2000 and len(a & b) > 25
    assert row.near == len(a & b) / len(a | b)


def test_vectors_against_all_pairs(spark):
    rng, rows = np.random.default_rng(1), []
    for i in range(400):
        base = np.random.default_rng(i % 60).normal(size=12)
        rows.append((i, (base + rng.normal(size=12) * 0.06 * (i % 5)).tolist(), i % 3))
    rows += [(400, rows[0][1], 0), (401, [2 * x for x in rows[0][1]], 0), (402, rows[0][1], None)]
    rows += [(403, None, 0), (404, [0.0] * 12, 0), (405, [float("nan")] * 12, 0), (406, [None] * 12, 0), (407, [1.0, 2.0], 0), (408, [], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:402]}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a, b in combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    expected = lowest_reachable(label, links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in link_vectors(table, cell_rows=40).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in pair for pair in links) for i in label}
    assert link_vectors(table.limit(0)).count() == 0


def test_licences_by_canonical_text(spark):
    whole = "Copyright (c) 2020 Jo Bloggs\n\nThe MIT Licence\n" + MIT.upper().replace("\n", "\n    ")
    rows = [(1, whole), (2, None), (3, ""), (4, "own words\nall rights RESERVED!"), (5, "All rights are reserved"), (4, "All rights reserved")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, "MIT"), (4, 0, "all-rights-reserved"), (4, 1, "all-rights-reserved"), (4, 2, "all-rights-reserved")]
    assert scan_licenses(odd_documents(spark)).count() == 0


def test_full_and_wrapped_licences(spark):
    texts = dict(reversed(KNOWN_LICENSES))  # the first text of each licence
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"]
    rows = [(i, texts[name].replace("\n", "\n    ")) for i, name in enumerate(names)]
    notice = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
    notice += "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version."
    rows += [(10, f"own words\n{notice}\nmore words"), (11, f"own words\n\n{textwrap.fill(MIT, 60)}\n\nmore words"), (12, notice[:-9])]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [*((i, 0, name) for i, name in enumerate(names)), (10, 2, "GPL-2.0"), (11, 3, "MIT")]


def test_fingerprints_follow_edits(spark):
    rows = [(i * 7, words(i % 38, 150)) for i in range(40)]
    got = {r.doc_id: r for r in compare_edited(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].fingerprint == got[38 * 7].fingerprint and len(got) == 40
    assert all(0.25 < r.near_edited < 0.8 and r.near_next < 0.05 for r in got.values())
    odd = compare_edited(odd_documents(spark)).collect()
    assert {r.doc_id for r in odd} == set(range(1, 14)) and all(0 <= r.near_next <= 1 for r in odd)
    assert compare_edited(no_documents(spark)).count() == 0


def anchors_by_hand(text):
    """Closed syncmers of four words with substrings of two, as rising numbers of hash and place."""
    digest = lambda parts: reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed % (1 << 64)), parts, 42)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    split = [""] * 3 + text.translate(str.maketrans("\n\t\r", "   ")).split(" ")
    inner = [signed(digest([a.encode(), b.encode()])) for a, b in zip(split, split[1:])]
    starts = range(len(inner) - 2)
    closed = [i for i in starts if min(inner[i : i + 3]) in (inner[i], inner[i + 2])] or list(starts)
    return sorted((signed(digest([x.to_bytes(8, "little", signed=True) for x in inner[i : i + 3]])) >> 25 << 25) + i for i in closed)


def test_anchors_and_edited_texts_equal_those_made_by_hand(spark):
    rows = [(i, words(i, i * 3) + ("\n" + words(i, 4)) * (i % 3)) for i in range(30)] + [(40, ""), (41, "é 😀"), (42, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in docs.select("doc_id", fingerprint(F.col("text")).alias("found")).collect()}
    assert {i: r.found for i, r in got.items()} == {i: anchors_by_hand(t or "") for i, t in rows}
    falling = sorted(((i, t or "") for i, t in rows), reverse=True)
    edited = {r.doc_id: r.edited_sha256 for r in compare_edited(docs).collect()}
    for (i, text), (_, following) in zip(falling, falling[1:] + falling[:1]):
        cut = len(text) // 3
        assert edited[i] == hashlib.sha256((text[: len(text) - cut] + following[:cut]).encode()).hexdigest()


def bucket_rows(found):
    """Record batch of one-block buckets: {bucket: [(node, its buckets, text)]}, each text a component of its own."""
    rows = [(bucket, 0, 0, 0, node, node, own, text) for bucket, members in sorted(found.items()) for node, own, text in members]
    return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], buckets.PAIR_OF_BLOCKS + buckets.COMPARED)


def test_texts_are_prepared_only_where_they_are_compared():
    prepared = []
    prepare = lambda: lambda texts: prepared.extend(texts) or texts
    pair = [(1, [5, 6, 7], "same"), (2, [5, 6, 7], "same")]
    run = buckets._compare(prepare, lambda a, b: a == b)
    batches = run(iter([bucket_rows({5: pair, 6: pair, 7: [*pair, (3, [7], "other")]})]))
    assert {link for batch in batches for link in zip(*batch.to_pydict().values(), strict=True)} == {(2, 1)}
    assert prepared == ["same", "same", "same", "same", "other"]
    prepared.clear()
    assert sum(batch.num_rows for batch in run(iter([bucket_rows({6: pair, 7: pair})]))) == 0
    assert prepared == []


def test_shared_keys_equal_those_found_by_hand(spark, monkeypatch):
    monkeypatch.setattr(buckets, "KEYS_AT_ONCE", 100)
    rng = random.Random(12)
    rows = [(rng.randrange(-40, 40), [rng.randrange(-300, 300) for _ in range(rng.choice([0, 1, 6]))]) for _ in range(200)]
    packed = [(node, bytearray(np.array(keys, np.int64).tobytes())) for node, keys in [*rows, *rows[:20]]]
    nodes = {}
    for node, keys in rows:
        for key in keys:
            nodes.setdefault(key, set()).add(node)
    got = buckets.shared_keys(spark.createDataFrame(packed, "node long, keys binary").repartition(4)).collect()
    assert sorted(map(tuple, got)) == sorted((k, n, min(found)) for k, found in nodes.items() if len(found) > 1 for n in found)
    assert buckets.shared_keys(spark.createDataFrame([], "node long, keys binary")).count() == 0
