import hashlib
import random
from collections import defaultdict

from tessera.llm.conversation_trie import CHUNK_IDS, conversation_trie, digest_members

# All chat turns here are made up.
SCHEMA = "conv_id long, turn long, role string, text string, depth long, node string"


def nodes_by_hand(rows, ids=()):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()} | {c: [] for c in ids if c not in turns}
    members = defaultdict(list)
    for c, v in said.items():
        for depth in range(len(v) + 1):
            members[tuple(v[:depth])].append(c)
    below = lambda p: [q for q in members if q[: len(p)] == p]
    children = lambda p: [q for q in below(p) if len(q) == len(p) + 1]
    found = set()
    for p, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(said[c]) == len(p))
        found.add((
            min(own), len(p), min(members[p[:-1]]) if p else None, len(own), len(children(p)),
            sum(not children(q) for q in below(p)), sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below(p) if q),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def branching_rows():
    rng, rows = random.Random(5), []
    for conv_id in range(60):
        text = ""
        for turn in range(rng.randrange(1, 7)):
            text = f"{text[-3:]} é{rng.randrange(2)}"
            rows.append((conv_id, turn, "user" if turn % 2 else None, text, 7, "n"))
    same = [(c, t, "user", f"turn {t}", 7, "n") for c in range(100, 140) for t in range(5)]
    odd = [(200, None, None, None, 7, "n"), (200, 3, "user", "", 7, "n"), (200, 3, "user", "", 7, "n"), (None, 1, "user", "lost", 7, "n")]
    return rows + same + odd


def test_nodes_equal_those_found_by_hand(spark):
    rows = branching_rows()
    expected = nodes_by_hand(rows, [300, 301])
    turns, ids = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in (0, 300, 301, 301, None)], "conv_id long")
    got = conversation_trie(turns, ids).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    crowded = conversation_trie(turns, ids, max_cells=128).collect()  # nearly every prefix looks shared
    assert len(crowded) == len(expected) and {tuple(r) for r in crowded} == expected


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    ids = spark.createDataFrame([(4,), (9,)], "conv_id long")
    root = conversation_trie(spark.createDataFrame([], SCHEMA), ids).collect()
    assert [tuple(r)[:7] for r in root] == [(4, 0, None, 2, 0, 1, 0)]


def test_members_of_a_large_node_are_digested_in_order(spark):
    count = 3 * CHUNK_IDS + 17
    members = spark.range(count).selectExpr("7L as node", "2L as depth", "id as member").union(spark.createDataFrame([(8, 2, -5)], "node long, depth long, member long"))
    got = {r.node: r.sha for r in digest_members(members.repartition(5)).collect()}
    assert got == {7: hashlib.sha256(",".join(map(str, range(count))).encode()).hexdigest(), 8: hashlib.sha256(b"-5").hexdigest()}
