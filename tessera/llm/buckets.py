"""Links between similar texts that share a bucket, without forming every pair."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import block_pairs
from tessera.llm.components import connected_components
from tessera.session import materialize

# Most ids (of 8 bytes each) that are sent to all executors; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
BLOCK_ROWS = 200
# About the most keys (with their nodes, 16 bytes each) that are searched at once for shared ones.
KEYS_AT_ONCE = 1_000_000

Prepare = Callable[[list[str]], list[Any]]
Similar = Callable[[Any, Any], bool]


def small_ids(ids: DataFrame) -> DataFrame:
    """Stored ids, marked for broadcast if their count shows that they are small."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _verify(prepare: Callable[[], Prepare], similar: Similar):
    """Keep the pairs whose texts are similar; ``a`` often repeats from row to row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, last, held = prepare(), None, None
        for batch in batches:
            linked = []
            for a, text_a, b, text_b in zip(*(batch.column(c) for c in ("a", "text_a", "b", "text_b")), strict=True):
                if last != a.as_py():
                    last, held = a.as_py(), ready([text_a.as_py()])[0]
                if similar(held, ready([text_b.as_py()])[0]):
                    linked.append((last, b.as_py()))
            yield pa.record_batch([pa.array([p[i] for p in linked], pa.int64()) for i in (0, 1)], ["a", "b"])

    return run


PAIR_OF_BLOCKS = ["bucket", "_first", "_second"]
COMPARED = ["_block", "node", "component", "buckets", "text"]


def _compare(prepare: Callable[[], Prepare], similar: Similar):
    """Links that join different components, among two blocks of one bucket, for rows sorted by these.

    A pair that shares several buckets is compared in the lowest of them. Most buckets have
    a few rows, so many are read from one batch; at most two blocks are held.
    """

    def links(group: tuple, rows: list[tuple], ready: Prepare) -> Iterator[tuple[int, int]]:
        here, first, second = group
        block, nodes, part, own, texts = map(list, zip(*rows, strict=True))
        lower = [{x for x in found if x < here} for found in own]
        pairs = [
            (i, j)
            for i in range(len(nodes))
            for j in range(i)
            if part[i] != part[j] and (first == second or block[i] != block[j]) and lower[i].isdisjoint(lower[j])
        ]
        used = sorted({i for pair in pairs for i in pair})
        held = dict(zip(used, ready([texts[i] for i in used]) if used else [], strict=True))
        for i, j in pairs:
            if part[i] != part[j] and similar(held[i], held[j]):
                yield nodes[i], nodes[j]
                joined = part[j]
                part = [part[i] if p == joined else p for p in part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, group, rows = prepare(), None, []
        out = lambda found: pa.record_batch([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])
        for batch in batches:
            found: list[tuple[int, int]] = []
            keys = zip(*(batch.column(c).to_pylist() for c in PAIR_OF_BLOCKS), strict=True)
            for key, row in zip(keys, zip(*(batch.column(c).to_pylist() for c in COMPARED), strict=True), strict=True):
                if key != group:
                    if rows:
                        found += links(group, rows, ready)
                    group, rows = key, []
                rows.append(row)
            yield out(found)
        if rows:
            yield out(list(links(group, rows, ready)))

    return run


def _deal(parts: int):
    """Pack the keys of many rows, each with its node, into one row for each of ``parts`` parts of the keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("keys").to_pylist()
            keys = np.frombuffer(b"".join(packed), np.int64)
            nodes = np.repeat(batch.column("node").to_numpy(), [len(p) // 8 for p in packed])
            part = keys % parts
            order = np.argsort(part)
            members = np.stack([keys, nodes], axis=1)[order]
            found, starts = np.unique(part[order], return_index=True)
            rows = [members[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(members)], strict=True)] if len(found) else []
            yield pa.record_batch([pa.array(found, pa.int64()), pa.array(rows, pa.binary())], ["part", "members"])

    return run


def _shared(part: pa.Table) -> pa.Table:
    """Members of the keys that several nodes have, once each, with the lowest node of the key."""
    keys, nodes = np.frombuffer(b"".join(part.column("members").to_pylist()), np.int64).reshape(-1, 2).T
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    low, high = np.minimum.reduceat(nodes, first), np.maximum.reduceat(nodes, first)
    sizes = np.diff(np.append(first, len(keys)))
    kept = np.repeat(low < high, sizes)
    rows = np.unique(np.stack([keys[kept], nodes[kept], np.repeat(low, sizes)[kept]], axis=1), axis=0)
    return pa.table([pa.array(c) for c in rows.T], ["bucket", "node", "leader"])


def shared_keys(nodes: DataFrame) -> DataFrame:
    """Rows (bucket, node, leader): the keys that several nodes have, each with its nodes and the lowest of these.

    ``nodes`` has rows (node, keys), the keys as 8 bytes each, and must be stored, because it
    is read twice. Most keys belong to one node only. They are shuffled packed, as a row for each would cost
    far more than the search.
    """
    count = nodes.agg(F.sum(F.length("keys"))).first()[0] or 0
    dealt = nodes.select("node", "keys").where(F.length("keys") > 0)
    dealt = dealt.mapInArrow(_deal(1 + count // (8 * KEYS_AT_ONCE)), "part long, members binary")
    return dealt.groupBy("part").applyInArrow(_shared, "bucket long, node long, leader long")


def link_buckets(members: DataFrame, texts: DataFrame, prepare: Callable[[], Prepare], similar: Similar) -> DataFrame:
    """Links (a, b) that connect all similar texts that share a bucket.

    ``members`` has rows (bucket, node); ``link_shared`` describes the rest.
    """
    lowest = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    buckets = members.join(lowest.where("leader < last").drop("last"), "bucket").distinct()
    return link_shared(buckets, texts, prepare, similar)


def link_shared(buckets: DataFrame, texts: DataFrame, prepare: Callable[[], Prepare], similar: Similar) -> DataFrame:
    """Links (a, b) that connect all similar texts, given the buckets that several nodes share.

    ``buckets`` has rows (bucket, node, leader), the last being the bucket's lowest node, and
    ``texts`` (node, text). ``prepare`` makes, once for each task, a function from texts to what ``similar`` compares.

    First every text is compared with the lowest node of each of its buckets. That settles
    groups of copies of any size with one comparison for each. Where a bucket still holds
    several components, its texts are compared across them in blocks of bounded size, so
    no link between components is lost and pairs are never written out. Of buckets with the
    same nodes only one is looked at.
    """
    buckets = materialize(buckets, "buckets")
    wanted = materialize(buckets.select("node").distinct(), "bucket-nodes")
    texts = materialize(texts.join(small_ids(wanted), "node", "left_semi").dropDuplicates(["node"]), "bucket-texts")

    pairs = buckets.where("node > leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    pairs = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    pairs = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    pairs = pairs.select("a", "text_a", "b", "text_b")
    links = materialize(pairs.mapInArrow(_verify(prepare, similar), "a long, b long"), "leader-links")

    placed = buckets.select("bucket", "node").join(connected_components(links), "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.struct(F.min("node"), F.max("node"), F.count("*"), F.bit_xor(F.xxhash64("node"))).alias("nodes"),
    )
    mixed = mixed.where("low < high").groupBy("nodes").agg(F.min("bucket").alias("bucket"))
    placed = materialize(placed.join(mixed.select("bucket"), "bucket"), "mixed-buckets")
    own = placed.groupBy("node").agg(F.collect_list("bucket").alias("buckets"))  # few: a node has a fixed number of keys
    blocks = block_pairs(placed, ["bucket"], "node", BLOCK_ROWS).join(texts.join(own, "node"), "node")
    blocks = blocks.select(*PAIR_OF_BLOCKS, *COMPARED).repartition(*PAIR_OF_BLOCKS).sortWithinPartitions(*PAIR_OF_BLOCKS)
    more = blocks.mapInArrow(_compare(prepare, similar), "a long, b long")
    return links.union(more)
