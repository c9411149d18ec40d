"""Prefix tree of conversations: which openings they share, and what sharing them would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import materialize

# Most cells of the count-min sketch. Its non-zero words, of 64 cells each, go to all executors:
# at most a million rows of two longs. With more prefixes than that suits, more of them are
# taken for possibly shared, which costs time but changes no result.
MAX_CELLS = 1 << 26
# Ids that are written as one piece of text before a node's digest is taken.
CHUNK_IDS = 1_000
PREFIX = ["depth", "hi", "lo"]


def _prefixes(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """One row for each prefix of at least one turn: its digest, the bytes of its last text, its conversation's length.

    A prefix digest is the exclusive-or of the digests of its turns, which hold their
    places, so it is a running aggregate. Two digests make 128 bits.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    slim = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"), F.col(order).alias("at"),
        F.xxhash64(F.lit(1), *said).alias("first"), F.xxhash64(F.lit(2), *said).alias("second"),
        F.octet_length(said[1]).cast("long").alias("n_bytes"),
    )
    inside = Window.partitionBy("conv_id").orderBy(F.col("at").asc_nulls_first(), "first", "second")
    placed = slim.withColumn("depth", F.row_number().over(inside).cast("long"))
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id", "depth",
        F.bit_xor(F.xxhash64("depth", "first")).over(upto).alias("hi"),
        F.bit_xor(F.xxhash64("depth", "second")).over(upto).alias("lo"),
        "n_bytes",
        F.count("*").over(Window.partitionBy("conv_id")).alias("length"),
    )


def _screen(prefixes: DataFrame, max_cells: int) -> DataFrame:
    """Add ``shared_until``: the depth behind which a conversation surely shares no prefix.

    A count-min sketch counts every prefix in two cells. It never counts too little, so a
    cell with one entry proves that the prefix occurs once, and then so do all longer ones.
    """
    wanted = max(4 * prefixes.count(), 1 << 12)
    half = min(1 << (wanted - 1).bit_length(), max_cells) // 2
    cells = {"hi": F.pmod("hi", F.lit(half)), "lo": F.pmod("lo", F.lit(half)) + half}
    counted = prefixes.select(F.explode(F.array(*cells.values())).alias("cell")).groupBy("cell").count()
    words = counted.where("count > 1").groupBy(F.expr("cell >> 6").alias("word")).agg(
        F.expr("bit_or(1L << cast(cell & 63 as int))").alias("bits")
    )
    words = materialize(words, "sketch-words")
    screened = prefixes
    for name, cell in cells.items():
        side = F.broadcast(words.select(F.col("word").alias(f"word_{name}"), F.col("bits").alias(f"bits_{name}")))
        screened = screened.withColumn(f"cell_{name}", cell)
        screened = screened.join(side, F.expr(f"cell_{name} >> 6 = word_{name}"), "left")
    several = F.expr(" and ".join(f"coalesce(bits_{c} >> cast(cell_{c} & 63 as int) & 1, 0) = 1" for c in cells))
    alone = F.min(F.when(~several, F.col("depth"))).over(Window.partitionBy("conv_id"))
    return screened.select(*prefixes.columns, F.coalesce(alone - 1, "length").alias("shared_until"))


def _id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node to texts of bounded size."""
    names, types = ["node", "depth", "low", "ids"], [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    held: list[str] = []
    node, low = None, 0
    for batch in batches:
        rows = []
        for *here, member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and (here != node or len(held) == CHUNK_IDS):
                rows.append((*node, low, ",".join(held)))
                held = []
            if not held:
                node, low = here, member
            held.append(str(member))
        yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)
    if held:
        yield pa.record_batch([pa.array([x], t) for x, t in zip((*node, low, ",".join(held)), types, strict=True)], names)


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each node's chunks in their order, holding one batch of them at a time."""
    node, digest = None, None
    found: list[tuple] = []

    def out() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string()]
        return pa.record_batch([pa.array([r[i] for r in found], t) for i, t in enumerate(types)], ["node", "depth", "sha"])

    for batch in batches:
        for *here, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if here == node:
                digest.update(b",")
            else:
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256()
            digest.update(ids.encode())
        yield out()
        found.clear()
    if node:
        found.append((*node, digest.hexdigest()))
        yield out()


def digest_members(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's sorted, comma-joined ids, for rows (node, depth, member).

    The ids of a node with very many members are sorted and written by many tasks; one
    task only reads their text piece by piece.
    """
    ranged = members.repartitionByRange("node", "depth", "member").sortWithinPartitions("node", "depth", "member")
    chunks = ranged.mapInArrow(_id_chunks, "node long, depth long, low long, ids string")
    chunks = chunks.repartition("node", "depth").sortWithinPartitions("node", "depth", "low")
    return chunks.mapInArrow(_digest_chunks, "node long, depth long, sha string")


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """One row for each distinct opening (role and text of the first ``depth`` turns) of all conversations.

    A node is named by its smallest member ``conv_id`` and its ``depth``; the root has depth
    0 and every conversation. ``parent_conv_id`` names the parent, ``n_convs`` counts the
    members, ``n_children`` the children and ``n_leaves`` the childless nodes of its subtree.
    ``saved_tokens`` is what its subtree saves if every shared turn is kept once: the UTF-8
    bytes of each node's last text for every member but one. ``ends_sha256`` digests the
    ids of the conversations that end there.

    Turns are ordered by ``order``, null first, ties by content. A null role or text is
    empty, and a row without a key is left out. Repeated rows are repeated turns.
    ``conversations`` may list further keys, which have no turns; without any
    conversation there is no node.

    Openings that the sketch proves to occur once are written where they are. Only the
    others are grouped. A node's sums over its subtree are sums over its members, because
    every node below it is counted once, by its smallest member: so no level waits for another.
    """
    prefixes = materialize(_prefixes(turns, key, order, role, text), "prefixes")
    rows = materialize(_screen(prefixes, max_cells), "screened-prefixes")
    zero = F.lit(0).cast("long")
    top = [zero.alias(c) for c in ("depth", "hi", "lo", "n_bytes")]
    shared = rows.where("depth <= shared_until").unionByName(rows.where("depth = 1").select("conv_id", *top, "length", "shared_until"))
    if conversations is not None:
        ids = conversations.select(F.col(key).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        silent = ids.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
        shared = shared.unionByName(silent.select("conv_id", *top, zero.alias("length"), zero.alias("shared_until")))

    groups = shared.groupBy(*PREFIX).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("node"), F.max("length").alias("deepest"))
    joined = shared.join(broadcast_if_small(materialize(groups, "shared-nodes")), PREFIX)
    path = Window.partitionBy("conv_id").orderBy("depth")
    below = path.rowsBetween(0, Window.unboundedFollowing)
    own, last = F.expr("node = conv_id"), F.expr("depth = shared_until")
    # A conversation counts the leaf it ends at if it is the leaf's smallest member.
    leaf = F.when(last, F.expr("length > shared_until or (node = conv_id and deepest = length)"))
    members = materialize(
        joined.select(
            "conv_id", "depth", "length", "shared_until", "node", "n_convs",
            F.lag("node").over(path).alias("parent"),
            F.when(last, F.expr("length > depth")).otherwise(F.lead(own).over(path)).cast("long").alias("child"),
            F.max(leaf).over(Window.partitionBy("conv_id")).cast("long").alias("leaf"),
            F.sum(F.when(own, F.expr("(n_convs - 1) * n_bytes")).otherwise(0)).over(below).alias("saved"),
        ),
        "node-members",
    )
    nodes = members.groupBy("node", "depth").agg(
        F.min("parent").alias("parent"), F.max("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
    )
    ends = digest_members(members.where("depth = length").select("node", "depth", F.col("conv_id").alias("member")))
    nodes = nodes.join(ends, ["node", "depth"], "left").withColumnRenamed("node", "conv_id")

    heads = members.where("depth = shared_until and length > depth").select("conv_id", F.expr("depth + 1").alias("depth"), "length", F.col("node").alias("parent"))
    tails = rows.where("depth > shared_until + 1").select("conv_id", "depth", "length", F.col("conv_id").alias("parent"))
    single = heads.unionByName(tails).select(
        "conv_id", "depth", "parent", F.lit(1).cast("long").alias("n_convs"), F.expr("cast(length > depth as long)").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(F.expr("length = depth"), F.sha2(F.col("conv_id").cast("string"), 256)).alias("sha"),
    )
    return nodes.unionByName(single).select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
