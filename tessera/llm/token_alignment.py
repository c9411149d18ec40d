"""Aligns the tokens that two tokenizers make of the same text, by lockstep merging of their byte offsets."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.chunks import text_rows
from tessera.llm.sentencepieces import SPACE, PieceCodec
from tessera.llm.tokenizer import BYTE_LEVEL_PATTERN, byte_ranks
from tessera.operators.joins import broadcast_if_small
from tessera.session import materialize
from tessera.sources import read_table

# About how many tokens one lane of the state vector walks, and how many are tried as its start.
LANE, TRIES = 256, 8
SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<int>"
)
# A pair of token ids is one number: the first id times this, plus the second.
PAIR = 1 << 32


class ByteCodec:
    """Ids of a byte-level BPE file, in which strings of special tokens are plain text."""

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            ranks = byte_ranks(json.load(file)["model"])
        self._encoding = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._encoding.encode_ordinary(t), np.int64) for t in texts]


def _lanes(a_ends: np.ndarray, b_ends: np.ndarray, first_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First tokens of the lanes: those of the documents, and in long ones some behind a shared end."""
    tried = np.arange(len(a_ends) - 1)
    tried = tried[tried % LANE < TRIES]
    shared = tried[b_ends[np.searchsorted(b_ends, a_ends[tried])] == a_ends[tried]]
    shared = shared[np.unique(shared // LANE, return_index=True)[1]] + 1
    start_a = np.union1d(first_a, shared)
    before = np.where(start_a > 0, a_ends[start_a - 1], 0)
    return start_a, np.searchsorted(b_ends, before, side="right")


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, first_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of both sides that end at the same byte, in order.

    The ends rise over all documents, and each document ends at the same byte on both
    sides. All lanes advance together: each step moves the pointer that is behind, or both
    where the tokens end together, which links them. Lanes that are through leave the vector.
    """
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = _lanes(a_ends, b_ends, first_a)
    stop = np.append(a[1:], len(a_ends))
    links_a, links_b = [], []
    while len(a):
        end_a, end_b = a_ends[a], b_ends[b]
        together = end_a == end_b
        links_a.append(a[together])
        links_b.append(b[together])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        if (a == stop).any():
            going = a < stop
            a, b, stop = a[going], b[going], stop[going]
    return np.sort(np.concatenate(links_a)), np.sort(np.concatenate(links_b))


def _decimals(size: int) -> np.ndarray:
    """Decimal digits of each id, closed by a comma or (second half) by the mark of its group's end; the rest is zero bytes."""
    return np.array([f"{i}," for i in range(size)] + [f"{i}." for i in range(size)], "S11").view(np.uint8).reshape(2 * size, -1)


class Aligner:
    def __init__(self, byte_file: str, piece_file: str) -> None:
        self._a, self._b = ByteCodec(byte_file), PieceCodec(piece_file)
        self._b_widths = np.array(list(map(len, self._b.token_bytes())), np.int64)
        a_marks, b_marks = _decimals(len(self._a.widths)), _decimals(self._b.size)
        a_marks[a_marks == ord(".")] = ord("|")
        b_marks[b_marks == ord(".")] = ord(";")
        self._marks = np.concatenate([a_marks, b_marks])
        self._marks = self._marks[:, self._marks.any(axis=0)]

    def _encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none where the tokens do not spell a space and the text."""
        a, b = self._a.encode([" " + t for t in texts]), self._b.encode(texts)
        none = np.zeros(0, np.int64)
        for i, text in enumerate(texts):
            if not text or SPACE in text or self._a.widths[a[i]].sum() != self._b_widths[b[i]].sum():
                a[i] = b[i] = none
        return a, b

    def rows(self, texts: list[str]) -> Iterator[tuple]:
        """What ``SCHEMA`` holds for each text, without its key."""
        a_lists, b_lists = self._encode(texts)
        a_sizes, b_sizes = (np.array(list(map(len, x)), np.int64) for x in (a_lists, b_lists))
        a, b = (np.concatenate(x).astype(np.int64) for x in (a_lists, b_lists))
        a_stops, b_stops = np.cumsum(a_sizes), np.cumsum(b_sizes)
        links_a, links_b = merge_ends(np.cumsum(self._a.widths[a]), np.cumsum(self._b_widths[b]), (a_stops - a_sizes)[a_sizes > 0])

        # Each group lists its tokens of one side, then those of the other; its last ones carry its marks.
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[links_a] = b_last[links_b] = 1
        a_before = np.append(0, links_b + 1)[np.cumsum(a_last) - a_last]
        b_before = np.append(links_a + 1, len(a))[np.cumsum(b_last) - b_last]
        listed = np.empty(len(a) + len(b), np.int64)
        n_a, n_b = len(self._a.widths), self._b.size
        listed[np.arange(len(a)) + a_before] = a + a_last * n_a
        listed[np.arange(len(b)) + b_before] = b + b_last * n_b + 2 * n_a

        pairs = a[links_a] * PAIR + b[links_b]
        cuts = np.searchsorted(links_a, a_stops).tolist()
        begin = first = 0
        for i, (end, cut) in enumerate(zip((a_stops + b_stops).tolist(), cuts, strict=True)):
            groups = self._marks[listed[begin:end]].tobytes().translate(None, b"\0")[:-1]
            digest = hashlib.sha256(groups).hexdigest() if groups else ""
            links, times = np.unique(pairs[first:cut], return_counts=True)
            yield int(a_sizes[i]), int(b_sizes[i]), cut - first, cut - first, digest, links, times.astype(np.int32)
            begin, first = end, cut


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``SCHEMA``: how the tokens of each text line up, with its different linked id pairs and how often each occurs.

    The first tokenizer reads a space and the text, the second adds that space itself. Two
    tokens are linked where they end at the same byte, and every such end closes a group.
    ``groups_sha256`` digests the groups, written like ``1,2|3;4|5,6``. A text that is null or
    empty, or that the tokens do not spell, has no tokens. Null and repeated keys stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for keys, texts in text_rows(batches, key, text):
            columns = [keys, *zip(*aligner.rows(texts), strict=True)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(key, text).mapInArrow(run, SCHEMA)


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``align_texts`` with figures on how usual each text's links are, instead of the links.

    ``count_sum`` adds up, over the links of a text, how often the linked id pair occurs in all
    texts; ``n_best`` counts the links whose pair is the most frequent one of its second id.
    """
    aligned = materialize(align_texts(docs, byte_file, piece_file, key, text).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = aligned.select("row", F.inline(F.arrays_zip("links", "times")))
    counts = materialize(links.groupBy("links").agg(F.sum("times").alias("count")), "link-counts")
    most = F.max("count").over(Window.partitionBy(F.col("links") % PAIR))  # at most one row for each first id
    counts = materialize(counts.select("links", "count", (F.col("count") == most).alias("best")), "ranked-links")
    usual = links.join(broadcast_if_small(counts), "links").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    return aligned.drop("links", "times").join(usual, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the 50k byte-level tokenizer with the 32k piece model of ``TOKENIZER_DIR`` over all documents."""
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, data_dir, "documents"), byte_file, piece_file)
