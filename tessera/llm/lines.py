"""Line deduplication by a segment-partition edit-distance join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buckets import BROADCAST_IDS, link_shared, shared_keys
from tessera.llm.chunks import text_rows
from tessera.llm.components import connected_components
from tessera.llm.passages import Words
from tessera.session import materialize
from tessera.sources import read_table

# Lines count as the same if one edit in so many characters makes them equal. In longer lines
# than CHARACTERS only words are compared.
PER_EDIT, CHARACTERS = 20, 400
BLOCK = 1_024
# Characters that are cut into lines at once; each takes many times its size meanwhile.
SLICE_CHARS = 1_000_000


@lru_cache(maxsize=4096)
def word_edits(count: int) -> int:
    """Words that may differ between lines of which the shorter has ``count`` words.

    It grows with the square root, so that a line has fewer keys than words.
    """
    return 0 if count < 4 else 1 if count < 12 else max(2, isqrt(count) // 4)


@lru_cache(maxsize=4096)
def segments(size: int) -> np.ndarray:
    """Start, end and label (length and segment) of each run of words to key in a line of ``size`` words.

    These are the line's own segments, one more than the words that may differ, and those runs
    that can be a segment of a shorter line: edits before and after a segment bound how far it
    can have moved. Of two lines that are near enough, one segment survives in both.
    """
    found = []
    for shorter in range(word_edits(size) + 1):
        whole, start = size - shorter, 0
        parts = word_edits(whole) + 1
        if parts == 1 or shorter >= parts:
            continue
        for part in range(parts):
            width = whole // parts + (part >= parts - whole % parts)
            after = parts - 1 - part
            low = max(0, start - part, start + shorter - after)
            high = min(size - width, start + part, start + shorter + after)
            found += [(at, at + width, whole * parts + part) for at in range(low, high + 1)]
            start += width
    return np.array(found, np.int64).reshape(-1, 3)


def _alike(a: Sequence, b: Sequence, end: bool) -> int:
    """Number of equal symbols at the start (or end) of two lines, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[len(a) - middle :] == b[len(b) - middle :] if end else a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: Sequence, b: Sequence, edits: int) -> bool:
    """Whether the edit distance of two lines, as characters or words, is at most ``edits``.

    What both start and end with is cut off, as it needs no edit. Then, for each number of
    edits, bits tell which places of ``a`` near the current place of ``b`` can be reached with
    it; the band moves along the diagonal as ``b`` is read. Only places of the current
    block are kept, so long lines take time in proportion.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = _alike(a, b, False)
    a, b = a[start:], b[start:]
    end = _alike(a, b, True)
    a, b = a[: len(a) - end], b[: len(b) - end]
    full = (1 << (2 * edits + 1)) - 1
    reached = [((2 << d) - 1) << edits & full for d in range(edits + 1)]
    for block in range(0, len(b), BLOCK):
        places: dict = {}
        for i in range(max(0, block - edits), min(len(a), block + BLOCK + edits)):
            places[a[i]] = places.get(a[i], 0) | 1 << (i - block + edits)
        for shift, c in enumerate(b[block : block + BLOCK]):
            same = places.get(c, 0) >> shift & full
            now = [reached[0] & same]
            for d in range(1, edits + 1):
                now.append((reached[d] & same | reached[d - 1] | reached[d - 1] >> 1 | now[d - 1] << 1) & full)
            if not now[edits]:
                return False
            reached = now
    return bool(reached[edits] >> (len(a) - len(b) + edits) & 1)


def same_line(line: tuple[list[bytes], frozenset[bytes]], other: tuple[list[bytes], frozenset[bytes]]) -> bool:
    """Whether two lines, as their words and the set of these, differ by few enough words and characters."""
    (a, a_set), (b, b_set) = line, other
    if len(a_set) - len(a_set & b_set) > word_edits(min(len(a), len(b))):  # each such word is an edit
        return False
    if not within_edits(a, b, word_edits(min(len(a), len(b)))):
        return False
    text, other_text = b" ".join(a).decode(), b" ".join(b).decode()
    long = max(len(text), len(other_text))
    return long > CHARACTERS or within_edits(text, other_text, long // PER_EDIT)


class Lines:
    """The lines with words of some texts: first and last word, hash, text and number in the text."""

    def __init__(self, texts: list[str]) -> None:
        self.words = words = Words([t.lower() for t in texts])
        before = np.concatenate([[0], np.cumsum(words.data == ord("\n"))])
        line = before[words.starts]
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        self.last = np.append(self.first[1:], len(line))[: len(self.first)]
        self.text = words.text[self.first]
        begins = np.concatenate([[0], words.text_ends[:-1]]).astype(np.int64)
        self.number = (line[self.first] - before[begins][self.text]).astype(np.int32)
        self.node = words.spans(self.first, self.last).view(np.int64)

    def searched(self) -> np.ndarray:
        """Each different line once, if it is long enough to have near copies."""
        once = np.unique(self.node, return_index=True)[1]
        size = self.words.ends[self.last[once] - 1] - self.words.starts[self.first[once]]
        return once[(size >= PER_EDIT) & (self.last[once] - self.first[once] >= 4)]

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The searched lines, how many keys each has, and these keys."""
        lines = self.searched()
        sizes = self.last[lines] - self.first[lines]
        order, counts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in np.unique(sizes).tolist():
            alike = lines[sizes == size]
            start, end, label = segments(size).T
            found = self.words.spans((self.first[alike, None] + start).ravel(), (self.first[alike, None] + end).ravel())
            keys.append((found + np.tile(label.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), len(alike))).view(np.int64))
            order.append(alike)
            counts.append(np.full(len(alike), len(label)))
        return np.concatenate(order), np.concatenate(counts), np.concatenate(keys)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Lines]]:
    for keys, texts in text_rows(batches, "doc_id", "text", SLICE_CHARS):
        yield np.array(keys, np.int64), Lines(texts)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line, with its keys (8 bytes each) where it is searched."""
    for docs, lines in _slices(batches):
        searched, counts, keys = lines.keys()
        others = np.ones(len(lines.node), bool)
        others[searched] = False
        order = np.concatenate([searched, np.flatnonzero(others)])
        offsets = np.full(len(order) + 1, 8 * len(keys), np.int32)
        offsets[: len(counts)] = 8 * (np.cumsum(counts) - counts)
        packed = pa.Array.from_buffers(pa.binary(), len(order), [None, pa.py_buffer(offsets), pa.py_buffer(keys)])
        columns = [pa.array(c[order]) for c in (docs[lines.text], lines.number, lines.node)]
        yield pa.record_batch([*columns, packed], ["doc_id", "line", "node", "keys"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, lines in _slices(batches):
        found, words = lines.searched(), lines.words
        data, begin, end = words.data.tobytes(), words.starts[lines.first[found]], words.ends[lines.last[found] - 1]
        texts = [data[a:b].decode() for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        yield pa.record_batch([pa.array(lines.node[found]), pa.array(texts, pa.string())], ["node", "text"])


def _split_lines():
    def split(texts: list[str]) -> list[tuple[list[bytes], frozenset[bytes]]]:
        words = [t.encode().split() for t in texts]
        return [(w, frozenset(w)) for w in words]

    return split


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, line) of ``docs`` (doc_id, text): every occurrence of a line after its first.

    Lines are the same if they are equal, without regard to case and ASCII white space, or if a
    chain of lines connects them of which neighbours differ by one edit in 20 characters at
    most, in few words (``word_edits``). The first occurrence is that
    of the lowest document and line. Blank lines are never duplicates.
    """
    found = materialize(docs.mapInArrow(_places, "doc_id long, line int, node long, keys binary"), "line-places")
    places = found.drop("keys")
    links = link_shared(shared_keys(found), docs.mapInArrow(_texts, "node long, text string"), _split_lines, same_line)
    same = materialize(connected_components(links), "same-lines")
    places = places.join(same, "node", "left").withColumn("node", F.coalesce("component", "node"))
    first = places.groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("times"))
    repeated = places.join(first.where("times > 1").drop("times"), "node")
    return repeated.where(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line").distinct()


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every repeated line removed from ``text`` except where it first occurs.

    All rows and columns stay; a text whose every line occurred before becomes empty. Null
    texts stay null. Rows without a key are neither searched nor changed. Rows that share
    a key count as one document where they have the same lines.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    repeated = materialize(repeated_lines(rows), "repeated-lines")
    dropped = repeated.groupBy(F.col("doc_id").alias("_dropped_key")).agg(F.collect_list("line").alias("_dropped_lines"))
    dropped = F.broadcast(dropped) if repeated.count() <= BROADCAST_IDS else dropped
    lines = F.split(F.col(text), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped_lines"))
    # Held in a one-element array, so that the text is split once.
    both = F.array(F.struct(lines.alias("lines"), left.alias("left")))
    kept = F.transform(both, lambda x: F.array_join(F.transform(x["left"], lambda i: x["lines"][i]), "\n"))[0]
    joined = docs.join(dropped, F.col(key) == F.col("_dropped_key"), "left")
    changed = F.when(F.col("_dropped_lines").isNull(), F.col(text)).otherwise(kept)
    return joined.withColumn(text, changed).select(*docs.columns)


def line_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their text after line deduplication: (doc_id, text)."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
