"""Removes passages that an earlier document already has, found by windows of doubling length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chunks import slices
from tessera.operators.joins import broadcast_if_small
from tessera.session import materialize
from tessera.sources import read_table

# Words in a repeated passage, and about the fewest words with which the search begins.
PASSAGE, SHORTEST = 13, 7
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
# Bytes that are hashed at once.
PIECE = 1 << 22


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=8)
def _all_powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found)


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers; those of the sizes that recur are kept."""
    return _all_powers(base, max(1 << 16, 1 << count.bit_length()))[:count]


def _over(values: np.ndarray, length: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``combine`` over every run of ``length`` neighbours, doubling what is known in each step."""
    have = 1
    while have < length:
        step = min(have, length - have)
        values = combine(values[:-step], values[step:])
        have += step
    return values


class Words:
    """The words of some texts: where each starts and ends in ``data``, its text and its hash."""

    def __init__(self, texts: list[str]) -> None:
        raw = [t.encode() + b"\n" for t in texts]
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        self.text_ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
        edges = np.flatnonzero(np.diff(SPACES[self.data], prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.last = np.searchsorted(self.starts, self.text_ends)  # one past the last word of each text
        self.counts = np.diff(self.last, prepend=0)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hashes()
        self._sums: np.ndarray | None = None

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of each run of words from ``first`` up to ``last``."""
        if self._sums is None:
            self._sums = np.zeros(len(self.hashes) + 1, np.uint64)
            np.cumsum(self.hashes * _powers(BASE, len(self.hashes)), out=self._sums[1:])
            self._back = _powers(INVERSE, len(self.hashes) + 1)
        return _mix((self._sums[last] - self._sums[first]) * self._back[first])

    def _hashes(self) -> np.ndarray:
        """A polynomial of each word's bytes, from running sums over pieces that end between words."""
        found, first = [np.zeros(0, np.uint64)], 0
        while first < len(self.starts):
            begin = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, begin + PIECE, side="right")))
            part = self.data[begin : self.ends[last - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(BYTES[part] * _powers(BASE, len(part)), out=sums[1:])
            starts, ends = self.starts[first:last] - begin, self.ends[first:last] - begin
            found.append(_mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(part))[starts]))
            first = last
        return np.concatenate(found)


class Runs:
    """Windows of ``length`` words, in runs that one shorter window inside stands for.

    That is the one of ``size`` words with the lowest hash. It depends on the window's words
    alone, so two equal windows have equal keys, and neighbours mostly share theirs.
    """

    def __init__(self, words: Words, size: int, length: int) -> None:
        keys = _over(_over(words.hashes, size, _join), length - size + 1, np.minimum)
        at = np.arange(len(keys))
        self.at = at[at + length <= words.last[words.text[: len(keys)]]] if len(keys) else at
        keys, text = keys[self.at], words.text[self.at]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        self.first = np.flatnonzero(new)
        self.keys, self.text = keys[self.first], text[self.first]
        self.of_window = np.cumsum(new) - 1
        self.starts = np.searchsorted(self.text, np.arange(len(words.counts)))
        self.number = np.arange(len(self.first)) - self.starts[self.text]

    def windows(self, ranges: list[list[int] | None]) -> np.ndarray:
        """Whether each window is in a run of its text's ranges (start, end, start, end, ...)."""
        edge = np.zeros(len(self.first) + 1, np.int64)
        for start, found in zip(self.starts.tolist(), ranges, strict=True):
            if found:
                np.add.at(edge, np.array(found[::2]) + start, 1)
                np.add.at(edge, np.array(found[1::2]) + start, -1)
        return (np.cumsum(edge[:-1]) > 0)[self.of_window]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[int] | None], Words]]:
    """Keys (doc_id, copy), ranges and words of the documents, in slices of bounded size."""
    for batch in batches:
        keys = list(zip(batch.column("doc_id").to_pylist(), batch.column("copy").to_pylist(), strict=True))
        done = 0
        for part in slices(t.as_py() for t in batch.column("text")):
            rows = slice(done, done + len(part))
            ranges = [x.as_py() for x in batch.column("ranges")[rows]] if "ranges" in batch.schema.names else [None] * len(part)
            yield keys[rows], ranges, Words(part)
            done += len(part)


def _window_keys(size: int, before: int | None, length: int):
    """Rows (key, doc_id, place) of the runs at ``size`` whose windows survived at the size before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ranges, words in _texts(batches):
            runs = Runs(words, size, length)
            wanted = np.ones(len(runs.first), bool)
            if before and len(wanted):
                wanted = np.logical_or.reduceat(Runs(words, before, length).windows(ranges), runs.first)
            doc_id, copy = (np.array(x, np.int64) for x in zip(*keys, strict=True))
            text, found = runs.text[wanted], _mix(runs.keys[wanted])
            # Short windows only choose candidates, for which fewer bits are enough.
            found = found.view(np.int64) if size == length else (found >> np.uint64(16)).astype(np.int64)
            columns = [found, doc_id[text], (copy[text] << 32) + runs.number[wanted]]
            yield pa.record_batch([pa.array(c) for c in columns], ["key", "doc_id", "place"])

    return run


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring places of each document, sorted by both, to ranges."""
    for batch in batches:
        doc, place = (batch.column(c).to_numpy() for c in ("doc_id", "place"))
        if len(doc):
            new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)]))
            last = place[np.append(new[1:], len(doc)) - 1]
            columns = [doc[new], place[new] >> 32, (place[new] & 0xFFFFFFFF).astype(np.int32), ((last & 0xFFFFFFFF) + 1).astype(np.int32)]
            yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "copy", "first", "last"])


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ranges, words in _texts(batches):
            runs = Runs(words, length, length)
            edge = np.zeros(len(words.starts) + 1, np.int64)
            dropped = runs.at[runs.windows(ranges)]
            edge[dropped] += 1
            edge[dropped + length] -= 1
            kept = np.cumsum(edge[:-1]) == 0
            # Each kept word keeps the byte behind it, which becomes a space.
            inside = np.zeros(len(words.data) + 1, np.int8)
            inside[words.starts[kept]] += 1
            inside[words.ends[kept] + 1] -= 1
            inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
            data = np.where(SPACES[words.data], np.uint8(32), words.data)[inside].tobytes()
            ends = np.concatenate([[0], np.cumsum(inside)[words.text_ends - 1]]).tolist()
            texts = [data[a : max(a, b - 1)].decode() for a, b in zip(ends, ends[1:])]
            removed = words.counts - np.bincount(words.text[kept], minlength=len(keys))
            columns = [pa.array([k[0] for k in keys], pa.int64()), pa.array(words.counts), pa.array(removed), pa.array(texts)]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])

    return run


def _repeated(rows: DataFrame, last: bool) -> DataFrame:
    """Ranges of runs, for each document, whose key another document (at last: one of a smaller id) has too."""
    found = rows.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # Stored, so that the join reads it as it is and a frequent key's rows can be dealt to several tasks.
    both = rows.join(materialize(found.select("key", "low"), "repeated-keys"), "key")
    places = (both.where("doc_id > low") if last else both).select("doc_id", "place")
    sorted_places = places.repartition("doc_id").sortWithinPartitions("doc_id", "place")
    ranges = sorted_places.mapInArrow(_ranges, "doc_id long, copy long, first int, last int")
    listed = F.flatten(F.collect_list(F.array("first", "last"))).alias("ranges")
    return broadcast_if_small(materialize(ranges.groupBy("doc_id", "copy").agg(listed), "repeated-ranges"))


def drop_repeated_passages(docs: DataFrame, length: int = PASSAGE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, n_words, n_removed, text): every text without what smaller ids have too.

    Words stand between ASCII white space. A word goes if it is in a run of ``length``
    words that also occurs in a document of a smaller id, whatever else is removed there.
    The words left are joined by one space. ``n_words`` counts those before. A null text has none. Rows
    without a key are left out, and rows that share a key don't count as repeats of each other.

    The search begins with windows of a few words. Each long window is looked up by one
    short window in it, which neighbours share, so few rows are shuffled. Only where another
    document has the short window is one of twice its length looked up, and so on up
    to ``length``, where equal 64-bit hashes decide.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    again = rows.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("again"))
    again = broadcast_if_small(materialize(again, "shared-ids"))
    copy = F.when(F.col("again"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")) % (1 << 31)).otherwise(0)
    rows = rows.join(again, "doc_id", "left").select("doc_id", copy.alias("copy"), "text")

    sizes = [length]
    while sizes[0] > SHORTEST:
        sizes.insert(0, (sizes[0] + 1) // 2)
    searched = rows
    for before, size in zip([None, *sizes], sizes):
        keys = searched.mapInArrow(_window_keys(size, before, length), "key long, doc_id long, place long")
        found = _repeated(keys, size == length)
        searched = rows.join(found, ["doc_id", "copy"], "left" if size == length else "inner")
    return searched.mapInArrow(_cut(length), "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents without their repeated passages: (doc_id, n_words, n_removed, kept_sha256)."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
