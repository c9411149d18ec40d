"""Near-duplicate documents: Order MinHash candidates, verified by banded alignment."""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buckets import link_buckets
from tessera.llm.chunks import SMALL_SLICE_CHARS, ChunkCache, encode_texts, text_rows
from tessera.llm.components import connected_components
from tessera.session import materialize
from tessera.sources import read_table

WORDS = 5
SIMILARITY = 0.8
# Sketches per text, and k-mers in each. One changed word breaks five k-mers, so texts that
# share 0.8 of their words may share only half of their k-mers. They then have a sketch of 3 k-mers in
# common with probability 0.5 ** 3, and 24 sketches miss one such pair in 25.
SKETCHES, SKETCH_KMERS = 24, 3
# Places of a word in an alignment are kept as bits of numbers, each for so many places.
PLACE_BITS = 2048
MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    bare = (w.strip(string.punctuation) or w for w in words)
    return np.array([zlib.crc32(w.encode()) for w in bare], np.int64), np.ones(len(words), np.int64)


class WordHasher:
    """Hashes of each text's words in order, whatever their case and the punctuation around them."""

    def __init__(self, known_words: int = 400_000) -> None:
        self._cache = ChunkCache(_hash_words, np.int64, max_chunks=known_words)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        values, bounds = encode_texts(texts, lambda t: t.lower().split(), self._cache)
        return [values[a:b].astype(np.uint64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def shingles_of(words: np.ndarray) -> np.ndarray:
    """Hashed runs of five words; a shorter text is one run, an empty one has none."""
    size = min(WORDS, len(words))
    run = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        run = (run ^ words[i : i + len(run)]) * MIX
        run ^= run >> np.uint64(29)
    return run


def label_repeats(values: np.ndarray) -> np.ndarray:
    """The values, each changed by how often it occurred before, so that all differ."""
    if not len(values):
        return values
    order = np.argsort(values, kind="stable")
    ranked, place = values[order], np.arange(len(order))
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    labelled = np.empty_like(values)
    labelled[order] = ranked + (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64) * MIX
    return labelled


def order_sketches(shingles: np.ndarray, sketches: int = SKETCHES, kmers: int = SKETCH_KMERS) -> np.ndarray:
    """One key for each sketch: the k-mers of lowest hash, kept in the order of the text.

    Repeated k-mers are told apart by how often they occurred before. Texts that share
    most k-mers in the same order, so differ by few edits, likely share a key.
    """
    if not len(shingles):
        return np.zeros(0, np.int64)
    labelled = label_repeats(shingles)
    labelled = (labelled ^ (labelled >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    seeds = np.random.default_rng(7).integers(1, 2**63, sketches, np.uint64) * np.uint64(2) + np.uint64(1)
    keys, step = [], max(1, 2_000_000 // len(shingles))
    for i in range(0, sketches, step):  # a few hash functions at a time for very long texts
        hashed = ((labelled * seeds[i : i + step, None]) >> np.uint64(32)).astype(np.uint32)
        lines, picked = np.arange(len(hashed)), []
        for _ in range(min(kmers, len(shingles))):
            picked.append(hashed.argmin(axis=1))
            hashed[lines, picked[-1]] = np.iinfo(np.uint32).max
        key = seeds[i : i + step].copy()
        for at in np.sort(np.stack(picked), axis=0):
            key = (key ^ labelled[at]) * MIX
            key ^= key >> np.uint64(32)
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def common_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence that strays at most ``band`` places.

    Equal ends are cut off first. Then one bit for each place of ``a`` near the current
    place of ``b`` holds a column of the alignment, and all of them advance at once.
    """
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + head :][::-1] != b[len(b) - short + head :][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    places: dict[int, dict[int, int]] = {}
    for i, x in enumerate(a[head : len(a) - tail].tolist()):
        runs, start = places.setdefault(x, {}), i - i % PLACE_BITS
        runs[start] = runs.get(start, 0) | 1 << (i - start)
    top = 1 << (2 * band)
    full = column = 2 * top - 1
    common = head + tail
    for shift, x in enumerate(b[head : len(b) - tail].tolist(), -band):
        hit = 0
        for start, bits in places.get(x, {}).items():
            if start > shift + 2 * band:
                break
            hit |= bits << (start - shift) if start > shift else bits >> (shift - start)
        hit &= column
        if hit:
            column = ((column + hit) | (column - hit)) & full
        common += not column & 1
        column = (column >> 1) | top
    return common + (full ^ column).bit_count()


Prepared = tuple[np.ndarray, frozenset]


def prepare_words() -> Callable[[list[str]], list[Prepared]]:
    """A function from texts to their words, in order and as a set in which repeats differ."""
    hasher = WordHasher(known_words=20_000)  # texts come one by one, and new words copy all known ones
    return lambda texts: [(words, frozenset(label_repeats(words).tolist())) for words in hasher(texts)]


def similar(a: Prepared, b: Prepared, threshold: float = SIMILARITY) -> bool:
    """Whether the words two texts have in common, in order, are that share of all their words.

    Words that only one text has bound the common ones, so most texts that differ need no alignment.
    """
    (words_a, bag_a), (words_b, bag_b) = a, b
    total = len(words_a) + len(words_b)
    needed = threshold * total / (1 + threshold) - 1e-9
    if min(len(words_a), len(words_b)) < needed or len(bag_a & bag_b) < needed:
        return False
    return common_in_order(words_a, words_b, int(total - 2 * needed + 1e-6)) >= needed


def _sketch(key: str, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for keys, texts in text_rows(batches, key, text, SMALL_SLICE_CHARS):
            words = hasher(texts)
            digests = [hashlib.blake2b(w, digest_size=16).digest() for w in words]
            sketches = [order_sketches(shingles_of(w)) for w in words]
            columns = [pa.array(keys, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "digest", "sketches"])

    return run


def group_documents(
    docs: DataFrame, threshold: float = SIMILARITY, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows (doc_id, class_id, kept), one for each key: documents linked by near-duplicate texts.

    Texts are near duplicates if the words that they share in the same order make up at least
    ``threshold`` of all their words. A class holds what such links connect and is named by its
    smallest key, the one document kept. Case, white space and punctuation around words
    do not count. Null and empty texts are copies of each other. Rows without a key are
    left out, and rows that share a key count as one document.

    Copies are reduced to one text first. Texts that share a sketch of five-word shingles form a bucket, in which
    ``link_buckets`` finds the links.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, digest binary, sketches array<long>"
    sketched = materialize(rows.mapInArrow(_sketch("doc_id", "text"), schema), "sketches")
    texts = sketched.groupBy("digest").agg(F.min(F.struct("doc_id", "sketches")).alias("t")).select("digest", "t.*")
    texts = materialize(texts, "distinct-texts")
    members = texts.select(F.explode("sketches").alias("bucket"), F.col("doc_id").alias("node"))
    bodies = rows.select(F.col("doc_id").alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    links = link_buckets(members, bodies, prepare_words, partial(similar, threshold=threshold))

    exact = sketched.join(texts.select("digest", F.col("doc_id").alias("copy_of")), "digest").select("doc_id", "copy_of")
    components = connected_components(links).withColumnRenamed("node", "copy_of")
    classes = exact.join(components, "copy_of", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "copy_of")).alias("class_id")
    )
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only one document of each class of near duplicates.

    Rows that share a key are reduced to one; rows without a key stay.
    """
    kept = group_documents(docs, threshold, key, text).where("kept").select(F.col("doc_id").alias("_kept_key"))
    known = docs.join(kept, F.col(key) == F.col("_kept_key"), "left_semi").dropDuplicates([key])
    return known.unionByName(docs.where(F.col(key).isNull()))


def near_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document among near duplicates of at least 0.8 similarity."""
    return group_documents(read_table(spark, data_dir, "documents"))
