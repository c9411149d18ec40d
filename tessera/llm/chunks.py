"""Vectorised access to the words of many texts inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_CHARS = 2_000_000
# For work that holds many times a slice's own size, such as an object for each word.
SMALL_SLICE_CHARS = 500_000
# Most chunks a task remembers while it scores texts.
KNOWN_CHUNKS = 100_000


class _Rows(dict):
    """Row number of each chunk; unseen chunks get the next number and are remembered as new."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = row = len(self)
        self.new.append(chunk)
        return row


class ChunkCache:
    """Turns text chunks into integer arrays, encoding each distinct chunk once.

    ``encode`` takes a list of distinct chunks and returns the integers of all of them in
    order, and how many each chunk gave. The cache is emptied when it holds ``max_chunks`` chunks or ``max_chars``
    characters, so memory stays bounded however varied the text is.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        dtype=np.int32,
        max_chunks: int = 400_000,
        max_chars: int = 20_000_000,
    ) -> None:
        self._encode, self._dtype = encode, dtype
        self._max_chunks, self._max_chars = max_chunks, max_chars
        self._clear()

    def _clear(self) -> None:
        self._rows, self._chars = _Rows(), 0
        self._values = np.zeros(0, self._dtype)
        self._starts = self._sizes = np.zeros(0, np.int64)

    def _add_new(self) -> None:
        new, self._rows.new = self._rows.new, []
        self._chars += sum(map(len, new))
        values, sizes = self._encode(new)
        self._starts = np.concatenate([self._starts, len(self._values) + np.cumsum(sizes) - sizes])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._values = np.concatenate([self._values, values.astype(self._dtype, copy=False)])

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All integers of ``chunks`` in order, and how many each chunk gave."""
        if len(self._rows) > self._max_chunks or self._chars > self._max_chars:
            self._clear()
        rows = np.fromiter(map(self._rows.__getitem__, chunks), np.int64, len(chunks))
        if self._rows.new:
            self._add_new()
        sizes = self._sizes[rows]
        before = np.cumsum(sizes) - sizes
        source = np.repeat(self._starts[rows] - before, sizes)
        source += np.arange(len(source))
        return self._values[source], sizes


def slices(texts: Iterable[str | None], max_chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Runs of consecutive texts of at most ``max_chars`` characters (or one longer text); null is empty."""
    held: list[str] = []
    chars = 0
    for text in texts:
        text = text or ""
        if held and chars + len(text) > max_chars:
            yield held
            held, chars = [], 0
        held.append(text)
        chars += len(text)
    if held:
        yield held


def encode_texts(
    texts: list[str], split: Callable[[str], list[str]], cache: ChunkCache
) -> tuple[np.ndarray, np.ndarray]:
    """Integers of all texts in order, and the bounds of each text (one more than texts)."""
    chunks: list[str] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        parts = split(text)
        counts[i] = len(parts)
        chunks += parts
    values, sizes = cache(chunks)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values, ends[np.concatenate([[0], np.cumsum(counts)])]


def score_texts(score: Callable[[list[str]], np.ndarray], batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Scores of Arrow arrays of texts (null: empty); only a small slice of the texts is copied out of Arrow at a time."""
    for batch in batches:
        found = [score(part) for part in slices((s.as_py() for s in batch), SMALL_SLICE_CHARS)]
        yield pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())


def text_rows(
    batches: Iterable[pa.RecordBatch], key: str, text: str, max_chars: int = SLICE_CHARS
) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts (null text: empty) of record batches, in slices of bounded size."""
    for batch in batches:
        keys, done = batch.column(key).to_pylist(), 0
        for part in slices((s.as_py() for s in batch.column(text)), max_chars):
            yield keys[done : done + len(part)], part
            done += len(part)
