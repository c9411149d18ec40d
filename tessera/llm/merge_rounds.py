"""Byte-pair encoding of many words at once with flat arrays."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

NO_RULE = np.iinfo(np.int32).max


class MergeRules:
    """Which two symbols merge into which, and in what order.

    ``rules`` gives (left, right, merged, rank); a lower rank merges earlier. A merged
    symbol is *steady* when no merge that it takes part in ranks as early as its own:
    then all its occurrences in a word can merge in the same round, because nothing that
    the first of them makes possible comes before the others. Otherwise only the
    leftmost occurrence merges in a round.
    """

    def __init__(self, rules: Iterable[tuple[int, int, int, int]], symbols: int) -> None:
        table = np.array(list(rules), np.int64).reshape(-1, 4)
        keys = table[:, 0] * symbols + table[:, 1]
        order = np.argsort(keys)
        self._symbols, self._keys = symbols, np.append(keys[order], np.iinfo(np.int64).max)
        self._merged = np.append(table[order, 2], 0).astype(np.int32)
        self._rank = np.append(table[order, 3], NO_RULE).astype(np.int32)
        own = np.full(symbols, NO_RULE, np.int64)
        own[table[:, 2]] = table[:, 3]
        self._steady = np.ones(symbols, bool)
        for side in (0, 1):
            early = table[:, 3] <= own[table[:, side]]
            self._steady[table[early & (own[table[:, side]] != NO_RULE), side]] = False

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of neighbours; symbols outside the vocabulary never merge."""
        keys = left.astype(np.int64) * self._symbols + right
        keys[(left >= self._symbols) | (right >= self._symbols)] = -1
        at = np.searchsorted(self._keys, keys)
        hit = self._keys[at] == keys
        return np.where(hit, self._rank[at], NO_RULE), self._merged[at]

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of every word until none can; sizes are symbols per word.

        Each round finds every word's lowest pair rank, merges its leftmost pairs of that
        rank in all words simultaneously and compacts the arrays. Words without a pair
        left leave the working arrays, so late rounds only touch the words that need them.
        """
        word = np.repeat(np.arange(len(sizes)), sizes)
        symbols = symbols.astype(np.int32)
        done_symbols, done_words = [], []
        rank = np.full(len(symbols), NO_RULE, np.int32)
        result = np.zeros(len(symbols), np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside], result[inside] = self._find(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            if (lowest == NO_RULE).any():
                over = np.repeat(lowest == NO_RULE, lengths)
                done_symbols.append(symbols[over])
                done_words.append(word[over])
                symbols, word, rank, result = symbols[~over], word[~over], rank[~over], result[~over]
                lengths, lowest = lengths[lowest != NO_RULE], lowest[lowest != NO_RULE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            place = np.arange(len(at))
            first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
            chain = first | np.concatenate([[True], np.diff(at) != 1])
            even = (place - np.maximum.accumulate(np.where(chain, place, 0))) % 2 == 0
            leading = np.maximum.accumulate(np.where(first, place, 0))
            at = at[first | (even & self._steady[result[at]] & self._steady[result[at[leading]]])]
            symbols[at] = result[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, rank, result = symbols[keep], word[keep], rank[keep], result[keep]
            near = np.unique(np.concatenate([at, at[at > 0] - 1]))
            rank[near] = NO_RULE
            near = near[near + 1 < len(symbols)]
            near = near[word[near] == word[near + 1]]
            rank[near], result[near] = self._find(symbols[near], symbols[near + 1])
        if not done_words:
            return symbols, np.zeros(len(sizes), np.int64)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))
