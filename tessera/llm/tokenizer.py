"""Fast whole-text encoding with BPE files of the tokenizers library.

Both classes read the library's JSON file and give its ids. Merging goes through
tiktoken, which is several times faster: a token's id is its merge rank in these files.
Where a text holds the string of an added token, such as an end-of-text mark, that token's
one id stands there, as the library has it by default.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

from tessera.llm.chunks import ChunkCache, encode_texts

# How byte-level BPE cuts a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Closes each word inside the encoder; a text that holds it goes through the library.
WORD_END = "\0"
LAST_LATIN = "\u024f"


def _ranks(model: dict, suffix: str | None) -> dict[bytes, int]:
    """Bytes and id of every token. Files write a byte that is not printable as a later character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {}
    for token, rank in model["vocab"].items():
        end = bool(suffix) and token.endswith(suffix)
        body = token[: -len(suffix)] if end else token
        if not (token.startswith("<|") and token.endswith("|>")):
            ranks[bytes(map(byte.__getitem__, body)) + WORD_END.encode() * end] = rank
    return ranks


def byte_ranks(model: dict) -> dict[bytes, int]:
    """Bytes and id of every token of a byte-level model."""
    return _ranks(model, None)


def _added_tokens(spec: dict) -> Callable[[str], bool]:
    """Whether a text holds the string of an added token."""
    if any(t["normalized"] for t in spec["added_tokens"]):
        raise ValueError("added tokens that are looked for in normalised text are not supported")
    strings = [t["content"] for t in spec["added_tokens"]]
    return lambda text: any(s in text for s in strings)


class ByteTokenizer:
    """Byte-level BPE: every character counts, a space belongs to the word behind it."""

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
        self._encoding = tiktoken.Encoding(
            "bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=_ranks(spec["model"], None), special_tokens={}
        )
        self._library = Tokenizer.from_file(tokenizer_file)
        self._added = _added_tokens(spec)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, each closed by ``end_id``, and the bounds of each text."""
        ids = [
            self._library.encode(text, add_special_tokens=False).ids if self._added(text) else self._encoding.encode_ordinary(text)
            for text in texts
        ]
        for found in ids:
            found.append(end_id)
        bounds = np.concatenate([[0], np.cumsum(list(map(len, ids)), dtype=np.int64)])
        return np.fromiter(chain.from_iterable(ids), np.int32, bounds[-1]), bounds


class WordTokenizer:
    """BPE with word ends on lower-case text: white space only separates, so words are encoded once each."""

    def __init__(self, tokenizer_file: str) -> None:
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{tokenizer_file} normalises text in an unknown way: {steps}")
        self._cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        ranks = _ranks(spec["model"], spec["model"]["end_of_word_suffix"])
        self._closes = np.zeros(max(ranks.values()) + 1, bool)
        self._closes[[i for b, i in ranks.items() if len(b) > 1 and b.endswith(WORD_END.encode())]] = True
        self._encoding = tiktoken.Encoding(
            "words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={}
        )
        self._library = Tokenizer.from_file(tokenizer_file)
        self._added = _added_tokens(spec)
        self._cache = ChunkCache(self._encode_words)

    @staticmethod
    def _latin(word: str) -> bool:
        """Whether Python lower-cases, composes and cuts the word as the library does."""
        return max(word) <= LAST_LATIN and unicodedata.is_normalized("NFC", word)

    @staticmethod
    def _words(text: str) -> list[str]:
        """Words between white space; Python also splits at four separators that belong to words here."""
        return text.split(" ") if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each word has."""
        cut, odd, marked = [], {}, self._added("\n".join(words))
        for i, word in enumerate(words):
            if WORD_END in word or (marked and self._added(word)) or not (word.isascii() or self._latin(word)):
                odd[i] = self._library.encode(word, add_special_tokens=False).ids
                cut.append([])
            else:
                word = word.lower()
                cut.append([word] if word.isalpha() else self._cut(word))
        joined = "".join([part + WORD_END for part in chain.from_iterable(cut)])
        ids = np.array(self._encoding.encode_ordinary(joined), np.int32)
        ends = np.concatenate([[0], np.flatnonzero(self._closes[ids]) + 1])
        sizes = np.diff(ends[np.concatenate([[0], np.cumsum(list(map(len, cut)))])])
        if not odd:
            return ids, sizes
        by_library = np.zeros(len(words), bool)
        by_library[list(odd)] = True
        sizes[by_library] = list(map(len, odd.values()))
        inside = np.repeat(by_library, sizes)
        found = np.empty(len(inside), np.int32)
        found[~inside], found[inside] = ids, list(chain.from_iterable(odd.values()))
        return found, sizes

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, each closed by ``end_id``, and the bounds of each text."""
        values, bounds = encode_texts(texts, self._words, self._cache)
        return np.insert(values, bounds[1:], end_id), bounds + np.arange(len(bounds))


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its known words for the later tasks of a Python worker."""
    return WordTokenizer(tokenizer_file)
