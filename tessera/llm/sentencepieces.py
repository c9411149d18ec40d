"""SentencePiece encoding and decoding of whole texts with vectorised merge rounds."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.chunks import ChunkCache, encode_texts, text_rows
from tessera.llm.merge_rounds import MergeRules
from tessera.sources import read_table

SPACE = "▁"


class PieceCodec:
    """Encodes and decodes as the model's own library does, without begin or end ids.

    For BPE models with identity normalisation, a dummy prefix and byte fallback. Merges
    never cross from a letter to a space mark, so texts are cut there and each distinct
    word is encoded once.
    """

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [
            i for i in range(size)
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        ids = {model.id_to_piece(i): i for i in plain}
        if model.normalize(" ﬁ  a") != f"{SPACE * 2}ﬁ{SPACE * 2}a" or any(
            re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ids
        ):
            raise ValueError(f"{model_file} normalises text or has pieces that span words")
        order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        self.size = size
        self._rules = MergeRules(
            (
                (ids[piece[:k]], ids[piece[k:]], i, order[model.get_score(i)])
                for piece, i in ids.items()
                for k in range(1, len(piece))
                if piece[:k] in ids and piece[k:] in ids
            ),
            size,
        )
        self._symbol = np.arange(size, size + 0x110000, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self._symbol[ord(piece)] = i
        self._byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self._bytes = [b""] * size
        for piece, i in ids.items():
            self._bytes[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self._byte.tolist()):
            self._bytes[i] = bytes([b])
        self._cache = ChunkCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that follow a space mark each, and how many each word has."""
        text = SPACE + SPACE.join(words)
        symbols = self._symbol[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        symbols, sizes = self._rules.merge(symbols, sizes)
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):  # characters without a piece become their UTF-8 bytes
            raw = [chr(s - self.size).encode() for s in symbols[unknown].tolist()]
            width = np.ones(len(symbols), np.int64)
            width[unknown] = list(map(len, raw))
            ends = np.cumsum(width)
            spelled = np.repeat(symbols >= self.size, width)
            symbols = np.repeat(symbols, width)
            symbols[spelled] = self._byte[np.frombuffer(b"".join(raw), np.uint8)]
            bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
            sizes = np.diff(bounds)
        return symbols, sizes

    @staticmethod
    def _words(text: str) -> list[str]:
        if not text:
            return []
        text = text.replace(" ", SPACE)
        if text[0] != SPACE and SPACE * 2 not in text:
            return text.split(SPACE)
        return [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        values, bounds = encode_texts(texts, self._words, self._cache)
        return np.split(values, bounds[1:-1])

    def token_bytes(self) -> list[bytes]:
        """What each id spells; nothing for ids that no text has."""
        return self._bytes

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids spell, without the space that encoding puts in front."""
        text = b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_documents(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, ids array<int>, decoded string), one for each row of ``docs``.

    A null or empty text has no ids and decodes to an empty text. Null and repeated keys
    are kept as they are. A pure map over the scan: no shuffle, and a lost executor costs
    only its own tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for keys, texts in text_rows(batches, key, text):
            ids = codec.encode(texts)
            decoded = [codec.decode(x.tolist()) for x in ids]
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded)], ["doc_id", "ids", "decoded"])

    return docs.select(key, text).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encode_digests(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, n_tokens, ids_sha256, decoded_sha256): digests of what ``encode_documents`` gives.

    The ids are digested as decimal numbers joined by commas, where they are made, so
    token lists are not moved between processes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        decimal = [str(i) for i in range(codec.size)]
        for keys, texts in text_rows(batches, key, text):
            rows = []
            for doc_id, ids in zip(keys, map(np.ndarray.tolist, codec.encode(texts)), strict=True):
                listed, decoded = ",".join(map(decimal.__getitem__, ids)), codec.decode(ids)
                rows.append((doc_id, len(ids), _sha256(listed), _sha256(decoded)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(key, text).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def sentencepiece_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the 32k piece model of ``TOKENIZER_DIR``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_digests(read_table(spark, data_dir, "documents"), model_file)
