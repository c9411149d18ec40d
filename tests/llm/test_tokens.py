import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from tessera.llm.packing import pack_documents, plan_sequences
from tessera.llm.sentencepieces import PieceCodec, encode_digests, encode_documents
from tessera.llm.token_files import read_token_files, token_checksums, write_token_files
from tessera.llm.tokenizer import ByteTokenizer, WordTokenizer
from tests.llm.odd_rows import no_documents, odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, WORDS, BYTES = (os.path.join(FOLDER, f) for f in ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"))


def odd_texts():
    """Made-up texts: spaces, marks, special tokens' strings, random letters."""
    rng = random.Random(4)
    texts = ["", " ", "  a  b ", "\n\n x\t y", "▁a ▁", "日本語 テスト😀", "ΑΣ Σας", "é ̀x", "\0 a\0b", "<|endoftext|> <s>", "don't I'VE 12 ..."]
    texts += ["ha" * 300, " " * 40 + "a", "blo animationanimation RepoRepo"]
    return texts + ["".join(rng.choice(" abcdelnorst\n'.,1Aé%") for _ in range(rng.randint(1, 200))) for _ in range(500)]


def test_piece_codec_equals_the_library():
    import sentencepiece

    library, codec, texts = sentencepiece.SentencePieceProcessor(model_file=PIECES), PieceCodec(PIECES), odd_texts()
    ids = [x.tolist() for x in codec.encode(texts)]
    assert ids == library.encode(texts)
    assert [codec.decode(x) for x in ids] == library.decode(ids)


@pytest.mark.parametrize(("kind", "file"), [(ByteTokenizer, BYTES), (WordTokenizer, WORDS)])
def test_tokenizers_equal_the_library(kind, file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(file)
    # Made-up texts with the strings of added tokens, alone and inside words.
    texts = odd_texts() + ["<|endoftext|>", "one <|endoftext|>  two", "a<|endoftext|>b <|startoftext|>é", "<|EndOfText|> <|endoftext|"]
    values, bounds = kind(file).encode(texts, 7)
    expected = [e.ids + [7] for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(values, bounds[1:-1])] == expected


def test_piece_digests_of_odd_rows(spark):
    docs = odd_documents(spark)
    full = {(r.doc_id, len(r.ids), r.decoded) for r in encode_documents(docs, PIECES).collect()}
    assert {(r.doc_id, r.text or "") for r in docs.collect()} == {(i, text) for i, _, text in full}
    digests = encode_digests(docs, PIECES).collect()
    assert len(digests) == docs.count()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {(r.doc_id, r.n_tokens, r.decoded_sha256) for r in digests} == {(i, n, sha(text)) for i, n, text in full}
    assert encode_digests(no_documents(spark), PIECES).count() == 0


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORDS)
    write_token_files(odd_documents(spark), f"{scratch}/a", WORDS, end_id=1)
    rows = sorted(read_token_files(spark, f"{scratch}/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows if r.doc_id] == sorted(r.doc_id for r in rows if r.doc_id)
    texts = {(r.doc_id, r.text or "") for r in odd_documents(spark).collect()}
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        assert any(i == r.doc_id and library.encode(t, add_special_tokens=False).ids + [1] == r.ids for i, t in texts)
        start += r.n_tokens
    checks = token_checksums(read_token_files(spark, f"{scratch}/a")).collect()
    assert {(r.start, r.ids_crc32) for r in checks} == {(r.start, zlib.crc32(np.array(r.ids, "<u4"))) for r in rows}
    write_token_files(no_documents(spark), f"{scratch}/b", WORDS, end_id=1)
    assert read_token_files(spark, f"{scratch}/b").count() == 0


def test_packing_keeps_every_id_in_few_full_sequences(spark):
    docs = odd_documents(spark)
    rows = sorted(pack_documents(docs, BYTES, 0, capacity=256, with_ids=True).collect(), key=lambda r: (r.sequence_id, r.offset))
    filled = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0) and len(r.ids) == r.length
        filled[r.sequence_id] = r.offset + r.length
        assert r.length == 256 or r.piece == 0
    assert max(filled.values()) <= 256 and set(filled) == set(range(len(filled)))
    values, bounds = ByteTokenizer(BYTES).encode([r.text or "" for r in docs.collect()], 0)
    assert sum(r.length for r in rows) == len(values)
    whole = next(np.split(values, bounds[1:-1])[i].tolist() for i, r in enumerate(docs.collect()) if r.doc_id == 7)
    assert [x for r in sorted((r for r in rows if r.doc_id == 7), key=lambda r: r.piece) for x in r.ids] == whole
    assert pack_documents(no_documents(spark), BYTES, 0).count() == 0


def test_plan_is_close_to_the_lower_bound():
    rng = np.random.default_rng(0)
    lengths, counts = np.unique(np.minimum(2048, rng.lognormal(6, 1, 20_000).astype(int) + 1), return_counts=True)
    slots = plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 2048)
    assert sorted(set(slots[:, 0])) == lengths.tolist()
    last = {}
    for length, first, sequence, _ in slots.tolist():  # the runs of one length follow each other
        last.setdefault(length, []).append((first, sequence))
    ends = max(s + counts[lengths == n][0] - f for n, runs in last.items() for f, s in runs[-1:])
    assert ends <= 1.01 * (lengths * counts).sum() / 2048 + 1
    assert plan_sequences({}, 2048).shape == (0, 4)
