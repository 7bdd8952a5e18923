"""Token ids against the public tokenizer libraries, and round trips."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from marquee.llm import byte_bpe, token_files

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "", None, " ", "Hello, world! It's 2024\n\n  done  ", "ﬁne naïve café 東京 🙂 é", "a" * 3000, "\t\r\n\x1c x y z",
    "don't DON'T ΟΔΥΣΣΕΥΣ", "<|endoftext|> x<|startoftext|>y", "0123456789" * 50, "́lone mark", "J̌ H̱, Word. word, WORD! x.y .,", "İstanbul éÉ, straße. ªº", "<|ENDOFTEXT|> END<|endoftext|>", "Dog### \"Ly.&&& rock' 'S dog'S Dog's'! X^_^ é--",
    "İ. GİTTİ, GELDİ. BU KONU İLE İLGİLİ.", "İ", "SEVGİ!",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_byte_bpe_equals_the_library_and_decodes(docs):
    ranks = byte_bpe.parse_ranks(open(RANKS, "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS).collect()
    assert {r["doc_id"]: (r["ids"], r["text"]) for r in rows} == {
        i: (library.encode_ordinary(t or ""), t or "") for i, t in enumerate(TEXTS)
    }
    assert byte_bpe.encode_texts(docs.limit(0), RANKS).count() == 0


def test_transducer_on_random_pieces():
    ranks = byte_bpe.parse_ranks(open(RANKS, "rb").read())
    library = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    transducer = byte_bpe.Transducer(ranks)
    random.seed(5)
    for _ in range(3000):
        piece = "".join(random.choices("aeinorst hlé'", k=random.randrange(1, 25)))
        assert transducer.encode(piece.encode()) == library.encode_ordinary(piece)


def test_stream_decoding_waits_for_whole_characters():
    parts = ["é".encode()[:1], "é".encode()[1:], b"\xff", "🙂".encode()[:3]]
    assert list(byte_bpe.decode_stream(parts)) == ["", "é", "�", "", "�"]


def test_word_encoder_on_random_texts():
    library = Tokenizer.from_file(WORDS)
    encode = token_files.word_encoder(open(WORDS, encoding="utf-8").read(), 1)
    random.seed(11)
    letters = ["a", "B", "é", "É", "İ", "ı", "ß", "ẞ", "Σ", "ς", "Ǆ", "ﬁ", "Ω", "\u0307", "\u0301", "東", "9", "²", "ª", "🙂", "\u200d", "\u00a0"]
    marks = [".", ",", "'", "'s", "!?", "-", "_", "…", "«"]
    for _ in range(60):
        texts = ["".join(random.choice(random.choice((letters, letters, marks, [" "]))) for _ in range(random.randrange(1, 40))) for _ in range(50)]
        expected = [np.array([*e.ids, 1], "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
        for text, found, right in zip(texts, encode([t.encode() for t in texts]), expected):
            assert found == right, text


def test_token_files_hold_what_the_library_gives(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_FILE", 500)
    monkeypatch.setattr(token_files, "TEXTS_AT_ONCE", 2)
    path = str(tmp_path / "files")
    written = token_files.write_token_files(docs.repartition(3), path, WORDS)
    rows = sorted(token_files.read_token_files(spark, path, written).collect())
    library, start = Tokenizer.from_file(WORDS), 0
    for i, (row, text) in enumerate(zip(rows, TEXTS, strict=True)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (i, start, len(ids))
        assert np.frombuffer(row["tokens"], "<u4").tolist() == ids
        start += len(ids)


def test_blocks_round_trip():
    random = np.random.default_rng(2)
    for ids in (np.array([7]), np.full(100, 3), random.integers(0, 2**32, 4096), np.append(random.integers(0, 50, 4000), [2**32 - 1, 60000])):
        packed = token_files.pack_block(ids.astype("<u4"))
        assert token_files.unpack_block(b"xx" + packed, 2).tolist() == ids.tolist()
    narrow = token_files.pack_block(np.append(np.arange(4000) % 16, [10**6]).astype("<u4"))
    assert len(narrow) < 4001 / 2 + 20  # four bits an id and one exception


def test_other_files_are_refused():
    with pytest.raises((ValueError, struct.error)):
        token_files.unpack_file(b"\0" * 64)
