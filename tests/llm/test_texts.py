"""Words, byte-pair encoding and token files against plain Python and the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from curvewise.llm import bpe, token_files, words

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"
# Made-up fragments that tokenizers treat in different ways.
FRAGMENTS = [
    "a", "b", "the ", "THE", "'s", "'", "'ll", " ", "  ", "\n", "\t", "!", "?'", "é", "ß", "日本", "́", "\x1c", "\x85", "\xa0", "12",
    "<|endoftext|>", "<|endo", "ftext|>", "<|startoftext|>", "Σ", "İ", "👍🏽", "don't", "x" * 30, "---", "²", "Ⅷ", "٣", " ", " ", "_",
]


def odd_texts(n: int, longest: int = 60) -> list[str]:
    choose = random.Random(7)
    return ["".join(choose.choices(FRAGMENTS, k=choose.randint(0, longest))) for _ in range(n)]


def library_ids(name: str):
    library = Tokenizer.from_str(bpe.read_tokenizer(name))
    return lambda text: library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(("name", "codec"), [(BYTE, bpe.ByteCodec), (WORD, bpe.WordEndCodec)])
def test_ids_are_those_of_the_library(name, codec):
    ours, library = codec(bpe.read_tokenizer(name)), library_ids(name)
    for text in odd_texts(3000):
        assert ours.encode(text).tolist() == library(text), ascii(text)


def test_joined_halves_are_the_whole():
    codec, choose = bpe.ByteCodec(bpe.read_tokenizer(BYTE)), random.Random(3)
    texts = [*odd_texts(1500), *("".join(choose.choices("abcde'", k=500)) for _ in range(100)), "a" * 777, " " * 300 + "x"]
    for text in texts:
        size = choose.choice([1, 2, 3, 7, 20, 50])
        pieces = [codec.encode(text[i : i + size]) for i in range(0, len(text), size)] or [codec.encode("")]
        assert codec.join_all(pieces).tolist() == codec.encode(text).tolist(), ascii(text)
        if len(text) > size:
            assert codec.join(codec.encode(text[:size]), codec.encode(text[size:]), tokens=1).tolist() == codec.encode(text).tolist()


def test_documents_come_back_from_their_ids(spark):
    texts = ["", None, "plain words", "plain words", "long " * 100 + "x" * 2000, "long " * 100 + "x" * 2000, "é日本 <|endoftext|> " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'old' as token_ids")
    definition = bpe.read_tokenizer(BYTE)
    rows = bpe.decode_documents(bpe.encode_documents(docs, definition, piece_chars=100), definition).orderBy("doc_id").collect()
    library = library_ids(BYTE)
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    assert [np.frombuffer(r["token_ids"], "<u4").tolist() for r in rows] == [library(t or "") for t in texts]
    assert bpe.encode_documents(docs.limit(0), definition).count() == 0


def test_round_trip_query_digests(spark, sf001):
    from curvewise.llm.queries import token_round_trip

    library = library_ids(BYTE)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in token_round_trip(spark, sf001).collect():
        text = texts.pop(row["doc_id"])
        ids = np.array(library(text), "<u4")
        assert row["n_tokens"] == len(ids) and row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert not texts


def test_wavelet_matrix_finds_and_counts():
    ids = np.random.default_rng(0).integers(0, 50, 3000)
    matrix = token_files.WaveletMatrix.of(ids, 6)
    assert (matrix.unpack() == ids).all() and [matrix[i] for i in range(0, 3000, 41)] == ids[::41].tolist()
    for value in (0, 7, 49, 50, 64):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value) == len(places) and matrix.count(value, 100, 2000) == (ids[100:2000] == value).sum()
        assert [matrix.locate(value, i) for i in range(len(places) + 1)] == [*places.tolist(), None]


def test_token_files_hold_every_document_in_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 20)
    rows = [(5, "five five"), (None, "no id"), (1, None), (3, ""), (5, "five again"), *((i, f"word {i}, and more") for i in range(10, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs, bpe.read_tokenizer(WORD), f"{scratch_dir}/files")
    got = token_files.read_token_files(spark, f"{scratch_dir}/files").orderBy("start").collect()
    library, start = library_ids(WORD), 0
    sums = {(i, zlib.crc32(np.array([*library(t or ""), 1], "<u4").tobytes())) for i, t in rows}
    assert {(r["doc_id"], r["ids_crc32"]) for r in got} == sums and len(got) == len(rows)
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    for row in got:
        assert row["start"] == start
        start += row["n_tokens"]
    token_files.write_token_files(docs.limit(0), bpe.read_tokenizer(WORD), f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_word_hashes_stand_for_words(monkeypatch):
    texts = ["", None, "  ", "a" * 9000 + " b", "x" * 120, "A b a B " * 30, "é É", "one\x0btwo three"]
    whole = words.hash_words(pa.array(texts))
    monkeypatch.setattr(words, "PIECE", 50)
    cut = words.hash_words(pa.array(texts))
    assert (whole.hashes == cut.hashes).all() and (whole.first == cut.first).all()
    known: dict[str, int] = {}
    for i, text in enumerate(texts):
        split = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = whole.hashes[whole.first[i] : whole.first[i + 1]].tolist()
        assert len(split) == len(hashes)
        assert all(known.setdefault(w, h) == h for w, h in zip(split, hashes))
    assert len(set(known.values())) == len(known)
    assert "TOKENIZER_DIR" in os.environ
