"""Byte-pair ids of whole texts against the library on the same texts uncut."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

tiktoken = pytest.importorskip("tiktoken")

from sparkmart.llm import byte_pairs


def odd_texts() -> list:
    gap = " " * (byte_pairs.BLOCK + 5)
    return [None, "", " ", "\n \n", "don't stop 12 34é 日本語  🙂🙂  x", "a" * 300_000, "one two\n\n  three. " * 20_000,
            f"start{gap}end", f"start{gap}", f"{gap}end", gap + "\n" + gap, f"x{gap}\ny{gap}z " + "w v " * 50_000, "日本語。" * 40_000, "<|endoftext|>"]


def test_ids_and_bytes_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string, data string")
    with open(path, "rb") as f:
        library = byte_pairs.Coder(f.read()).split
    encoded = byte_pairs.encoded_texts(docs, path)
    ids = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in encoded.collect()}
    assert ids == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.data).decode() for r in byte_pairs.decoded_texts(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    for r in byte_pairs.round_trips(docs, path).collect():
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(np.array(ids[r.doc_id], dtype="<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_white_space_too_long_for_the_pattern_search(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame([(1, "a" + " " * 3_000_000 + "b")], "doc_id long, text string")
    row = byte_pairs.round_trips(docs, path).first()
    assert row.decoded_sha256 == hashlib.sha256(docs.first().text.encode()).hexdigest()


def test_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert byte_pairs.round_trips(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
