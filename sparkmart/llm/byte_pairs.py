"""Encode whole texts with a byte-level BPE vocabulary and decode the ids again.

The rank file and its split pattern go to the tiktoken library, which merges
each match of the pattern by itself.  Long texts are cut into blocks first, and
only where a match ends in any case: between a letter, digit or sign and white
space.  No match reaches over such a place, so the ids are those of the whole
text.  A run of white space too long for the library's pattern search is one
match, less its last character where text follows, and is merged as such.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import load

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1 << 16  # characters
_SAFE = regex.compile(r"\S(?=\s)")
_LONG_SPACE = regex.compile(r"\s{%d,}+" % BLOCK)


class Coder:
    """Encodes and decodes by a rank file's content: lines of a token in base64 and its rank."""

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        tokens = {base64.b64decode(t): int(r) for t, r in pairs}
        self.split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=tokens, special_tokens={})

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Ids of the text, block by block, as little-endian unsigned 32-bit integers."""
        for block, one_match in blocks(text):
            yield np.array((self.whole if one_match else self.split).encode_ordinary(block), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; a single id may hold part of a character only."""
        return self.split.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def coder(ranks: bytes) -> Coder:
    """One coder for all tasks of a worker."""
    return Coder(ranks)


def _cut(text: str, start: int, end: int) -> Iterator[tuple[str, bool]]:
    while end - start > BLOCK and (last := _SAFE.search(text, start + BLOCK, end)):
        yield text[start: last.end()], False
        start = last.end()
    if start < end:
        yield text[start:end], False


def blocks(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in pieces, and whether a piece is a single match of the pattern.

    Pieces end at the first safe place from ``BLOCK`` characters on.
    """
    start = 0
    for space in _LONG_SPACE.finditer(text) if len(text) > BLOCK else ():
        yield from _cut(text, start, space.start())
        start = space.end() if space.end() == len(text) else space.end() - 1
        yield text[space.start(): start], True
    yield from _cut(text, start, len(text))


def _encoder(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = coder(ranks)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [b"".join(i.tobytes() for i in codes.encode(t.as_py() or "")) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return run


def _decoder(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = coder(ranks)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [codes.decode(np.frombuffer(i.as_py() or b"", dtype="<u4")) for i in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary())], names=["doc_id", "data"])

    return run


def _digests(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = coder(ranks)
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for text in batch.column(1):
                n, ids_hash, bytes_hash = 0, hashlib.sha256(), hashlib.sha256()
                for ids in codes.encode(text.as_py() or ""):
                    n += len(ids)
                    ids_hash.update(ids.tobytes())
                    bytes_hash.update(codes.decode(ids))
                counts.append(n)
                of_ids.append(ids_hash.hexdigest())
                of_bytes.append(bytes_hash.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_bytes)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def rank_file(spark: SparkSession, path: str) -> bytes:
    """A rank file's content, read wherever Spark or this process finds it; its size is the vocabulary's."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))


def encoded_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) of every row: token ids as little-endian unsigned 32-bit integers in one binary value.

    Null texts count as empty and have no ids.  Rows that share a key keep a
    row each.  Other columns of ``docs`` are not read.
    """
    return _texts(docs, key, text).mapInArrow(_encoder(rank_file(docs.sparkSession, ranks)), "doc_id long, ids binary")


def decoded_texts(encoded: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, data) of rows (doc_id, ids): the bytes that the ids stand for, empty without ids."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(rank_file(encoded.sparkSession, ranks)), "doc_id long, data binary")


def round_trips(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row: encoded and decoded block by block.

    The hashes are those of all ids and of all decoded bytes.  Nulls, repeated
    keys and other columns are handled as in ``encoded_texts``.
    """
    return _texts(docs, key, text).mapInArrow(_digests(rank_file(docs.sparkSession, ranks)),
                                              "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document through the vocabulary for many languages and back."""
    return round_trips(load(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
