"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens by the vocabulary's split pattern.  New
pre-tokens of a batch are held as one ragged array of symbols; each step merges
the lowest-ranked pair of every sequence at once, until no pair is left, and
the symbols that survive are counted.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import load

PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
KEPT_PIECES = 300_000
NO_RANK = np.iinfo(np.int64).max


class Merges:
    """Merge ranks of a vocabulary file, as sorted arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocab = file["model"]["vocab"]
        self.size = max(vocab.values()) + 1
        self.special = [t["content"] for t in file["added_tokens"] if t["special"]]
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
        hidden = [b for b in range(256) if b not in shown]
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.of_byte = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols that survive in each piece."""
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        total = lengths.copy()
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        while len(symbols) > 1:
            ranks = np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), NO_RANK)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(np.append(ranks, NO_RANK), starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            going = np.repeat(lowest < NO_RANK, sizes)
            if not going.any():
                break
            hit = np.append(ranks, NO_RANK) == np.repeat(lowest, sizes)
            hit &= going
            at = np.flatnonzero(hit)
            run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]  # in a run like aaa the left pair merges first
            symbols[at] = self.made[ranks[at]]
            np.subtract.at(total, owner[at], 1)
            going[at + 1] = False
            symbols, owner = symbols[going], owner[going]
        return total


def _counter(merges: Merges):
    split = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None

    def pieces(text: str) -> tuple[list[str], int]:
        parts = split.split(text) if split else [text]
        return [p for part in parts for p in PATTERN.findall(part)], len(parts) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            sizes, tokens = [], []
            for at in range(0, len(batch), 128):
                texts = [t or "" for t in batch.column(1).slice(at, 128).to_pylist()]
                cut = [pieces(t) for t in texts]
                if len(known) > KEPT_PIECES:
                    known.clear()
                new = list({p for part, _ in cut for p in part if p not in known})
                if new:
                    known.update(zip(new, merges.count([p.encode() for p in new]).tolist()))
                sizes += [len(t.encode()) for t in texts]
                tokens += [sum(map(known.__getitem__, part)) + special for part, special in cut]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row; a null text counts as empty.

    ``vocabulary`` is the path of a tokenizer file with byte-level BPE merges.
    The driver reads it once and sends the merge table, whose size the file sets.
    """
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _counter(Merges(vocabulary)), "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context of ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(load(spark, data_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
