"""Secrets in texts: credential assignments, access keys, hexadecimal keys and strong passwords.

Three patterns find the usual shapes.  Whole values that stand in any credential
context (``password``, ``db_token``, ``pwd``, ``auth`` and the like), symbols
included, are judged by what it would cost to guess them: the cheapest way to cut the value into common words,
dates, repeats, keyboard walks and brute-force spans, as password crackers do.
Values that cost ``STRONG`` powers of ten or more guesses count as secrets.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import load
from sparkmart.llm.words import byte_slices

STRONG = 10.0
KINDS = ("assign", "access", "hex", "guess")

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)" + _VALUE, re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key|(?<![A-Za-z])(?:pwd|pass|passphrase|passcode|credentials?|auth|bearer|private_?key|access_?key|login))"""
    r"""["']?\x20*[:=]\x20*(?:"([^\s"]{6,})"|'([^\s']{6,})'|["']?([^\s"'<>]{6,}))""",
    re.IGNORECASE | re.ASCII)
_CONTEXT_WORDS = (*_ASSIGN_WORDS, "pwd", "pass", "credential", "auth", "bearer", "private", "access", "login")

#: Words that guessers try first, most frequent first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "letmein", "welcome", "monkey", "dragon", "master", "login", "princess", "football",
    "shadow", "sunshine", "iloveyou", "baseball", "superman", "batman", "trustno", "hello", "freedom", "whatever", "ninja",
    "secret", "summer", "winter", "spring", "autumn", "flower", "hunter", "tiger", "soccer", "hockey", "killer", "george",
    "charlie", "michael", "jordan", "thomas", "robert", "daniel", "andrew", "jessica", "ashley", "pepper", "ginger", "cookie",
    "cheese", "banana", "orange", "purple", "silver", "golden", "matrix", "server", "system", "access", "changeme", "default",
    "guest", "root", "user", "test", "demo", "pass", "love", "angel", "computer", "internet", "example", "token", "home",
)
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {a + b for row in _ROWS for a, b in zip(row + row[::-1], (row + row[::-1])[1:]) if a != b}
_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_PLAIN = str.maketrans("@4301$57", "aaeoisst")


def _runs(flags: list[bool]) -> list[int]:
    """How many flags in a row are set from each position on, the end included."""
    out = [0] * (len(flags) + 1)
    for i in range(len(flags) - 1, -1, -1):
        out[i] = out[i + 1] + 1 if flags[i] else 0
    return out


def guess_cost(value: str, ranks: dict[str, int] | None = None) -> float:
    """Powers of ten of guesses that ``value`` costs, by its cheapest segmentation.

    ``best[i]`` is the cost of the first i characters; every span that a
    pattern explains offers a way to reach its end from its start.
    """
    ranks = ranks or {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
    low = value.lower()
    plain = low.translate(_PLAIN)
    letters = math.log10(10 * any(c.isdigit() for c in value) + 26 * any(c.islower() for c in value)
                         + 26 * any(c.isupper() for c in value) + 33 * any(not c.isalnum() for c in value) or 10)
    n, longest = len(value), max(map(len, ranks), default=0)
    spans: dict[int, list[tuple[int, float]]] = {}
    walks = _runs([low[i: i + 2] in _STEPS for i in range(n - 1)])
    repeats = {size: _runs([value[i] == value[i + size] for i in range(n - size)]) for size in range(1, min(8, n // 2) + 1)}
    for m in (m for at in range(n) if (m := _DATE.match(value, at))):
        spans.setdefault(m.start(), []).append((m.end(), math.log10(365 * 120 if len(m[0]) > 4 else 120)))
    for at in range(n):
        for end in range(at + 3, min(n, at + longest) + 1):
            word = low[at:end]
            rank = ranks.get(word) or ranks.get(plain[at:end])
            if rank:
                changed = (value[at:end] != word) + (word not in ranks)
                spans.setdefault(at, []).append((end, math.log10(rank + 1) + changed * math.log10(2)))
        end = at + 1 + walks[at]
        if end - at >= 3:
            spans.setdefault(at, []).append((end, math.log10(47 * 2 * (end - at))))
        for size in range(1, min(8, (n - at) // 2) + 1):
            times = 1 + repeats[size][at] // size
            if times * size >= 3 and times > 1:
                spans.setdefault(at, []).append((at + times * size, size * letters + math.log10(times)))
    best = [0.0] + [math.inf] * n
    for at in range(n):
        best[at + 1] = min(best[at + 1], best[at] + letters)
        for end, cost in spans.get(at, ()):
            best[end] = min(best[end], best[at] + cost)
    return best[n]


def _hex_rows(column: pa.Array) -> set[int]:
    """Rows that may hold 24 hexadecimal digits in a row."""
    digit = np.zeros(256, dtype=bool)
    digit[list(b"0123456789abcdef")] = True
    rows: set[int] = set()
    for first, bounds, data in byte_slices(column):
        other = np.concatenate([[-1], np.flatnonzero(~digit[data]), [len(data)]])
        long = np.flatnonzero(np.diff(other) > 24)
        for a, b in zip(other[long] + 1, other[long + 1] - 1):
            rows.update(range(first + int(np.searchsorted(bounds[1:], a, side="right")),
                              first + int(np.searchsorted(bounds[1:], b, side="right")) + 1))
    return rows


def secret_spans(text: str, may_hold_hex: bool = True) -> list[tuple[int, int, int, float]]:
    """(start, kind number, end, guess cost) of every secret, in order; the cost is 0 where it is not asked for."""
    low = text.lower()
    found = []
    if any(w in low for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), guess_cost(m[2])) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), 0.0) for m in _ACCESS.finditer(text)]
    if may_hold_hex:
        found += [(m.start(), 2, m.end(), 0.0) for m in _HEX.finditer(text)]
    if any(w in low for w in _CONTEXT_WORDS):
        found += [(m.start(m.lastindex), 3, m.end(m.lastindex), cost) for m in _CONTEXT.finditer(text)
                  if (cost := guess_cost(m[m.lastindex])) >= STRONG]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses_log10", pa.float64())]))
    for batch in batches:
        hexes = _hex_rows(batch.column(1))
        out = []
        for at in range(0, len(batch), 64):
            for row, text in enumerate(batch.column(1).slice(at, 64).to_pylist(), at):
                out.append([{"kind": KINDS[k], "start": a, "end": b, "guesses_log10": c}
                            for a, k, b, c in secret_spans(text or "", row in hexes)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, type=spans)], names=["doc_id", "secrets"])


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, secrets): the spans of every text, as code points with an exclusive end.

    A null text has no spans.  Rows are judged one by one, repeated rows too.
    """
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _scan, "doc_id long, secrets array<struct<kind string, start long, end long, guesses_log10 double>>")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, digest of the pattern spans, all spans, highest guess cost."""
    def joined(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(load(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), count("guess"),
        F.array_max(F.transform("secrets", lambda s: s["guesses_log10"])).alias("max_guesses_log10"))
