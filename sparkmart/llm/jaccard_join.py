"""Similarity join of documents on word shingles, searched with signature trees.

Two documents link when the Jaccard similarity of their sets of distinct word
shingles reaches a threshold.  The result names each document's component of
links, so copies never expand into pairs.

1. Documents with equal shingle sets collapse to one representative.
2. Min-hash bands put representatives that may link into common blocks.
3. Every representative joins the family of the smallest document it shares a
   block with.  A signature tree searches each family: its nodes hold the
   OR-combined token bitmaps and the size range of the sets below, and a dual
   traversal skips node pairs whose largest possible overlap is too small.
   What remains is compared exactly.
4. Blocks that still hold several components, not all searched together, are
   searched the same way, leaf pair by leaf pair.

Families and blocks are cut into leaves of bounded size, so no task holds a
large group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.components import connected_components
from sparkmart.llm.tables import load, written
from sparkmart.llm.words import mix, shingle_sets

BAND_ROWS = 4
BITS = 4096
FAN_OUT = 8
LEAF_SHINGLES = 120_000
PAGE_BITS = 1 << 15  # of Spark's bitmap functions
MOST_BITS = 1 << 28


def bands_for(threshold: float, miss: float = 1e-5) -> int:
    """Bands needed to miss a pair at the threshold with a chance of at most ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - threshold**BAND_ROWS))


def _sketcher(width: int, bands: int):
    factors = mix(np.arange(11, 11 + bands * BAND_ROWS, dtype=np.uint64)) | np.uint64(1)
    places = mix(np.arange(900, 900 + bands * BAND_ROWS, dtype=np.uint64))

    def band_keys(tokens: np.ndarray) -> np.ndarray:
        lowest = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
        for at in range(0, len(tokens), 2048):
            lowest = np.minimum(lowest, (tokens[at: at + 2048, None] * factors).min(axis=0))
        return mix((mix(lowest) * (places | np.uint64(1))).reshape(bands, BAND_ROWS).sum(axis=1, dtype=np.uint64)
                   + np.arange(bands, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch), dtype=np.int64)
            prints = np.zeros((len(batch), 2), dtype=np.uint64)
            keys = np.zeros((len(batch), bands), dtype=np.uint64)
            for row, tokens in shingle_sets(batch.column(1), width):
                if len(tokens):
                    sizes[row] = len(tokens)
                    prints[row] = tokens.sum(dtype=np.uint64), mix(tokens).sum(dtype=np.uint64)
                    keys[row] = band_keys(tokens)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(batch) + 1, dtype=np.int32) * bands), pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(prints[:, 0].view(np.int64)),
                 pa.array(prints[:, 1].view(np.int64)), lists],
                names=["doc_id", "n_shingles", "print_a", "print_b", "bands"])

    return sketch


class _Node:
    """A set, or a group of nodes: OR-combined bitmap, size range, bitmap collisions, members."""

    __slots__ = ("bits", "low", "high", "slack", "parts", "at")

    def __init__(self, bits, low, high, slack, parts=(), at=-1):
        self.bits, self.low, self.high, self.slack, self.parts, self.at = bits, low, high, slack, parts, at


def _tree(sets: list[np.ndarray]) -> _Node:
    level = []
    for at in sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0]))):
        flags = np.zeros(BITS, dtype=bool)
        flags[(sets[at] % np.uint64(BITS)).astype(np.int64)] = True
        n = len(sets[at])
        level.append(_Node(np.packbits(flags).view(np.uint64), n, n, n - int(flags.sum()), at=at))
    while len(level) > 1:
        groups = [level[i: i + FAN_OUT] for i in range(0, len(level), FAN_OUT)]
        level = [_Node(np.bitwise_or.reduce([x.bits for x in g]), min(x.low for x in g), max(x.high for x in g),
                       max(x.slack for x in g), g) for g in groups]
    return level[0]


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def tree_links(sets: list[np.ndarray], percent: int, parent: list[int]) -> None:
    """Join the groups of sets that link, by dual traversal of a signature tree.

    ``parent`` is a union-find forest over the sets; pairs already in one group
    are not compared.  A pair links when 100 * overlap >= percent * union.
    """
    root = _tree(sets)
    todo = [(root, root)]
    while todo:
        x, y = todo.pop()
        if 100 * min(x.high, y.high) < percent * max(x.low, y.low):
            continue
        if x is not y:
            most = int(np.bitwise_count(x.bits & y.bits).sum()) + min(x.slack, y.slack)
            if (100 + percent) * most < percent * (x.low + y.low):
                continue
        if x.parts and (not y.parts or x.high - x.low >= y.high - y.low or x is y):
            if x is y:
                todo.extend((a, b) for i, a in enumerate(x.parts) for b in x.parts[i:] if a is not b or a.parts)
            else:
                todo.extend((a, y) for a in x.parts)
        elif y.parts:
            todo.extend((x, b) for b in y.parts)
        elif (a := _root(parent, x.at)) != (b := _root(parent, y.at)):
            overlap = len(np.intersect1d(sets[x.at], sets[y.at], assume_unique=True))
            if 100 * overlap >= percent * (x.low + y.low - overlap):
                parent[a] = b


def _searcher(width: int, percent: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(block["text"], type=pa.large_string())
        sets = [tokens for _, tokens in shingle_sets(texts, width)]
        first: dict[int, int] = {}
        parent = [first.setdefault(c, i) for i, c in enumerate(block["component"])]
        tree_links(sets, percent, parent)
        rows = pd.DataFrame({"a": block["doc_id"], "group": [_root(parent, i) for i in range(len(parent))]})
        rows["b"] = rows.groupby("group")["a"].transform("min")
        return rows.loc[rows["a"] != rows["b"], ["a", "b"]]  # links of a group all lead to its smallest document

    return search


def _search(members: DataFrame, block: list[str], texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links found among the documents of each block; members: block columns, doc_id, component."""
    return (members.join(texts, "doc_id").groupBy(*block)
            .applyInPandas(_searcher(width, percent), "a long, b long"))


def _texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most rows whose doc_id is not among ``wanted``, a written table, so that few are shuffled.

    The ids set bits in a bitmap of ``MOST_BITS`` at most, which every scan task
    can hold.  A join still has to leave out the few rows that share a bit.
    """
    bits = min(MOST_BITS, max(PAGE_BITS, 1 << (32 * wanted.count()).bit_length()))

    def placed(df: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
        return df.withColumn("page", F.floor(place / PAGE_BITS)).withColumn("bit", place % PAGE_BITS)

    pages = written(placed(wanted.select("doc_id")).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bitmap")), "bitmap")
    byte = F.conv(F.hex(F.substring(F.col("bitmap"), (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (placed(texts).join(F.broadcast(pages), "page")
            .where(F.floor(byte / F.pow(F.lit(2), F.col("bit") % 8)) % 2 == 1).select(*texts.columns))


def _leaf(size: str) -> F.Column:
    """Leaf of a document in a group of ``size`` shingles."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(size) / LEAF_SHINGLES))


def shingle_components(docs: DataFrame, width: int = 5, percent: int = 80,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``percent`` is the similarity that links, in hundredths.  Null texts count
    as empty; texts without words link with nothing and are their own
    component.  Rows without a key are left out.  Rows that share a key count
    as one document each time: they get one row each and the same component.
    """
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    bands = bands_for(percent / 100)
    sketches = written(source.mapInArrow(
        _sketcher(width, bands), "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"), "sketches")
    equal = ["n_shingles", "print_a", "print_b"]
    groups = sketches.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("head"), F.first("bands").alias("bands"))
    heads = written(groups, "heads")

    banded = heads.select(F.col("head").alias("doc_id"), "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("family"), F.count("*").alias("n")).where("n > 1")
    families = (banded.join(shared, "band").groupBy("doc_id", "n_shingles").agg(F.min("family").alias("family")))
    families = written(families, "families")
    sizes = families.groupBy("family").agg(F.sum("n_shingles").alias("total")).withColumn(
        "leaves", F.ceil(F.col("total") / LEAF_SHINGLES))
    placed = written(families.join(sizes, "family").select("doc_id", "n_shingles", "family", _leaf("total").alias("leaf")), "placed")
    centres = sizes.select(F.col("family").alias("doc_id"), "family", F.explode(F.sequence(F.lit(0), F.col("leaves") - 1)).alias("leaf"))
    members = (placed.select("doc_id", "family", "leaf").unionByName(centres).distinct()
               .withColumn("component", F.col("doc_id")))
    links = written(_search(members, ["family", "leaf"], _texts_of(source, placed), width, percent), "links")
    joined = connected_components(links, "a", "b")

    current = (placed.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    open_rows = banded.join(current.drop("n_shingles"), "doc_id")
    open_blocks = (open_rows.groupBy("band")
                   .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                        F.min(F.struct("family", "leaf")).alias("first"), F.max(F.struct("family", "leaf")).alias("last"),
                        F.sum("n_shingles").alias("total"), F.count("*").alias("n"),
                        F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"))
                   .where("low < high and first != last")
                   .groupBy("n", "who", "total").agg(F.min("band").alias("band")))
    rows = written(open_rows.join(open_blocks.select("band", "total"), "band")
                   .select("band", "doc_id", "component", "n_shingles", _leaf("total").alias("part")), "open")
    nodes = rows.groupBy("band", "part").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    other = nodes.select("band", *[F.col(c).alias(f"other_{c}") for c in ("part", "low", "high", "least", "most")])
    pairs = (nodes.join(other, "band").where("part <= other_part")
             .where("least(low, other_low) < greatest(high, other_high)")
             .where(f"100 * least(most, other_most) >= {percent} * greatest(least, other_least)")
             .select("band", "part", "other_part"))
    sides = pairs.select("band", "part", F.col("part").alias("i"), F.col("other_part").alias("j")).unionAll(
        pairs.select("band", "other_part", "part", "other_part")).distinct()
    late = _search(rows.join(sides, ["band", "part"]).select("band", "i", "j", "doc_id", "component"),
                   ["band", "i", "j"], _texts_of(source, rows), width, percent)
    final = connected_components(links.unionAll(late), "a", "b")

    named = (heads.drop("bands").join(final.withColumnRenamed("node", "head"), "head", "left")
             .select(*equal, F.coalesce("component", "head").alias("component_id")))
    return (sketches.drop("bands").join(named, equal, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies among all documents: four-word shingles, similarity of 0.85 or more."""
    return shingle_components(load(spark, data_dir, "documents"), width=4, percent=85)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document of each group of near-copies (five words, 0.8).

    The smallest doc_id stays.  Rows without a doc_id stay.  Rows that share a
    doc_id stay or go together.
    """
    found = shingle_components(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(found, docs["doc_id"] == found["_copy"], "left_anti")
