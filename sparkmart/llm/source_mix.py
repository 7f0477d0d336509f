"""Mix sources to target weights with capped water-filling.

All words of the corpus are shared among the sources by weight.  No source may
exceed ``most`` times its own words; what a capped source leaves goes to the
others by weight until no target is above its cap.  The level at which this
settles is the largest of ``(words left after the first k caps) / (weight left)``
with sources in order of cap over weight, so no loop is needed.

Every document then repeats as often as its source needs: whole repetitions for
all, and one more for a seeded share of the documents.  That share is dealt
evenly along an order by size, so the words taken stay near the target even
where a few long documents hold much of a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sparkmart.llm.tables import load

WEIGHTS = (5.0, 2.0, 1.0)
BUCKETS = 256
SPACE = " \t\n\x0b\f\r"


def word_count(text: str) -> F.Column:
    """Words of a text between ASCII white space; null has none."""
    trimmed = F.btrim(F.col(text), F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources take the weights in turn, in the order of their names' code points,
    null last.  A source without words has a target of 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    caps = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))).withColumn(
        "cap", F.col("source_size") * most)
    full = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = full.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(full.rowsBetween(0, W.unboundedFollowing))
    return (caps.withColumn("level", left / weight_left)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def repetitions(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0, seed: int = 1,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(doc_id, size, source_size, target, repeats) of every row.

    The same rows and seed give the same repeats.  Null texts have no words and
    a null source is a source.  Repeated rows are dealt one by one.
    """
    drawn = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"))
    placed = (sized.withColumn("step", F.coalesce(F.floor(F.log2(F.when(F.col("size") > 0, F.col("size"))) * 8), F.lit(-1)))
              .withColumn("bucket", F.pmod(drawn, F.lit(BUCKETS))))
    place = ["source", "step", "bucket"]
    counts = placed.groupBy(*place).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    earlier = W.partitionBy("source").orderBy(F.desc("step"), "bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    targets = source_targets(counts, weights, most)
    plan = (offsets.drop("size").alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
            .select("o.source", "step", "bucket", "offset", "source_size", "target")
            .toDF("_source", "_step", "_bucket", "offset", "source_size", "target"))
    rank = F.row_number().over(W.partitionBy(*place).orderBy(drawn, "doc_id"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    part = F.col("rate") - F.floor("rate")
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1000)) / 1000
    at = F.col("offset") + F.col("rank")
    more = F.floor(at * part + start) - F.floor((at - 1) * part + start)
    return (placed.withColumn("rank", rank)
            .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("step") == F.col("_step"))
                  & (F.col("bucket") == F.col("_bucket")))
            .withColumn("rate", rate)
            .select("doc_id", "size", "source_size", "target", (F.floor("rate") + more).cast("long").alias("repeats")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, sources weighing 5, 2, 1 in turn."""
    return repetitions(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, each with how often it occurs in it (``repeats``).

    Documents that the mix takes no time are left out.  Rows that share a
    doc_id get the sum of their repeats spread evenly, rounded up.
    """
    taken = (repetitions(docs).groupBy("doc_id").agg(F.ceil(F.avg("repeats")).alias("repeats")).where("repeats > 0")
             .withColumnRenamed("doc_id", "_id"))
    return docs.drop("repeats").join(taken, docs["doc_id"].eqNullSafe(taken["_id"])).drop("_id")
