"""Prepare a training corpus: judge quality, remove repeats and benchmark leaks, mix the sources.

Each stage reads all that the stage before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.llm.decontamination import documents_without_benchmark
from sparkmart.llm.jaccard_join import one_of_each_group
from sparkmart.llm.line_dedup import documents_without_repeated_lines
from sparkmart.llm.quality import without_bad_documents
from sparkmart.llm.source_mix import mixed_documents
from sparkmart.llm.tables import load, written

#: Name and function (spark, docs, data_dir) -> DataFrame of every stage, in order.
STAGES = [
    ("quality classifier", without_bad_documents),
    ("line dedup", documents_without_repeated_lines),
    ("near-duplicate documents", one_of_each_group),
    ("benchmark decontamination", documents_without_benchmark),
    ("source mix", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus from the ``documents`` table; every stage's result is written before the next reads it."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
