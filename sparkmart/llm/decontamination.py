"""Find benchmark items in documents, also with other numbers, names or units.

Texts become templates: every number, capitalised word within a sentence, and
unit after a number is replaced by a placeholder of its type.  As capitals and
title case hide which words are names, each text has a second template, all in
lower case, where names stay as they are.  Windows of template words of the
benchmark are joined by hash with those of the documents, in either template.
A window only counts when its slots are filled consistently: where the item
repeats a value, the document must repeat one too, and nowhere else.

Windows start at every word of both.  An item of fewer words than a window is
one window by itself, and only found whole.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import load, written

WINDOW = 8
LITERALS = 4  # words of a window that are no placeholders; all of them in windows of fewer words
BROADCAST_ROWS = 200_000
NUMBER, NAME, UNIT = "№", "ⓝ", "ⓤ"
UNITS = ("mm|cm|km|m|mg|kg|g|ml|l|ms|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|meters?|metres?|miles?|feet|inches|"
         "pounds?|dollars?|euros?|cents?|percent|degrees?|litres?|liters?|grams?|usd|eur")
_BREAK = r"[\s\p{Punct}]+"


def _template(text: Column, names: bool) -> Column:
    """``text`` with placeholders; without ``names``, upper and lower case make no difference."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll},;] )\p{Lu}\p{L}*", NAME) if names else F.lower(text)
    measured = F.regexp_replace(named, rf"(?<=\d ?)(?i:{UNITS})\b", f" {UNIT}")
    return F.lower(F.regexp_replace(measured, r"\d+", NUMBER))


def _spaced(text: Column) -> Column:
    """A blank between a number and its unit, so that templates and texts have the same words."""
    return F.regexp_replace(text, rf"(?<=\d)(?i:{UNITS})\b", " $0")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _BREAK), lambda w: w != "")


def _templates(text: str) -> list[Column]:
    return [_words(_template(F.col(text), names)).alias(name) for name, names in (("template", True), ("plain", False))]


def _pattern(slots: Column) -> Column:
    """Which slots hold equal values, whatever the values are."""
    return F.transform(slots, lambda s: F.array_position(slots, s))


def _slots(template: Column, words: Column) -> Column:
    """The words of a window that stand at placeholders."""
    return F.filter(F.zip_with(template, words, lambda t, w: F.when(t.isin(NUMBER, NAME, UNIT), F.lower(w))), lambda w: w.isNotNull())


def _windows(texts: DataFrame, key: str, width: Column) -> DataFrame:
    """(key, start, width, window, template, words) of all windows, in either template; ``window`` is the template's hash.

    Spark copies a window's words only where a join with a broadcast table keeps it.
    """
    both = (texts.select(key, *_templates("text"), _words(F.col("text")).alias("words"))
            .select(key, "words", F.size("template").alias("n"), F.concat("template", "plain").alias("both")))
    # the outer form keeps Spark from testing for empty arrays first, which would build every template twice
    placed = (both.select("*", F.explode_outer(F.when(F.size("both") > 0, F.sequence(F.lit(0), F.size("both") - 1))).alias("at"))
              .select("*", width.alias("width")))
    at, n = F.col("at"), F.col("n")
    start = F.when(at < n, at).otherwise(at - n)
    inside = at + F.col("width") <= F.when(at < n, n).otherwise(F.size("both"))
    template = F.slice("both", at + 1, F.col("width"))
    return placed.select(key, start.alias("start"), "width", F.when(inside, F.xxhash64(template)).alias("window"),
                         template.alias("template"), F.slice("words", start + 1, F.col("width")).alias("words"))


def _small(df: DataFrame) -> DataFrame:
    """``df``, a written table, with a broadcast hint if its rows are few enough; Spark joins larger ones by a shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def leaked_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, n_windows, same_values) for every document and benchmark item that it holds.

    ``same_values`` tells a plain copy from a re-parameterised one.  Null and
    short texts match nothing.  Rows that share a key count as one document.
    """
    items = benchmark.where("item_id is not null").select("item_id", _spaced(F.col("text")).alias("text"))
    literals = F.size(F.filter("template", lambda t: ~t.isin(NUMBER, NAME, UNIT)))
    known = written(_windows(items, "item_id", F.least(F.lit(WINDOW), F.greatest(F.lit(1), F.col("n"))))
                    .where(F.col("window").isNotNull() & (literals >= F.least(F.lit(LITERALS), F.col("width"))))
                    .select("item_id", "width", "window", _slots(F.col("template"), F.col("words")).alias("slots")).distinct(), "items")
    widths = [F.lit(r.width) for r in known.select("width").distinct().collect()] or [F.lit(WINDOW)]
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc_id"), _spaced(F.col(text)).alias("text"))
    # written, so that the comparison below doesn't become part of the join, which would then copy the words of every window
    met = written(_windows(source, "doc_id", F.explode(F.array(*widths)) if len(widths) > 1 else widths[0])
                  .join(_small(known), ["window", "width"])
                  .select("doc_id", "item_id", "start", "slots", _slots(F.col("template"), F.col("words")).alias("own")), "met")
    return (met.where(_pattern(F.col("own")) == _pattern(F.col("slots")))
            .groupBy("doc_id", "item_id").agg(
                F.countDistinct("start").alias("n_windows"), F.min(F.col("own") == F.col("slots")).alias("same_values")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    return leaked_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def documents_without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item.  Rows without a doc_id stay."""
    found = leaked_items(docs, load(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(found, docs["doc_id"] == found["_leak"], "left_anti")
