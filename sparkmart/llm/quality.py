"""Reject low-quality and toxic texts with a classifier trained on weak labels.

Simple labellers vote on every text: too many capitals, symbols, separators or
exclamation marks, repeated words, insulting words, and the people who labelled
some of the texts.  None is always right.  Expectation-maximisation finds how
each votes on good and on bad texts, from the counts of vote patterns over all
texts, and so the probability that a text is bad given its votes.  Those
probabilities train a sparse linear scorer on hashed words and shares of
character classes, which then judges every text.

The scorer is fitted on at most ``SAMPLE`` texts of any kind and as many
labelled ones, the list of insulting words on the labelled ones; the
labellers' accuracies, people's included, come from all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import load
from sparkmart.llm.words import Words, distinct, words_of

SAMPLE = 5_000
SLOTS = 1 << 18
HUMAN = 0.95  # how often people's labels are right, at first
SLICE = 1 << 20  # active slots that a step of the fit takes at once
STEPS = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.6])
STEMS = (4, 5, 6, 7, 8)  # bytes
SHAPES = ("capitals", "symbols", "separators", "exclamations", "repeats")
LIMITS = np.array([0.5, 0.08, 0.15, 0.08, 0.3])  # shares from which a labeller votes against a text


def _class(characters: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(characters.encode())] = True
    return flags


_UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _class("abcdefghijklmnopqrstuvwxyz")
_SYMBOL = _class("#$%&*@^~=+<>{}[]\\`")


def shapes_of(w: Words) -> np.ndarray:
    """Shares of each text: capitals of letters, symbols of bytes, lone separators, shouts and repeats of words."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[w.bounds[1:]] - sums[w.bounds[:-1]]

    words = np.bincount(w.row, minlength=w.rows)
    one = w.end - w.start == 1
    lone = one & np.isin(w.data[w.start], list(b"|/-_*>"))
    shout = w.data[w.end - 1] == ord("!")
    again = np.zeros(len(w.hash), dtype=bool)
    again[1:] = (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])
    again[2:] |= (w.hash[2:] == w.hash[:-2]) & (w.row[2:] == w.row[:-2])
    of_words = [np.bincount(w.row[f], minlength=w.rows) / np.maximum(words, 1) for f in (lone, shout, again)]
    letters = per_text(_LETTER[w.raw])
    return np.stack([per_text(_UPPER[w.raw]) / np.maximum(letters, 20),
                     per_text(_SYMBOL[w.raw]) / np.maximum(np.diff(w.bounds), 20), *of_words], axis=1)


def _shape_slots(shares: np.ndarray) -> np.ndarray:
    """Which steps each share reaches, as flags."""
    return (shares[:, :, None] >= STEPS).reshape(len(shares), -1)


def _slots(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash slot of every word and of the beginnings of longer words.

    Beginnings catch words that share a stem, whatever ending or punctuation follows.
    """
    rows, hashes = [w.row], [w.hash]
    for size in STEMS:
        longer = w.end - w.start > size
        start = w.start[longer]
        rows.append(w.row[longer])
        hashes.append(w.part_hash(start, start + size) + np.uint64(size))
    return np.concatenate(rows), ((np.concatenate(hashes) >> np.uint64(7)) % np.uint64(SLOTS)).astype(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, shares = [], []
        for w in words_of(batch.column(1)):
            rows, found = _slots(w)
            pairs = distinct(rows * SLOTS + found)
            cuts = np.searchsorted(pairs, np.arange(w.rows + 1) * SLOTS)
            slots += [(pairs[a:b] % SLOTS).astype(np.int32) for a, b in zip(cuts, cuts[1:])]
            shares.extend(shapes_of(w))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(slots, pa.list_(pa.int32())), pa.array([s.tolist() for s in shares], pa.list_(pa.float64()))],
            names=["doc_id", "slots", "shares"])


def _voter(insults: np.ndarray):
    """Votes against each text, one bit a labeller."""
    insulting = np.zeros(SLOTS, dtype=bool)
    insulting[insults] = True

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = np.zeros(len(batch), dtype=np.int64)
            for w in words_of(batch.column(1)):
                rows, slots = _slots(w)
                rude = np.bincount(rows[insulting[slots]], minlength=w.rows) > 0
                against = np.column_stack([shapes_of(w) >= LIMITS, rude])
                votes[w.first_row: w.first_row + w.rows] = against @ (1 << np.arange(against.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes)], names=["doc_id", "votes"])

    return vote


def bad_given_votes(votes: np.ndarray, human: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Probability that a text is bad for each vote pattern, by expectation-maximisation.

    ``votes`` has a row for each pattern and a column of 0 or 1 for each
    heuristic labeller.  A labeller's accuracy is how often the texts it votes
    against are bad; where it is silent it says nothing, as each knows one kind
    of fault only.  Texts against which nobody votes have a rate of their own.
    ``human`` is 1 for against, 2 for in favour, 0 for not asked; people are
    a labeller too, who starts at ``HUMAN``, which ties the two classes to
    their meaning.
    """
    def logit(p: np.ndarray) -> np.ndarray:
        return np.log(p / (1 - p))

    against = np.array([0, 1, -1])[human]
    asked, right = counts @ (human > 0), HUMAN
    says = against * logit(np.array(right))
    votes = np.column_stack([votes, ~votes.any(1)]).astype(float)
    bad = 1 / (1 + np.exp(-(says + np.where(votes[:, -1] > 0, -2.0, 1.0))))
    for _ in range(rounds):
        share = (counts @ bad + 1) / (counts.sum() + 5)
        accuracy = ((counts * bad) @ votes + 5 * share) / (counts @ votes + 5)
        right = (counts @ np.choose(human, [0 * bad, bad, 1 - bad]) + 20 * HUMAN) / (asked + 20)
        says = against * logit(right)
        bad = 1 / (1 + np.exp(-np.clip(logit(share) + votes @ (logit(accuracy) - logit(share)) + says, -50, 50)))
    return bad


def _per_slot(at: np.ndarray, slots: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows' values by active slot."""
    out = np.zeros(size)
    for a in range(0, len(at), SLICE):
        out += np.bincount(slots[a: a + SLICE], weights=values[at[a: a + SLICE]], minlength=size)
    return out


def fit_scorer(at: np.ndarray, slots: np.ndarray, targets: np.ndarray, size: int, rounds: int = 10, pick: int = 60, ridge: float = 0.3) -> np.ndarray:
    """Weights and bias (last) of a sparse logistic model; ``slots`` are active in the rows ``at``.

    Each round gives a weight to the slots that best explain what the model
    still gets wrong, if chance hardly would, and fits all weights by Newton steps.
    """
    chosen = np.zeros(0, dtype=np.int64)
    share = np.clip(targets.mean(), 0.001, 0.999)
    x, fitted = np.ones((len(targets), 1)), np.log([share / (1 - share)])  # the bias comes first
    p = np.full(len(targets), share)
    for _ in range(rounds):
        signal = np.abs(_per_slot(at, slots, targets - p, size)) / np.sqrt(_per_slot(at, slots, p * (1 - p), size) + 1)
        signal[chosen] = 0
        new = np.argsort(-signal)[:pick]
        new = new[signal[new] > 4]
        if not len(new):
            break
        place = np.full(size, -1, dtype=np.int32)
        place[new] = np.arange(len(new))
        used = np.isin(slots, new)
        more = np.zeros((len(targets), len(new)))
        more[at[used], place[slots[used]]] = 1
        chosen, x, fitted = np.append(chosen, new), np.hstack([x, more]), np.append(fitted, np.zeros(len(new)))
        penalty = np.append(1e-6, np.full(len(chosen), ridge))
        for _ in range(6):
            p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
            slope = x.T @ (p - targets) + penalty * fitted
            step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
            fitted = fitted - step * min(1, 3 / max(np.abs(step).max(), 1e-9))
            if np.abs(step).max() < 0.01:
                break
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
    weights = np.zeros(size + 1)
    weights[chosen], weights[-1] = fitted[1:], fitted[0]
    return weights


def _judge(weights: np.ndarray):
    words, shapes, bias = weights[:SLOTS], weights[SLOTS:-1], weights[-1]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.full(len(batch), bias)
            for w in words_of(batch.column(1)):
                rows, slots = _slots(w)
                active = words[slots] != 0
                pairs = distinct(rows[active] * SLOTS + slots[active])
                sums[w.first_row: w.first_row + w.rows] += (
                    np.bincount(pairs // SLOTS, weights=words[pairs % SLOTS], minlength=w.rows) + _shape_slots(shapes_of(w)) @ shapes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -50, 50))))], names=["doc_id", "bad"])

    return judge


def _insults(at: np.ndarray, slots: np.ndarray, labelled: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slots of words that toxic texts hold and other labelled texts hardly ever do."""
    count = [_per_slot(at, slots, rows.astype(float), SLOTS) for rows in (toxic, labelled & ~toxic)]
    rates = (count[0] + 0.1) / (toxic.sum() + 1), (count[1] + 0.1) / ((labelled & ~toxic).sum() + 1)
    return np.flatnonzero((count[0] >= 5) & (rates[0] > 0.03) & (rates[0] > 40 * rates[1]))


def badness(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, bad): the probability that a text is of low quality or toxic, for every row.

    ``labels`` holds doc_id, quality (0: low) and toxic (1: toxic) of some
    texts; nulls say nothing.  Null and empty texts get the score of a text
    without words.  Without labels every text gets 0.
    """
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    human = labels.where("doc_id is not null and (quality is not null or toxic is not null)").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    human = human.withColumn("human", F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(2))
    some = [d.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for d in (human, source.where("doc_id is not null"))]
    picked = F.broadcast(some[0].union(some[1]).distinct())
    sample = (source.join(picked, "doc_id", "left_semi").mapInArrow(_features, "doc_id long, slots array<int>, shares array<double>")
              .join(human, "doc_id", "left").select("slots", "shares", "toxic", F.coalesce("human", F.lit(0)).alias("human")).toArrow().combine_chunks())
    asked = sample["human"].to_numpy()
    if not asked.any():
        return source.select("doc_id", F.lit(0.0).alias("bad"))
    lists = pa.concat_arrays(sample["slots"].chunks)
    slots = lists.flatten().to_numpy().astype(np.int32)
    at = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
    shares = np.array(sample["shares"].to_pylist())
    insults = _insults(at, slots, asked > 0, np.array([t == 1 for t in sample["toxic"].to_pylist()]))
    del sample, lists

    vote_schema = "doc_id long, votes long"
    patterns = (source.mapInArrow(_voter(insults), vote_schema).join(human.select("doc_id", "human"), "doc_id", "left")
                .groupBy("votes", F.coalesce("human", F.lit(0)).alias("human")).count().toPandas())
    bits = len(SHAPES) + 1
    votes = (patterns["votes"].to_numpy()[:, None] >> np.arange(bits)) & 1
    chance = dict(zip(zip(patterns["votes"], patterns["human"]),
                      bad_given_votes(votes, patterns["human"].to_numpy(), patterns["count"].to_numpy(np.float64))))

    rude = np.zeros(len(asked), dtype=bool)
    rude[at[np.isin(slots, insults)]] = True
    own = np.column_stack([shares >= LIMITS, rude]) @ (1 << np.arange(bits))
    targets = np.array([chance[v, h] for v, h in zip(own, asked)])
    shape_at, shape = np.nonzero(_shape_slots(shares))
    at, slots = np.append(at, shape_at.astype(np.int32)), np.append(slots, (SLOTS + shape).astype(np.int32))
    weights = fit_scorer(at, slots, targets, SLOTS + len(SHAPES) * len(STEPS))
    return source.mapInArrow(_judge(weights), "doc_id long, bad double")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the classifier keeps, with the probability that it errs."""
    return badness(load(spark, data_dir, "documents"), load(spark, data_dir, "labels")).where("bad < 0.5")


def without_bad_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that the classifier rejects.

    Rows without a doc_id stay.  Rows that share a doc_id go when one of them is bad.
    """
    bad = badness(docs, load(spark, data_dir, "labels")).where("bad >= 0.5").select(F.col("doc_id").alias("_bad")).distinct()
    return docs.join(bad, docs["doc_id"] == bad["_bad"], "left_anti")
