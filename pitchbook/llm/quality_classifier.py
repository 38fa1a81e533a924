"""A quality classifier: logistic regression over hashed word n-grams, learned online.

Training follows the regularised leader: each weight comes from its summed
gradients, and stays zero until they outweigh a penalty.  Texts stream through
one task, so memory holds the weights and no more than a batch of texts.
Scoring is a sparse dot product per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.llm.tables import read_texts
from pitchbook.sources.sinks import stored

BITS = 18
BIAS = 1 << BITS
PART = re.compile(r"\w+|[^\w\s]+")
SPACE = re.compile(r"\s")
CHARS_AT_ONCE = 1 << 20
#: Stands for a word that repeats the one before it.
AGAIN = (0x9E3779B1,)
WORDS_KEPT = 200_000


def word_blocks(text: str) -> Iterator[list[str]]:
    """The words of ``text`` in order, as lists of bounded size."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + CHARS_AT_ONCE)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


class Features:
    """Hashed single parts and pairs of parts of a text; a word has its letters and its signs as parts."""

    def __init__(self):
        self.known: dict[str, tuple[int, ...]] = {}

    def parts(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            found = tuple(crc32(p.encode("utf-8", "replace")) for p in PART.findall(word))
            if len(self.known) >= WORDS_KEPT:
                self.known.clear()
            if len(word) <= 64:
                self.known[word] = found
        return found

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and their values, scaled to length 1, with the bias at the end; a text without words has the bias only."""
        buckets, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        before, last = None, []
        for words in word_blocks(text or ""):
            codes = list(last)
            for word in words:
                codes += AGAIN if word == before else self.parts(word)
                before = word
            single = np.array(codes, np.uint64)
            # Pairs reach back over the end of the last block.
            pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
            both = np.concatenate([single[len(last):], pairs]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BITS)
            buckets, where = np.unique(np.concatenate([buckets, both.astype(np.int64)]), return_inverse=True)
            times = np.bincount(where, np.concatenate([times, np.ones(len(both))]))
            last = codes[-1:]
        values = times / np.sqrt((times * times).sum()) if len(times) else times
        return np.append(buckets, BIAS), np.append(values, 1.0)


@dataclass
class Leader:
    """Weights that follow the regularised leader."""

    rate: float = 1.0
    smooth: float = 1.0
    sparse: float = 0.01
    shrink: float = 0.0001

    def __post_init__(self):
        self.sums, self.squares = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(self, buckets: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[buckets]
        over = np.maximum(np.abs(sums) - self.sparse, 0) * np.sign(sums)
        return -over / ((self.smooth + np.sqrt(self.squares[buckets])) / self.rate + self.shrink)

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        """One step towards ``label``, 0 or 1."""
        weights = self.weights(buckets)
        slope = (chance(weights @ values) - label) * values
        squares = self.squares[buckets]
        self.sums[buckets] += slope - (np.sqrt(squares + slope * slope) - np.sqrt(squares)) / self.rate * weights
        self.squares[buckets] = squares + slope * slope


def chance(evidence: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(evidence, -30, 30))))


def train(examples: DataFrame, text: str, label: str, passes: int = 5) -> np.ndarray:
    """Learn from ``examples``, which the caller keeps to a bounded number, in ``passes`` passes; returns the weights.

    The order follows a hash of the text, so the result doesn't depend on how
    the rows are stored.  Rows without a label are left out.  Without examples
    every text scores 0.5.
    """

    def fit(batches):
        leader, features = Leader(), Features()
        for batch in batches:
            for value, mark in zip(batch["text"], batch["label"]):
                leader.learn(*features.of(value), mark)
        weights = leader.weights()
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"bucket": used, "weight": weights[used]})

    rounds = examples.where(F.col(label).isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("pass"),
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"),
    )
    ordered = rounds.repartition(1).sortWithinPartitions("pass", F.xxhash64("pass", "text"), "text", "label")
    learned = ordered.select("text", "label").mapInPandas(fit, "bucket int, weight double").toPandas()
    weights = np.zeros(BIAS + 1)
    weights[learned["bucket"]] = learned["weight"]
    return weights


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The chance, from 0 to 1, that each text has label 1; null and empty texts get that of a text without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for texts in batches:
            found = (features.of(value) for value in texts)
            yield pd.Series([chance(weights[buckets] @ values) for buckets, values in found], dtype="float64")

    return score(text)


def held_out(key: Column) -> Column:
    """Whether a row is kept from training, to measure quality on: a fifth of all, by the CRC-32 of its key."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` documents that have a ``quality`` and aren't held out: ``text``, ``quality``.

    The sample is drawn from the ids of the labels.  An id counts once: with
    its lowest label, and its first text in order.
    """
    marks = labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
    drawn = marks.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The limit bounds what is broadcast.
    chosen = documents.select("doc_id", "text").join(F.broadcast(stored(drawn, "quality_sample")), "doc_id")
    return chosen.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).select("text", "quality")


def document_scores_job(spark: SparkSession, root: str, rows: int = 10_000) -> DataFrame:
    """The quality score of every document, learned from at most ``rows`` labelled ones."""
    documents = read_texts(spark, root, "documents").select("doc_id", "text")
    weights = train(training_sample(documents, read_texts(spark, root, "labels"), rows), "text", "quality")
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
