"""Near-duplicate texts by SimHash, found through the bit counts of fingerprint segments.

A fingerprint of 64 bits is cut into 32 segments of two bits, and each segment
is described by how many of its bits are set.  Two fingerprints that differ in
``d`` bits have bit counts whose Manhattan distance is at most ``d``.  So near
fingerprints are neighbours in the grid of bit counts, where equal and
adjacent cells are found by an ordinary join; an exact comparison of the
fingerprints follows.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.llm.tables import read_texts
from pitchbook.operators.components import components
from pitchbook.sources.sinks import stored

SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text's ``words``-word shingles, as a signed 64-bit number.

    A-Z count as lower case and white space separates words.  A bit is set if
    it is set in over half of the shingles' hashes, repeated shingles counted
    each time.  A text with fewer words is one shingle; one without words, or
    null, has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    if len(parts) < words:
        shingles = iter([b" ".join(parts)])
    else:
        shingles = map(b" ".join, zip(*(islice(parts, k, None) for k in range(words))))
    total, ones = 0, np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    while hashes := [digest(s, SEED) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += len(hashes)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """Column version of :func:`text_fingerprint`, in Arrow batches."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def _mask(bits: int) -> Column:
    """The 64 bits ``bits`` as a signed literal."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def segment_counts(bits: Column) -> Column:
    """The number of set bits in each two-bit segment of ``bits``, packed into two bits each."""
    low = bits.bitwiseAND(_mask(0x5555555555555555))
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_mask(0x5555555555555555))
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def one_less(counts: Column, segment: int) -> Column:
    """``counts`` with one bit less in ``segment``; null if that has none."""
    one, two = 1 << 2 * segment, 2 << 2 * segment
    return F.when(counts.bitwiseAND(_mask(two)) != 0, counts.bitwiseXOR(_mask(one | two))).when(
        counts.bitwiseAND(_mask(one)) != 0, counts.bitwiseXOR(_mask(one))
    )


def near_fingerprints(prints: DataFrame, name: str, max_bits: int) -> DataFrame:
    """Pairs ``a`` > ``b`` of different values of column ``name`` that differ in at most ``max_bits`` bits.

    The segments form ``max_bits // 2 + 1`` groups.  If the bit counts of two
    fingerprints are at most ``max_bits`` apart in all, they are at most 1
    apart in some group: equal, or one of them has one bit more in a single
    segment.  So each fingerprint stands in its own cell of each group, and
    looks into the cells with one bit less in one segment.
    """
    groups = max_bits // 2 + 1
    counts = segment_counts(F.col("f"))
    cells = []
    for g in range(groups):
        segments = range(32 * g // groups, 32 * (g + 1) // groups)
        own = counts.bitwiseAND(_mask(sum(3 << 2 * k for k in segments)))
        less = F.array_compact(F.array(*[one_less(own, k) for k in segments]))
        cells.append(F.struct(F.lit(g).alias("g"), own.alias("own"), less.alias("less")))
    distinct = prints.select(F.col(name).alias("f")).where("f is not null").distinct()
    each = distinct.select("f", F.explode(F.array(*cells)).alias("c"))
    home = each.select(F.col("f").alias("a"), "c.g", F.col("c.own").alias("cell"))
    looks = each.select(
        F.col("f").alias("b"), "c.g", F.posexplode(F.concat(F.array("c.own"), "c.less")).alias("step", "cell")
    )
    # Fingerprints in the same cell meet twice, the others once.
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & ((F.col("step") > 0) | (F.col("a") > F.col("b")))
    # Spark underestimates exploded rows, so the hint keeps it from broadcasting them.
    pairs = home.alias("h").join(looks.alias("l").hint("merge"), (F.col("h.g") == F.col("l.g")) & (F.col("h.cell") == F.col("l.cell")) & near)
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicate_groups(records: DataFrame, key: str, text: str, words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``records``: ``key``, ``fingerprint`` (long) and ``component_id``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest key that a text reaches over links,
    its own included.  Equal fingerprints are compared once, however many
    texts share them.  Texts without words are linked with one another.  Null
    keys are never a ``component_id``, which is null if a group has no other.
    """
    prints = stored(
        records.select(F.col(key).alias("_key"), fingerprint(F.col(text), words).alias("fingerprint")), "fingerprints"
    )
    classes = stored(prints.groupBy("fingerprint").agg(F.min("_key").alias("least")), "fingerprint-classes")
    roots = components(near_fingerprints(classes, "fingerprint", max_bits), "a", "b")
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its group of near copies."""
    groups = near_duplicate_groups(read_texts(spark, root, "documents"), "doc_id", "text", words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
