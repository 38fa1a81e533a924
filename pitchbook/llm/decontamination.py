"""Finding benchmark items inside training texts.

Both sides are read as lower-case words of letters and digits.  Wherever a
text shares a run of five words with an item, the window that lines up with
the item and has its length is cut out, to be compared with that item alone.
Windows and items get SimHash fingerprints; blocks of the fingerprints, met
with a bounded number of differing bits, find every pair within the wanted
radius; and the weighted overlap of their five-word shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.llm.expressions import run_hashes
from pitchbook.llm.tables import read_texts
from pitchbook.sources.sinks import stored

#: Eight blocks of eight bits.
BLOCKS = 8

#: Benchmark shingles that one pass over the texts looks for, so that their table can be broadcast.
SHINGLES_PER_PASS = 1_000_000


def shingle_hashes(text: Column, words: int) -> Column:
    """Hashes of the ``words``-word runs of ``text``, in order; none for null and for texts with fewer words.

    Words are runs of letters and digits in lower case; all else separates them.
    """
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return run_hashes(F.array_remove(parts, ""), words)


def simhash(hashes: Column) -> Column:
    """The 64-bit SimHash of an array of hashes: a bit is set if over half of them have it; repeats count."""

    def bit(state: Column, k: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, k) == 1))
        return state.bitwiseOR(F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def blocks(bits: Column) -> Column:
    """The eight bytes of a fingerprint with their places."""
    return F.array(
        *[
            F.struct(F.lit(b).alias("block"), F.shiftrightunsigned(bits, 8 * b).bitwiseAND(F.lit(255)).alias("value"))
            for b in range(BLOCKS)
        ]
    )


def weighted_overlap(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays, each value weighing as often as it occurs."""

    def times(values: Column, x: Column) -> Column:
        return F.size(F.filter(values, lambda y: y == x))

    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def similar_windows(windows: DataFrame, items: DataFrame, radius: int, similarity: float) -> DataFrame:
    """``windows`` that are alike the item they share a shingle with, with their ``similarity``.

    ``windows`` has ``entry`` (the item) and ``hashes`` (shingles) beside its
    own columns; ``items`` has ``entry`` and ``item_hashes``.  Fingerprints
    that differ in at most ``radius`` bits have a block with at most ``radius
    // 8`` differing bits: the items are filed under all such values of their
    blocks, so no pair within the radius is missed.  A pair counts at the
    first block where it meets.
    """
    few = radius // BLOCKS
    flips = [m for m in range(256) if m.bit_count() <= few]
    filed = (
        items.withColumn("item_bits", simhash(F.col("item_hashes")))
        .withColumn("b", F.explode(blocks(F.col("item_bits"))))
        .withColumn("flip", F.explode(F.array(*[F.lit(m).cast("long") for m in flips])))
        .select("entry", "item_bits", "b.block", F.col("b.value").bitwiseXOR(F.col("flip")).alias("value"))
    )
    looked = windows.withColumn("bits", simhash(F.col("hashes"))).withColumn("b", F.explode(blocks(F.col("bits"))))
    apart = F.col("bits").bitwiseXOR(F.col("item_bits"))
    first = F.array_min(F.transform(F.filter(blocks(apart), lambda b: F.bit_count(b.value) <= few), lambda b: b.block))
    near = looked.select("*", "b.block", "b.value").drop("b").join(filed, ["entry", "block", "value"]).where(
        (F.bit_count(apart) <= radius) & (first == F.col("block"))
    )
    alike = near.select(*windows.columns).join(items, "entry").withColumn(
        "similarity", weighted_overlap(F.col("hashes"), F.col("item_hashes"))
    )
    return alike.where(F.col("similarity") >= similarity).drop("item_hashes", "hashes")


def benchmark_matches(
    records: DataFrame,
    key: str,
    text: str,
    benchmark: DataFrame,
    item: str,
    item_text: str,
    words: int = 5,
    radius: int = 23,
    similarity: float = 0.8,
) -> DataFrame:
    """Places where a text holds a benchmark item: ``key``, ``item``, ``first_word``, ``similarity``.

    One row per text, item and place, the place counted in words from 1; it is
    0 or less if the item's beginning is missing at the start of the text.
    ``similarity`` is the weighted overlap of the ``words``-word shingles of
    the item and of the equally long window.  Items and texts with fewer than
    ``words`` words, and null ones, have no shingles and match nothing; equal
    items all match.  Texts are read whole, in one pass for each million
    shingles of the benchmark.
    """
    known = benchmark.select(F.col(item).alias("item"), shingle_hashes(F.col(item_text), words).alias("item_hashes"))
    known = stored(known.where(F.size("item_hashes") > 0).withColumn("entry", F.xxhash64("item_hashes")), "benchmark-shingles")
    # Equal items are searched for once.
    entries = known.select("entry", "item_hashes").dropDuplicates(["entry"])
    n_shingles = entries.agg(F.sum(F.size("item_hashes"))).first()[0] or 0
    passes = -(-n_shingles // SHINGLES_PER_PASS) or 1
    places = entries.select("entry", F.posexplode("item_hashes").alias("offset", "h"), F.size("item_hashes").alias("length"))
    texts = records.select(F.col(key).alias("_key"), shingle_hashes(F.col(text), words).alias("_all"))
    # The outer form keeps Spark from hashing each text once more to filter out those without shingles.
    each = texts.select("_key", "_all", F.posexplode_outer("_all").alias("at", "h"))
    found = None
    for k in range(passes):
        part = places.where(F.pmod("h", F.lit(passes)) == k)
        # A pass looks for about SHINGLES_PER_PASS shingles, whatever the benchmark's size.
        hits = each.join(F.broadcast(part), "h")
        first = F.col("at") - F.col("offset")
        lined = hits.select(
            "_key", "entry",
            (first + 1).alias("first_word"),
            F.slice("_all", F.greatest(first, F.lit(0)) + 1, F.col("length") + F.least(first, F.lit(0))).alias("hashes"),
        ).distinct()
        found = lined if found is None else found.unionByName(lined)
    windows = stored(found.distinct() if passes > 1 else found, "benchmark-windows")
    matches = similar_windows(windows, entries, radius, similarity).join(known.select("entry", "item"), "entry")
    return matches.select(F.col("_key").alias(key), "item", "first_word", "similarity")


def benchmark_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and their similarity."""
    found = benchmark_matches(
        read_texts(spark, root, "documents"), "doc_id", "text", read_texts(spark, root, "benchmark"), "item_id", "text"
    )
    return found.withColumnRenamed("item", "item_id")
