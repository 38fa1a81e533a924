"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: how often its documents should appear on
average so that the mix has the wanted weights.  Every document draws its own
number of copies from a Poisson distribution with that mean; the draw inverts
the distribution at a number hashed from the document's key and text, so it
needs no coordination between tasks and comes out the same whenever it is
repeated.  Only rows that are equal in both draw by their place in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.llm.sharding import record_bytes
from pitchbook.llm.tables import read_texts
from pitchbook.sources.sinks import stored

#: Larger means are drawn as a sum of Poisson numbers of at most this mean.
LARGEST_MEAN = 16.0

#: With more sources than this, their rates reach the records by a shuffled join.
BROADCAST_SOURCES = 50_000


def unit_hash(*keys: Column) -> Column:
    """A number from 0 up to but not including 1 that depends on ``keys`` only."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """The distribution function of Poisson(``mean``) at 0, 1, 2... until it stays the same; ``mean`` up to 16."""
    terms = F.sequence(F.lit(1), F.lit(90))
    first = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        term = state.term * mean / k
        return F.struct(term.alias("term"), F.concat(state.sums, F.array(F.element_at(state.sums, -1) + term)).alias("sums"))

    return F.array_distinct(F.aggregate(terms, first, add, lambda state: state.sums))


def repetition_rates(
    records: DataFrame, source: str, size: Column, weights: DataFrame | None, epochs: float, flatten: float
) -> DataFrame:
    """One row per source: ``source_key``, ``rate`` (mean copies of its records), ``steps`` and ``draws``.

    The mix is meant to hold ``epochs`` times the bytes of ``records``.
    ``weights`` gives each source's wanted part (columns ``source`` and
    ``weight``, in any unit; sources without a row get none).  Without it, a
    source's part is in proportion to its bytes to the power ``flatten``: 1
    keeps the natural mix, 0 makes all sources equal.
    """
    totals = stored(
        records.groupBy(F.col(source).alias("source_key")).agg(F.sum(size).cast("double").alias("n_bytes")), "source-sizes"
    )
    if weights is None:
        wanted = totals.withColumn("weight", F.pow("n_bytes", F.lit(flatten)))
    else:
        given = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double"))
        wanted = totals.join(given, F.col("source_key").eqNullSafe(F.col("_s")), "left").drop("_s").fillna(0.0, ["weight"])
    every = wanted.agg(F.sum("n_bytes").alias("n_bytes"), F.sum("weight").alias("weight"), F.count("*").alias("n")).first()
    per_weight = epochs * every.n_bytes / every.weight if every.weight else 0.0
    rates = wanted.select("source_key", (F.lit(per_weight) * F.col("weight") / F.col("n_bytes")).alias("rate"))
    rates = rates.withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int"))
    rates = rates.withColumn("steps", poisson_steps(F.col("rate") / F.col("draws")))
    return F.broadcast(rates) if every.n <= BROADCAST_SOURCES else rates


def copies(key: Column, steps: Column, draws: Column, seed: int) -> Column:
    """How often the record ``key`` appears: ``draws`` Poisson numbers with the distribution ``steps``, added up."""
    def draw(total: Column, i: Column) -> Column:
        u = unit_hash(key, F.lit(seed), i)
        return total + F.size(F.filter(steps, lambda below: below <= u))

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), draw)


def with_draw_keys(records: DataFrame, key: str, text: str) -> DataFrame:
    """``records`` as column ``_row``, with a number ``_draw`` that no two rows share but by chance.

    It is a hash of key and text, and for rows that have these in common with
    another one also of the row's place in ``records``.
    """
    same = F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"), F.col(f"`{key}`").isNull())
    repeated = records.select(same.alias("_same")).groupBy("_same").count().where("count > 1")
    repeated = stored(repeated.select("_same", F.lit(True).alias("_repeated")), "repeated-records")
    rows = records.select(
        F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("_row"),
        same.alias("_same"),
        F.monotonically_increasing_id().alias("_place"),
    )
    own = F.when(F.col("_repeated"), F.xxhash64("_same", "_place")).otherwise(F.col("_same"))
    return rows.join(repeated, "_same", "left").select("_row", own.alias("_draw"))


def mix_sources(
    records: DataFrame,
    key: str,
    source: str,
    text: str,
    weights: DataFrame | None = None,
    epochs: float = 1.0,
    flatten: float = 0.5,
    seed: int = 7,
) -> DataFrame:
    """``records`` with each row repeated by its draw, in a random order over all partitions.

    Rows keep all their columns; a row that draws 0 is left out of this mix.
    Rows without a source form a source of their own.  Every row draws for
    itself, also if its key is null or repeated.  The order follows a hash of
    row and copy: copies of one document and rows of one source end up spread
    over the whole output.
    """
    rates = repetition_rates(records, source, record_bytes(F.col(text)), weights, epochs, flatten)
    names = records.columns
    one = with_draw_keys(records, key, text).join(rates, F.col(f"_row.`{source}`").eqNullSafe(F.col("source_key")))
    n = copies(F.col("_draw"), F.col("steps"), F.col("draws"), seed)
    drawn = one.select("_row", "_draw", n.alias("_n")).where("_n > 0")
    each = drawn.select("_row", "_draw", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    order = F.xxhash64(F.col("_draw"), F.col("_copy"), F.lit(seed + 1))
    shuffled = each.select("_row", order.alias("_order")).repartition("_order").sortWithinPartitions("_order")
    return shuffled.select(*[F.col(f"_row.`{c}`").alias(c) for c in names])


def mix_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """One epoch of all documents, with sources weighted by the square root of their bytes."""
    return mix_sources(read_texts(spark, root, "documents"), "doc_id", "source", "text")
