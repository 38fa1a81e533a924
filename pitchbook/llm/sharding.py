"""Sharding through fixed virtual slots.

A record's key and text are hashed into one of a few thousand slots, once and for all.
Which shard a slot belongs to is a small table that is edited when shards are
added or sizes drift; each edit is stored as a new version.  Moving a slot
moves its records together, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchbook.llm.tables import read_texts
from pitchbook.sources.sinks import ensure_checkpoint_dir, read_latest, stored, write_table

SLOTS = 4096


def virtual_slot(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, 0 to ``slots - 1``; its text spreads records whose key is null or repeats."""
    return F.pmod(F.xxhash64(key, text), F.lit(slots)).cast("int")


def record_bytes(text: Column) -> Column:
    """Bytes that ``text`` takes in a file of lines: its UTF-8 bytes and a line end; a null text is empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def slot_totals(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> DataFrame:
    """Rows and bytes of each slot that has records: ``virtual_slot``, ``n_rows``, ``n_bytes``."""
    return records.groupBy(F.col(slot).alias("virtual_slot")).agg(
        F.count("*").alias("n_rows"), F.sum(size).alias("n_bytes")
    )


def edited_map(totals: DataFrame, shards: int, slots: int = SLOTS, current: DataFrame | None = None) -> DataFrame:
    """The map ``virtual_slot``, ``shard`` for ``shards`` shards of near-equal bytes.

    ``current`` is the map in force, if any.  Each of its shards keeps its
    largest slots as long as they fit into an equal share of the bytes; the
    rest, and slots of shards that no longer exist, go one by one, largest
    first, to the shard with the fewest bytes so far.  All slots get a shard,
    also empty ones.  The work is on one row per slot, whatever the data size.
    """
    spark = totals.sparkSession
    each = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    each = each.join(totals.select("virtual_slot", "n_bytes"), "virtual_slot", "left")
    if current is None:
        each = each.withColumn("shard", F.lit(None).cast("int"))
    else:
        kept = current.where(F.col("shard") < shards).select("virtual_slot", F.col("shard").cast("int"))
        each = each.join(kept, "virtual_slot", "left")
    bytes_ = F.coalesce("n_bytes", F.lit(0)).cast("long")
    so_far = Window.partitionBy("shard").orderBy(F.desc("n_bytes"), "virtual_slot")
    each = (
        each.withColumn("n_bytes", bytes_)
        .withColumn("share", F.sum("n_bytes").over(Window.partitionBy()) / shards)
        .withColumn("held", F.sum("n_bytes").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("home", F.when(F.col("shard").isNotNull() & (F.col("held") <= F.col("share")), F.col("shard")))
    )
    # One row holds all slots: those that stay first, then the others, largest first.
    ordered = each.agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("home").isNull().alias("moves"),
                    (-F.col("n_bytes")).alias("minus"),
                    "virtual_slot",
                    F.coalesce("home", F.lit(-1)).alias("home"),
                )
            )
        ).alias("all")
    )

    def place(state: Column, slot: Column) -> Column:
        lightest = (F.array_position(state.loads, F.array_min(state.loads)) - 1).cast("int")
        shard = F.when(slot.home >= 0, slot.home).otherwise(lightest)
        loads = F.transform(state.loads, lambda x, i: F.when(i == shard, x - slot.minus).otherwise(x))
        return F.struct(loads.alias("loads"), F.concat(state.shards, F.array(shard)).alias("shards"))

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<int>").alias("shards"),
    )
    dealt = ordered.select("all", F.aggregate("all", start, place, lambda state: state.shards).alias("shards"))
    return dealt.select(F.explode(F.arrays_zip("all", "shards")).alias("x")).select(
        F.col("x.all.virtual_slot").alias("virtual_slot"), F.col("x.shards").alias("shard")
    )


def rebalance(totals: DataFrame, path: str, shards: int, slots: int = SLOTS, first: bool = False) -> DataFrame:
    """Edit the map stored at ``path`` for ``shards`` shards, store it as the next version, and return it.

    ``first`` starts a new map instead of editing one.
    """
    current = None if first else read_latest(totals.sparkSession, path)
    return write_table(edited_map(totals, shards, slots, current).coalesce(1), path)


def balanced_map(totals: DataFrame, path: str | None, shards: int, slots: int = SLOTS) -> DataFrame:
    """The map at ``path`` edited for ``totals``, or a new one if there is none yet; either way it is stored.

    Without a path a new map is kept in the session's checkpoint folder.
    """
    spark = totals.sparkSession
    if path is None:
        return rebalance(totals, slot_map_path(spark), shards, slots, first=True)
    try:
        read_latest(spark, path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return rebalance(totals, path, shards, slots, first=True)
    return rebalance(totals, path, shards, slots)


def with_shard(records: DataFrame, slot_map: DataFrame, key: str, text: str, slots: int = SLOTS) -> DataFrame:
    """``records`` with column ``shard``; a column of that name is replaced.

    The map has one small row per slot, so it is broadcast and the records
    aren't shuffled.
    """
    names = [c for c in records.columns if c != "shard"]
    here = virtual_slot(F.col(f"r.`{key}`"), F.col(f"r.`{text}`"), slots) == F.col("m.virtual_slot")
    return records.alias("r").join(F.broadcast(slot_map.alias("m")), here).select(
        *[F.col(f"r.`{c}`") for c in names], F.col("m.shard")
    )


def balanced_shards(
    records: DataFrame, key: str, text: str, shards: int, slots: int = SLOTS, slot_map: str | None = None
) -> DataFrame:
    """``records`` with column ``shard``, 0 to ``shards - 1``, so that the bytes of ``text`` are spread evenly.

    ``slot_map`` is where the map is kept from run to run, so that most
    records stay in their shard; without it, each call starts a new one.  Rows
    with equal key and text share a shard.
    """
    sizes = records.select(virtual_slot(F.col(key), F.col(text), slots).alias("virtual_slot"), record_bytes(F.col(text)).alias("size"))
    return with_shard(records, balanced_map(slot_totals(sizes), slot_map, shards, slots), key, text, slots)


def slot_map_path(spark: SparkSession) -> str:
    """Where the slot map is stored unless the caller names a place: in the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/slot-map"


def shard_documents_job(
    spark: SparkSession, root: str, shards: int = 8, slots: int = SLOTS, slot_map: str | None = None
) -> DataFrame:
    """All documents dealt to ``shards`` shards of near-equal bytes.

    ``slot`` numbers the documents of a shard from 0 without gaps, slot after
    virtual slot and by id within one.  A null text counts as empty.  A map
    kept at ``slot_map`` is edited, so that most documents stay in their shard.
    """
    text = F.col("text")
    facts = stored(
        read_texts(spark, root, "documents").select(
            "doc_id",
            record_bytes(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            virtual_slot(F.col("doc_id"), text, slots).alias("virtual_slot"),
        ),
        "document-sizes",
    )
    totals = slot_totals(facts)
    shard_of = balanced_map(totals, slot_map, shards, slots)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = shard_of.join(totals, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("start")
    )
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id")) - 1
    # One small row per virtual slot, so the broadcast is bounded.
    return facts.withColumn("place", in_slot).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("start") + F.col("place")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
