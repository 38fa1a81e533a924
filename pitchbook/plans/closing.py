"""Deletes along the declared keys, as when a stadium closes."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.sources.sinks import default_output, stored, write_table
from pitchbook.sources.tables import FOREIGN_KEYS, TABLES, read_table

Reader = Callable[[str], DataFrame]


def _naming(read: Reader, table: str, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` is one of ``ids`` (column ``id``)."""
    return read(table).join(ids.select(F.col("id").alias(column)), column, "left_semi")


def deletable(read: Reader, parent: str, ids: DataFrame) -> DataFrame:
    """Those of ``ids`` whose rows of ``parent`` can be deleted.

    A row stays if a key without cascade names it, or if a row that would go
    with it has to stay.  The walk follows the keys level by level, so it takes
    as many joins as there are keys below ``parent``.
    """
    free = ids
    for key in FOREIGN_KEYS:
        if key.parent != parent:
            continue
        children = _naming(read, key.table, key.column, ids)
        if key.cascades:
            if not any(k.parent == key.table for k in FOREIGN_KEYS):
                continue
            free_children = deletable(read, key.table, children.select("id"))
            children = children.join(free_children, "id", "left_anti")
        free = free.join(children.select(F.col(key.column).alias("id")), "id", "left_anti")
    return free


def deleted_with(parent: str, ids: DataFrame, read: Reader) -> list[tuple[str, str, DataFrame]]:
    """What goes when ``ids`` of ``parent`` are deleted: tables, columns and the ids that doom the rows naming them there."""
    gone = [(parent, "id", ids)]
    for key in FOREIGN_KEYS:
        if key.parent == parent and key.cascades:
            if any(k.parent == key.table for k in FOREIGN_KEYS):
                gone += deleted_with(key.table, _naming(read, key.table, key.column, ids).select("id"), read)
            else:
                gone.append((key.table, key.column, ids))
    return gone


def close_stadiums(spark: SparkSession, root: str, out: str | None = None, stadiums: Iterable[int] = (1,)) -> DataFrame:
    """Close ``stadiums``, and tell for every stadium what closing it alone deletes.

    Closing deletes the stadium's price bands and all matches that nothing
    holds back, with their sign-ups and cancellations; then the stadium, if no
    match is left.  A match named by media stays with all that belongs to it.
    The next state of every table concerned is written to ``out``.
    """
    out = out or default_output(spark, "close_stadiums", root)
    tables: dict[str, DataFrame] = {}

    def read(name: str) -> DataFrame:
        return tables.setdefault(name, read_table(spark, root, name))

    matches = read("match_offer").select("id", "stadium_id").where("stadium_id IS NOT NULL")
    free = stored(deletable(read, "match_offer", matches.select("id")), "free_matches")

    chosen = spark.createDataFrame([(int(s),) for s in stadiums], "id bigint")
    closed_matches = _naming(read, "match_offer", "stadium_id", chosen).select("id").join(free, "id", "left_semi")
    gone = [("tariffs", "stadium_id", chosen), ("stadiums", "id", deletable(read, "stadiums", chosen))]
    for table, column, ids in gone + deleted_with("match_offer", closed_matches, read):
        write_table(read(table).join(ids.select(F.col("id").alias(column)), column, "left_anti").select(*TABLES[table].columns), f"{out}/{table}")

    def per_match(table: str, name: str) -> DataFrame:
        return read(table).groupBy(F.col("match_id").alias("id")).agg(F.count("*").alias(name))

    outcome = (
        matches.join(free.withColumn("free", F.lit(True)), "id", "left")
        .join(per_match("matches_players", "signups"), "id", "left")
        .join(per_match("cancellations", "cancellations"), "id", "left")
        .groupBy("stadium_id")
        .agg(
            F.count_if("free").alias("matches_deleted"),
            F.count_if(F.col("free").isNull()).alias("matches_kept"),
            F.sum(F.when(F.col("free"), F.col("signups"))).alias("signups_deleted"),
            F.sum(F.when(F.col("free"), F.col("cancellations"))).alias("cancellations_deleted"),
        )
    )
    bands = read("tariffs").groupBy("stadium_id").agg(F.count("*").alias("bands_deleted"))
    counted = read("stadiums").select(F.col("id").alias("stadium_id")).join(outcome, "stadium_id", "left").join(bands, "stadium_id", "left")
    return counted.fillna(0).select(
        "stadium_id", "matches_deleted", "matches_kept", "signups_deleted", "cancellations_deleted", "bands_deleted",
        (F.col("matches_kept") == 0).alias("closed"),
    )


CLOSE_STADIUMS_SQL = """
WITH m AS (
  SELECT id, stadium_id, id IN (SELECT match_id FROM media) AS kept,
         (SELECT count(*) FROM matches_players p WHERE p.match_id = o.id) AS signups,
         (SELECT count(*) FROM cancellations c WHERE c.match_id = o.id) AS cancelled
  FROM match_offer o)
SELECT s.id AS stadium_id, count(m.id) FILTER (NOT m.kept) AS matches_deleted, count(m.id) FILTER (m.kept) AS matches_kept,
       CAST(coalesce(sum(m.signups) FILTER (NOT m.kept), 0) AS BIGINT) AS signups_deleted,
       CAST(coalesce(sum(m.cancelled) FILTER (NOT m.kept), 0) AS BIGINT) AS cancellations_deleted,
       (SELECT count(*) FROM tariffs t WHERE t.stadium_id = s.id) AS bands_deleted,
       count(m.id) FILTER (m.kept) = 0 AS closed
FROM stadiums s LEFT JOIN m ON m.stadium_id = s.id GROUP BY s.id
"""
