"""The booking tables over a season: each run starts from the tables that the last one wrote."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.functions.timecols import ntz
from pitchbook.operators.holdings import SIGNUP, holding_changes
from pitchbook.sources.sinks import default_output, read_parts, replace_part, write_table
from pitchbook.sources.tables import TABLES, read_table

QUARTERS = (datetime(2024, 4, 2), datetime(2024, 7, 2), datetime(2024, 10, 2), datetime(2025, 1, 2))


def run_bookings(
    spark: SparkSession,
    root: str,
    out: str,
    as_of: datetime,
    last: datetime | None = None,
    hours: float = 4,
    weeks: int = 4,
) -> None:
    """Bring the booking tables under ``out`` from the run ``last`` to ``as_of``.

    Takes the sign-ups and cancellations of the snapshot ``root`` dated from
    ``last`` until before ``as_of``, sets the places of matches they change, and
    moves matches that started over ``weeks`` weeks ago to history with their
    sign-ups, unless media name them.  Without ``last`` no sign-up is stored
    yet and matches are those of the snapshot.

    Each run writes ``match_offer`` and ``matches_players`` to its own folder and
    its own part of ``match_history`` and ``archived_matches``; it never reads
    them, so repeating a run leaves the same tables.
    """
    folder = run_folder(out, as_of)
    if last is None:
        matches = read_table(spark, root, "match_offer")
        stored = spark.createDataFrame([], TABLES["matches_players"].schema)
    else:
        matches = read_table(spark, f"{run_folder(out, last)},{root}", "match_offer")
        stored = read_table(spark, f"{run_folder(out, last)},{root}", "matches_players")

    def arrived(table: str, at: str) -> DataFrame:
        since = F.lit(True) if last is None else F.col(at) >= ntz(last)
        return read_table(spark, root, table).where(since & (F.col(at) < ntz(as_of)))

    pair = ["match_id", "player_id"]
    changes = holding_changes(
        arrived("matches_players", "signed_at"),
        arrived("cancellations", "cancelled_at"),
        matches.select(F.col("id").alias("match_id"), "start_time"),
        hours,
        stored,
    )
    # What a player last did about a match tells whether the sign-up is stored.
    latest = write_table(changes.groupBy(*pair).agg(F.max(F.struct("at", "kind")).alias("last")), f"{folder}/changes")
    signups = stored.join(latest, pair, "left_anti").unionByName(
        latest.where(F.col("last.kind") == SIGNUP).select(*pair, F.col("last.at").alias("signed_at"))
    )
    touched = latest.select("match_id").distinct().withColumn("_touched", F.lit(True))
    taken = signups.join(touched, "match_id", "left_semi").groupBy("match_id").agg(F.count("*").alias("_taken"))
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "address", "max_players")
    media = read_table(spark, root, "media").where(F.col("match_id").isNotNull()).select("match_id").distinct()
    expired = F.col("start_time") < ntz(as_of - timedelta(weeks=weeks))
    free = F.col("max_players").cast("long") - F.coalesce("_taken", F.lit(0))
    now = write_table(
        matches.withColumnRenamed("id", "match_id")
        .join(touched, "match_id", "left").join(taken, "match_id", "left").join(stadiums, "stadium_id", "left")
        .join(media.withColumn("_shown", F.lit(True)), "match_id", "left")
        .select(
            F.col("match_id").alias("id"), "stadium_id", "start_time", "address",
            F.when(F.col("_touched"), free).otherwise(F.col("places").cast("long")).alias("places"),
            (expired & F.col("_shown").isNull()).alias("moves"),
        ),
        f"{folder}/matches",
    )

    moved = now.where("moves").withColumnRenamed("id", "match_id")
    names = read_table(spark, root, "players").groupBy(F.col("id").alias("player_id")).agg(
        F.first("firstname").alias("player_name")
    )
    part = f"run-{as_of:%Y-%m-%dT%H%M%S}"
    leaving = signups.join(moved, "match_id")
    replace_part(
        leaving.join(names, "player_id", "left").select(
            "match_id", F.col("start_time").alias("match_time"), F.col("address").alias("stad_addr"), "player_name", "player_id"
        ),
        f"{out}/match_history",
        part,
    )
    replace_part(
        moved.join(leaving.groupBy("match_id").agg(F.count("*").alias("signups")), "match_id", "left").select(
            "match_id", ntz(as_of).alias("archived_at"), F.coalesce("signups", F.lit(0)).alias("signups"), "places"
        ),
        f"{out}/archived_matches",
        part,
    )
    write_table(signups.join(moved, "match_id", "left_anti"), f"{folder}/matches_players")
    write_table(now.where("NOT moves").select("id", "stadium_id", "start_time", "places"), f"{folder}/match_offer")


def run_folder(out: str, as_of: datetime) -> str:
    """Where the run of ``as_of`` keeps its tables."""
    return f"{out.rstrip('/')}/runs/{as_of:%Y-%m-%dT%H%M%S}"


def booking_cycle(
    spark: SparkSession, root: str, out: str | None = None, runs: Sequence[datetime] = QUARTERS, hours: float = 4, weeks: int = 4
) -> DataFrame:
    """Keep the booking tables through ``runs``, one after the other, from a snapshot of all events.

    Returns every match with the run that moved it to history, if any, and its
    stored sign-ups and places then or at the end.
    """
    out = out or default_output(spark, "booking_cycle", root)
    last = None
    for as_of in runs:
        run_bookings(spark, root, out, as_of, last, hours, weeks)
        last = as_of
    folders = f"{run_folder(out, last)},{root}"
    signups = read_table(spark, folders, "matches_players").groupBy("match_id").agg(F.count("*").alias("signups"))
    live = read_table(spark, folders, "match_offer").withColumnRenamed("id", "match_id").join(signups, "match_id", "left")
    live = live.select(
        "match_id", F.lit(None).cast("timestamp_ntz").alias("archived_at"), F.coalesce("signups", F.lit(0)).alias("signups"), "places"
    )
    archived = read_parts(spark, f"{out}/archived_matches")
    return live.unionByName(archived.where(F.col("archived_at") <= ntz(last)).select(*live.columns))
