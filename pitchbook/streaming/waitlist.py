"""Who moved up from the waiting list after a cancellation, told once a match is over."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.functions.timecols import epoch_micros
from pitchbook.sources.sinks import default_output
from pitchbook.sources.tables import read_table
from pitchbook.streaming.jobs import drain, stream_table

#: One match: its places, and the different sign-ups and cancellations so far (microseconds, whether it cancels, player).
STATE_SCHEMA = "places int, at array<bigint>, cancels array<boolean>, player array<bigint>"
MOVE_SCHEMA = "match_id bigint, player_id bigint, signed_at bigint, moved_at bigint"
#: The clock of a stream whose input has ended.
END_OF_INPUT = datetime(9000, 1, 1)
SETTINGS = {
    # The later of two clocks counts: that of the events, which also closes matches without events of their own.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


def moves(events: Iterable[tuple[int, bool, int]], places: int) -> Iterator[tuple[int, int, int]]:
    """Player, time of sign-up and time of the move of everyone who waited and then got a place.

    Events are a time, whether it cancels, and a player; equal ones count once.
    """
    playing: set[int] = set()
    waiting: dict[int, int] = {}
    for at, cancels, player in sorted(set(events)):
        if not cancels:
            if player in playing or player in waiting:
                continue
            if len(playing) < places:
                playing.add(player)
            else:
                waiting[player] = at
        elif player in playing:
            playing.remove(player)
            if waiting:
                first = next(iter(waiting))
                playing.add(first)
                yield first, waiting.pop(first), at
        else:
            waiting.pop(player, None)


def match_moves(key, batches, state):
    """Remember a match's events until it is over, then tell its moves and forget it."""
    places, *known = state.get if state.exists else (0, [], [], [])
    if state.hasTimedOut:
        state.remove()
        found = [(key[0], *move) for move in moves(zip(*known), places)]
        yield pd.DataFrame(found, columns=["match_id", "player_id", "signed_at", "moved_at"], dtype="int64")
        return
    events = set(zip(*known))
    for rows in batches:
        places, over = int(rows["places"].iloc[0]), int(rows["over"].iloc[0])
        events.update(zip(rows["at"].tolist(), rows["cancels"].tolist(), rows["player_id"].tolist()))
    state.update((places, *map(list, zip(*events))))
    state.setTimeoutTimestamp(over)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with ``values`` set, and as before afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stream_waitlist_moves(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    sources: dict[str, str] | None = None,
    files_per_batch: int = 1,
    input_ends: bool = True,
) -> DataFrame:
    """Tell which waiting players got a place after a cancellation: ``match_id, player_id, signed_at, moved_at``.

    Sign-ups and cancellations may arrive in any order and more than once, so
    a match's events are kept in Spark's state until it is over: when an event
    dated more than 30 days after its start has arrived.  Then a timer tells its moves
    once and drops its state; events that come later are ignored.  With
    ``input_ends`` all matches close after the last event; without it the next
    run goes on from the checkpoint.

    ``sources`` may name the folders that receive new files of
    ``matches_players`` and ``cancellations``.
    """
    out = out or default_output(spark, "stream_waitlist_moves", root)
    sources = sources or {}
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), F.col("max_players").cast("int").alias("places"))
    matches = read_table(spark, root, "match_offer").drop("places").join(stadiums, "stadium_id").select(
        F.col("id").alias("match_id"), epoch_micros("start_time").alias("starts"), "places"
    )

    def events(name: str, at: str, cancels: bool) -> DataFrame:
        stream = stream_table(spark, root, name, sources.get(name), files_per_batch)
        return stream.select("match_id", "player_id", epoch_micros(at).alias("at"), F.lit(cancels).alias("cancels"))

    # An empty table until the input ends; then it holds one event of no match, dated after all others.
    bell = f"{out}/_end_of_input"
    closing = "match_id bigint, player_id bigint, at bigint, cancels boolean"
    spark.createDataFrame([], closing).write.mode("append").parquet(bell)
    ends = spark.readStream.schema(closing).parquet(bell)
    both = events("matches_players", "signed_at", False).unionByName(events("cancellations", "cancelled_at", True)).unionByName(ends)
    clocked = both.withColumn("clock", F.timestamp_micros("at")).withWatermark("clock", "30 days")
    # An event is late once its match is over, however old it is, so its own time here is the match's start.
    dated = clocked.join(matches, "match_id").where("at <= starts").select(
        "match_id", "player_id", "at", "cancels", "places", F.timestamp_micros(F.col("starts") + 1000).alias("own"),
        F.floor(F.col("starts") / 1000).alias("over"),
    ).withWatermark("own", "1000000 days")
    found = dated.groupBy("match_id").applyInPandasWithState(match_moves, MOVE_SCHEMA, STATE_SCHEMA, "append", "EventTimeTimeout")
    times = [F.timestamp_micros(c).cast("timestamp_ntz").alias(c) for c in ("signed_at", "moved_at")]
    with settings(spark, SETTINGS | {"spark.sql.session.timeZone": "UTC"}):

        def run() -> None:
            told = found.select("match_id", "player_id", *times)
            drain(told.writeStream.format("parquet").outputMode("append").option("path", f"{out}/moves"), f"{out}/_checkpoints/moves")

        run()
        if input_ends:
            last = spark.createDataFrame([(-1, -1, int((END_OF_INPUT - datetime(1970, 1, 1)).total_seconds()) * 10**6, False)], closing)
            # The first event sets the clock, by which the micro-batch of the second closes all matches.
            for _ in range(2):
                last.coalesce(1).write.mode("append").parquet(bell)
                run()
    return spark.read.schema("match_id bigint, player_id bigint, signed_at timestamp_ntz, moved_at timestamp_ntz").parquet(f"{out}/moves")
