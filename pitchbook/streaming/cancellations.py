"""Places left of each match while sign-ups and cancellations stream in, in any order."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.functions.timecols import epoch_micros
from pitchbook.sources.sinks import default_output
from pitchbook.streaming.jobs import count_changes, counted, drain, places_left, stream_table

#: For one match: players with the times and number of rows of their standing sign-ups; number 0 marks a last cancellation.
STATE_SCHEMA = "player array<bigint>, at array<bigint>, n array<bigint>"


def standing_changes(key, batches, state):
    """How the number of standing sign-ups of one match changes with new events.

    A cancellation removes the player's sign-ups up to its time, also those
    that come later, so each player's last cancellation and the sign-ups after
    it are all that must be remembered.  Gives a row whenever a sign-up
    arrived, also if it doesn't stand.
    """
    known = list(zip(*state.get)) if state.exists else []
    cancelled = {player: at for player, at, n in known if not n}
    standing = Counter({(player, at): n for player, at, n in known if n})
    before, signed = standing.total(), False
    for rows in batches:
        for player, at, cancels in zip(rows["player_id"].tolist(), rows["at"].tolist(), rows["cancels"].tolist()):
            if cancels:
                cancelled[player] = max(at, cancelled.get(player, at))
            else:
                standing[player, at] += 1
                signed = True
    left = [(player, at, n) for (player, at), n in standing.items() if player not in cancelled or at > cancelled[player]]
    state.update(tuple(map(list, zip(*left, *((player, at, 0) for player, at in cancelled.items())))))
    change = sum(n for _, _, n in left) - before
    if signed or change:
        yield pd.DataFrame({"match_id": [key[0]], "change": [change]})


def stream_cancellations(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    sources: dict[str, str] | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep places left of each match current while both sign-ups and cancellations stream in.

    A cancellation removes every sign-up of its player and match that is dated
    up to its own time, whichever arrives first, so the result depends neither
    on the order of arrival nor on the micro-batches.  The state store keeps
    what stands in each match; each micro-batch publishes by how much it
    changes the matches it touches, and readers sum that up.

    ``sources`` may name the folders that receive new files of
    ``matches_players`` and ``cancellations``.  Returns ``match_id, capacity,
    signups, places_left`` of every known match with a sign-up, standing or not.
    """
    out = out or default_output(spark, "stream_cancellations", root)
    sources = sources or {}
    table = f"{out}/signup_counts"

    def events(name: str, at: str, cancels: bool) -> DataFrame:
        stream = stream_table(spark, root, name, sources.get(name), files_per_batch)
        return stream.select("match_id", "player_id", epoch_micros(at).alias("at"), F.lit(cancels).alias("cancels"))

    both = events("matches_players", "signed_at", False).unionAll(events("cancellations", "cancelled_at", True))
    changes = both.groupBy("match_id").applyInPandasWithState(
        standing_changes, "match_id bigint, change bigint", STATE_SCHEMA, "update", "NoTimeout"
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        count_changes(batch.groupBy("match_id").agg(F.sum("change").alias("signups")), table, batch_id)

    drain(changes.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoints/signup_counts")
    return places_left(spark, root, counted(spark, table))


STREAM_CANCELLATIONS_SQL = """
WITH last AS (SELECT match_id, player_id, max(cancelled_at) AS at FROM cancellations GROUP BY 1, 2),
n AS (
  SELECT mp.match_id, count(*) FILTER (last.at IS NULL OR mp.signed_at > last.at) AS signups
  FROM matches_players mp LEFT JOIN last ON last.match_id = mp.match_id AND last.player_id = mp.player_id
  GROUP BY 1)
SELECT n.match_id, CAST(s.max_players AS INTEGER) AS capacity, n.signups, s.max_players - n.signups AS places_left
FROM n JOIN match_offer m ON m.id = n.match_id LEFT JOIN stadiums s ON s.id = m.stadium_id
"""
