"""Which matches players hold while sign-ups and cancellations come in.

A sign-up is admitted if its match starts more than ``hours`` before or after
every match that the player holds at that moment; a cancellation counts if the
player holds the match, and frees its time.  Whether a later sign-up is admitted
depends on all of that, so the events of a player are folded in order of time.

Matches in different chains of start times (see :func:`chain_ids`) never
interact, so each chain is folded on its own.  The fold runs over sorted rows
and keeps only the matches held in the current chain, which are more than
``hours`` apart: its memory doesn't grow with a player's events.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchbook.functions.timecols import epoch_seconds
from pitchbook.operators.intervals import chain_ids

HELD, SIGNUP, CANCELLATION = 0, 1, 2
COLUMNS = ["player_id", "match_id", "at", "kind"]


def fold_holdings(h: int):
    """Keep the events that change what a player holds, of rows sorted by player, chain, time, kind and match."""

    def fold(batches):
        chain, held, starts = None, {}, []
        for rows in batches:
            changes = np.zeros(len(rows), bool)
            values = (rows[c].tolist() for c in ("player_id", "chain", "match_id", "_s", "kind"))
            for i, (player, first, match, s, kind) in enumerate(zip(*values)):
                if (player, first) != chain:
                    chain, held, starts = (player, first), {}, []
                if kind == CANCELLATION:
                    if held.get(s) == match:
                        del held[s], starts[bisect_left(starts, s)]
                        changes[i] = True
                    continue
                k = bisect_left(starts, s - h)
                if k == len(starts) or starts[k] > s + h:
                    starts.insert(k, s)
                    held[s] = match
                    changes[i] = kind == SIGNUP
            yield rows.loc[changes, COLUMNS]

    return fold


def holding_changes(
    signups: DataFrame, cancellations: DataFrame, matches: DataFrame, hours: float = 4, held: DataFrame | None = None
) -> DataFrame:
    """The sign-ups that are admitted and the cancellations that count: ``player_id, match_id, at, kind``.

    ``signups`` has ``match_id, player_id, signed_at``, ``cancellations`` has
    ``match_id, player_id, cancelled_at``, and ``matches`` has ``match_id,
    start_time``; rows of other matches change nothing.  At equal times
    sign-ups come first, then the smaller ``match_id``.  ``held`` gives the
    ``match_id, player_id`` held at the start, which must not clash.
    """
    h = int(hours * 3600)
    pair = ["player_id", "match_id"]
    events = signups.select(*pair, F.col("signed_at").alias("at"), F.lit(SIGNUP).alias("kind")).unionAll(
        cancellations.select(*pair, F.col("cancelled_at").alias("at"), F.lit(CANCELLATION).alias("kind"))
    )
    if held is not None:
        events = events.unionAll(held.select(*pair, F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(HELD).alias("kind")))
    starts = matches.select("match_id", epoch_seconds("start_time").alias("_s"))
    # A repeated row changes nothing, so copies go before the fold.
    items = events.distinct().join(starts, "match_id")
    return (
        chain_ids(items, "player_id", "_s", h)
        .repartition("player_id", "chain")
        .sortWithinPartitions("player_id", "chain", F.col("at").asc_nulls_first(), "kind", "match_id")
        .select("player_id", "chain", "match_id", "_s", "kind", "at")
        .mapInPandas(fold_holdings(h), "player_id long, match_id long, at timestamp_ntz, kind int")
    )
