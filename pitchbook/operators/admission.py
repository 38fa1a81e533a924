"""Admit sign-ups in arrival order, refusing one that clashes with an admitted one.

A request clashes when its match starts within ``hours`` (ends included) of
the start of a match the same player was already admitted to.  Rejected
requests block nothing, so the decision is a fold over each player's requests
in arrival order; ``lag`` or a self-join would also reject requests that only
clash with rejected ones.

Three facts keep the fold small and parallel:

* only the first arrival of a (player, match) pair can be admitted; every
  later repeat clashes, either with that row or with whatever blocked it;
* of a player's matches with the same start, only the first one arrived for can
  be admitted, so the fold sees one request per player and start;
* requests whose starts lie in different chains (see :func:`chain_ids`) can
  never clash, so each chain folds on its own.

A chain holds one player's distinct start times of one or more stretches of the
schedule.  With matches round the clock that can be the whole schedule;
its length is bounded by the number of start times, not by how many rows the
player has, and the fold takes a binary search for each.  Chains are
hash-distributed, sorted within their partition and folded in one
``mapInPandas`` pass, so there is no per-group call overhead.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchbook.functions.timecols import epoch_micros, epoch_seconds
from pitchbook.operators.intervals import chain_ids
from pitchbook.operators.rows import repeat_rows

ADMITTED, CLASH, UNKNOWN_MATCH = "admitted", "clash", "unknown_match"


def fold_admissions(starts: Iterable[int], seed: Iterable[int], h: int) -> list[bool]:
    """Decide requests whose start seconds come in arrival order.

    ``seed`` holds starts admitted earlier.  Only the admitted start nearest
    from below ``h`` before a request can tell whether it clashes.  Returns one flag per request:
    True when admitted.
    """
    taken = sorted(set(seed))
    flags = []
    for s in starts:
        k = bisect_left(taken, s - h)
        clash = k < len(taken) and taken[k] <= s + h
        if not clash:
            taken.insert(k, s)
        flags.append(not clash)
    return flags


_FOLD_SCHEMA = "player_id long, match_id long, _ok boolean"


def _fold_frame(pdf: pd.DataFrame, h: int) -> pd.DataFrame:
    """Decide the requests of whole chains in a frame sorted by player, chain, seeds first, arrival."""
    player = pdf["player_id"].to_numpy()
    chain = pdf["chain"].to_numpy()
    pre = pdf["_pre"].to_numpy(dtype=bool)
    n = len(pdf)
    head = np.ones(n, dtype=bool)
    head[1:] = (player[1:] != player[:-1]) | (chain[1:] != chain[:-1])
    first = np.flatnonzero(head)
    sizes = np.diff(np.append(first, n))
    ok = np.repeat(sizes == 1, sizes) & ~pre
    seconds = pdf["_s"].to_numpy(dtype=np.int64)
    for i0, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        span = slice(i0, i0 + size)
        requests = np.flatnonzero(~pre[span]) + i0
        ok[requests] = fold_admissions(seconds[requests].tolist(), seconds[span][pre[span]].tolist(), h)
    keep = ~pre
    return pd.DataFrame({"player_id": player[keep], "match_id": pdf["match_id"].to_numpy()[keep], "_ok": ok[keep]})


def _fold_sorted(h: int):
    """Fold each chain of a partition sorted by player, chain, seeds first, then arrival.

    Chains arrive whole and in order, so each Arrow batch is decided except its
    last chain, which may continue in the next batch and is carried over.
    """

    def fold(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = (pdf["player_id"] == pdf["player_id"].iat[-1]) & (pdf["chain"] == pdf["chain"].iat[-1])
            carry = pdf[last]
            done = pdf[~last]
            if len(done):
                yield _fold_frame(done, h)
        if carry is not None and len(carry):
            yield _fold_frame(carry, h)

    return fold


COLUMNS = ["match_id", "player_id", "signed_at", "start_time"]


def admit(
    requests: DataFrame,
    hours: float = 4,
    admitted_before: DataFrame | None = None,
    copies_per_task: int = 1_000_000,
) -> DataFrame:
    """Add a ``decision`` column to ``requests``: 'admitted', 'clash' or 'unknown_match'.

    ``requests`` has ``match_id, player_id, signed_at`` and the match's
    ``start_time`` (NULL when the match is unknown).  Arrival order is
    ``signed_at``, then ``match_id``.  ``admitted_before`` optionally holds
    ``player_id, start_time`` of sign-ups admitted earlier; they block
    requests but are not returned.

    No step groups all rows of one (player, match) pair in one task: first
    arrivals come from an aggregation, rows learn their verdict through a join
    that AQE can split, and identical rows are counted and generated again, at
    most ``copies_per_task`` per task.
    """
    h = int(hours * 3600)
    requests = requests.select(*COLUMNS)
    known = requests.where(F.col("start_time").isNotNull())
    unknown = requests.where(F.col("start_time").isNull()).withColumn("decision", F.lit(UNKNOWN_MATCH))

    first_rows = known.groupBy("player_id", "match_id").agg(
        F.min("signed_at").alias("_first_at"), F.min("start_time").alias("start_time")
    )
    firsts = first_rows.select(
        "player_id",
        "match_id",
        epoch_seconds("start_time").alias("_s"),
        epoch_micros("_first_at").alias("_at"),
        F.lit(False).alias("_pre"),
    )
    # One request per player and start time: the first to arrive.
    items = firsts.groupBy("player_id", "_s").agg(F.min(F.struct("_at", "match_id")).alias("_f")).select(
        "player_id", F.col("_f.match_id").alias("match_id"), "_s", F.col("_f._at").alias("_at"), F.lit(False).alias("_pre")
    )
    if admitted_before is not None:
        before = admitted_before.select("player_id", epoch_seconds("start_time").alias("_s")).distinct()
        near_buckets = firsts.select(
            "player_id", F.explode(F.array(*[F.floor(F.col("_s") / h) + d for d in (-1, 0, 1)])).alias("_b")
        ).distinct()
        near = (
            before.withColumn("_b", F.floor(F.col("_s") / h))
            .join(near_buckets, ["player_id", "_b"], "left_semi")
            .select(
                "player_id",
                F.lit(None).cast("long").alias("match_id"),
                "_s",
                F.lit(None).cast("long").alias("_at"),
                F.lit(True).alias("_pre"),
            )
        )
        items = items.unionByName(near)

    decided = (
        chain_ids(items, "player_id", "_s", h)
        .repartition("player_id", "chain")
        .sortWithinPartitions("player_id", "chain", F.col("_pre").desc(), "_at", "match_id")
        .mapInPandas(_fold_sorted(h), _FOLD_SCHEMA)
    )
    # One row per (player, match); matches that the fold didn't see clash.
    pairs = first_rows.join(decided, ["player_id", "match_id"], "left").select("player_id", "match_id", "_first_at", "_ok")
    judged = known.join(pairs, ["player_id", "match_id"]).withColumn(
        "_in", F.coalesce(F.col("_ok") & (F.col("signed_at") == F.col("_first_at")), F.lit(False))
    )
    # Identical rows are counted; of those at an admitted first arrival one is admitted.
    counted = judged.groupBy(*COLUMNS, "_in").agg(F.count("*").alias("_rows"))
    one = F.struct(F.lit(ADMITTED).alias("decision"), F.lit(1).cast("long").alias("n"))
    others = F.struct(F.lit(CLASH).alias("decision"), (F.col("_rows") - F.col("_in").cast("long")).alias("n"))
    parts = counted.select(*COLUMNS, F.explode(F.when(F.col("_in"), F.array(one, others)).otherwise(F.array(others))).alias("_p"))
    decisions = parts.select(*COLUMNS, "_p.decision", F.col("_p.n").alias("_copies"))
    return repeat_rows(decisions, "_copies", copies_per_task).unionByName(unknown)
