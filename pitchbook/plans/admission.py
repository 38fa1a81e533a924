"""Sign-up write path: admission in arrival order, ingestion of a batch, numbering, places."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.functions.timecols import ntz, shift
from pitchbook.operators.admission import ADMITTED, UNKNOWN_MATCH, admit
from pitchbook.operators.ranking import consecutive_ids
from pitchbook.sources.sinks import default_output, replace_part, write_table
from pitchbook.sources.tables import DEFAULT_AS_OF, read_table


def _starts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_offer").select(F.col("id").alias("match_id"), "start_time")


def admit_signups(spark: SparkSession, root: str, hours: float = 4) -> DataFrame:
    """Decide every stored sign-up in arrival order: 'admitted', 'clash' or 'unknown_match'."""
    requests = read_table(spark, root, "matches_players").join(_starts(spark, root), "match_id", "left")
    return admit(requests, hours).select("match_id", "player_id", "signed_at", "decision")


ADMIT_SIGNUPS_SQL = """
WITH RECURSIVE r AS (
  SELECT mp.match_id, mp.player_id, mp.signed_at, epoch(m.start_time) AS s,
         row_number() OVER (PARTITION BY mp.player_id ORDER BY mp.signed_at, mp.match_id) AS rn
  FROM matches_players mp JOIN match_offer m ON m.id = mp.match_id),
f(player_id, rn, match_id, signed_at, decision, acc) AS (
  SELECT player_id, rn, match_id, signed_at, 'admitted', [s] FROM r WHERE rn = 1
  UNION ALL
  SELECT r.player_id, r.rn, r.match_id, r.signed_at,
         CASE WHEN len(list_filter(f.acc, lambda a: abs(a - r.s) <= 14400)) > 0 THEN 'clash' ELSE 'admitted' END,
         CASE WHEN len(list_filter(f.acc, lambda a: abs(a - r.s) <= 14400)) > 0 THEN f.acc
              ELSE list_append(f.acc, r.s) END
  FROM f JOIN r ON r.player_id = f.player_id AND r.rn = f.rn + 1)
SELECT match_id, player_id, signed_at, decision FROM f
UNION ALL
SELECT match_id, player_id, signed_at, 'unknown_match' FROM matches_players
WHERE match_id NOT IN (SELECT id FROM match_offer)
"""


# ---------------------------------------------------------------- signup_ingest


def signup_ingest(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: float = 4,
    days: int = 7,
) -> DataFrame:
    """Ingest the sign-ups that arrived in ``[as_of, as_of + days)`` against those stored before.

    Stored sign-ups of known matches count as admitted.  Batch rows are
    decided per player in arrival order; admitted rows are appended to the
    sign-up table as the batch's part, rows naming unknown matches are
    quarantined, and the places of every touched match are rewritten in the
    next state of ``match_offer``.  The decisions are written once, so all
    writes see the same result, and each write replaces only the batch's own
    part, also by an empty one: a rerun of the batch appends nothing twice.

    Returns the batch's rows with ``decision`` and, for admitted rows, the
    places left after the batch (``places_after``).
    """
    out = out or default_output(spark, "signup_ingest", root)
    batch_key = as_of.strftime("%Y%m%dT%H%M%S")
    signups = read_table(spark, root, "matches_players")
    matches = read_table(spark, root, "match_offer")
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "max_players")
    starts = matches.select(F.col("id").alias("match_id"), "start_time", "stadium_id")

    stored = signups.where(F.col("signed_at") < ntz(as_of))
    batch = signups.where((F.col("signed_at") >= ntz(as_of)) & (F.col("signed_at") < ntz(shift(as_of, days=days))))
    requests = batch.join(starts.select("match_id", "start_time"), "match_id", "left")
    # Only stored sign-ups of matches starting near the batch's own starts can
    # block it; the two bounds prune the match scan, and the few matches left
    # filter the stored sign-ups without shuffling them.
    lo, hi = requests.agg(F.min("start_time"), F.max("start_time")).first()
    near_starts = starts.where(F.col("start_time").between(ntz(lo - timedelta(hours=hours)),
                                                            ntz(hi + timedelta(hours=hours)))) if lo else starts.limit(0)
    stored_known = stored.join(near_starts, "match_id").select("player_id", "start_time")
    decided = admit(requests, hours, stored_known)

    admitted = decided.where(F.col("decision") == ADMITTED)
    touched = admitted.select("match_id").distinct()
    taken = (
        stored.select("match_id").join(touched, "match_id", "left_semi")
        .unionAll(admitted.select("match_id"))
        .groupBy("match_id")
        .agg(F.count("*").alias("_taken"))
    )
    places = (
        taken.join(starts.select("match_id", "stadium_id"), "match_id")
        .join(stadiums, "stadium_id", "left")
        .select("match_id", (F.col("max_players").cast("long") - F.col("_taken")).alias("places_after"))
    )
    result = write_table(
        decided.join(places, "match_id", "left").select(
            "match_id",
            "player_id",
            "signed_at",
            "decision",
            F.when(F.col("decision") == ADMITTED, F.col("places_after")).alias("places_after"),
        ),
        f"{out}/decisions",
    )

    replace_part(result.where(F.col("decision") == UNKNOWN_MATCH).select(
        "match_id", "player_id", "signed_at", F.lit("unknown_match").alias("reason")
    ), f"{out}/quarantine", batch_key)
    replace_part(
        result.where(F.col("decision") == ADMITTED).select("match_id", "player_id", "signed_at"), f"{out}/matches_players", batch_key
    )
    new_places = result.where(F.col("decision") == ADMITTED).select(
        F.col("match_id").alias("id"), F.col("places_after").alias("_new"), F.lit(True).alias("_touched")
    ).distinct()
    replace_part(
        matches.join(new_places, "id", "left").select(
            "id",
            "stadium_id",
            "start_time",
            F.when(F.col("_touched"), F.col("_new")).otherwise(F.col("places").cast("long")).alias("places"),
        ),
        f"{out}/match_offer",
        batch_key,
    )
    return result


# ---------------------------------------------------------------- number_signups


def number_signups(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive ids 1..N for sign-up rows in order of signed_at, match_id, player_id."""
    signups = read_table(spark, root, "matches_players")
    return consecutive_ids(signups, [F.col("signed_at"), F.col("match_id"), F.col("player_id")]).select(
        "seq", "match_id", "player_id", "signed_at"
    )


NUMBER_SIGNUPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY signed_at, match_id, player_id) AS BIGINT) AS seq,
       match_id, player_id, signed_at FROM matches_players
"""


# ---------------------------------------------------------------- refresh_places


def refresh_places(
    match_offer: DataFrame,
    stadiums: DataFrame,
    signups_before: DataFrame,
    additions: DataFrame,
    cancellations: DataFrame,
) -> DataFrame:
    """Recompute stored places of the matches a batch of changes touches; keep the rest.

    The sign-ups after the changes are ``before + additions`` minus one row
    per cancellation row (multiset difference).  Only rows of touched matches
    are counted, so the work follows the size of the change, not of the table.
    Returns ``id, places, touched``.
    """
    cols = ["match_id", "player_id", "signed_at"]
    touched = additions.select("match_id").union(cancellations.select("match_id")).distinct()

    def multiplicity(df: DataFrame, name: str) -> DataFrame:
        return df.select(*cols).join(touched, "match_id", "left_semi").groupBy(*cols).agg(F.count("*").alias(name))

    rows = (
        multiplicity(signups_before, "_before")
        .join(multiplicity(additions, "_add"), cols, "full")
        .join(multiplicity(cancellations, "_cancel"), cols, "full")
        .na.fill(0, ["_before", "_add", "_cancel"])
    )
    after = rows.groupBy("match_id").agg(
        F.sum(F.greatest(F.col("_before") + F.col("_add") - F.col("_cancel"), F.lit(0))).alias("_after")
    )
    capacity = stadiums.select(F.col("id").alias("stadium_id"), "max_players")
    recomputed = (
        match_offer.select(F.col("id").alias("match_id"), "stadium_id")
        .join(touched, "match_id", "left_semi")
        .join(capacity, "stadium_id", "left")
        .join(after, "match_id", "left")
        .select(
            F.col("match_id").alias("id"),
            (F.col("max_players").cast("long") - F.coalesce(F.col("_after"), F.lit(0))).alias("_new"),
            F.lit(True).alias("touched"),
        )
    )
    return match_offer.select("id", "places").join(recomputed, "id", "left").select(
        "id",
        F.when(F.col("touched"), F.col("_new")).otherwise(F.col("places").cast("long")).alias("places"),
        F.coalesce(F.col("touched"), F.lit(False)).alias("touched"),
    )


# ---------------------------------------------------------------- approx_top_active_players


def approx_top_active_players(
    spark: SparkSession, root: str, share: float = 0.005, limit: int = 20, tracked: int = 8192
) -> DataFrame:
    """Players with the most sign-up rows, found in one pass with Spark's frequent-items sketch.

    With ``tracked`` items an estimate is off by less than 0.05% of all rows,
    so every player with at least 1% of the rows is found.  Players whose
    estimate is under ``share`` of the rows, and that margin, aren't reported.
    """
    top = read_table(spark, root, "matches_players").agg(
        F.expr(f"approx_top_k(player_id, {limit}, {tracked})").alias("top"), F.count("*").alias("n")
    )
    found = top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= (share + 3.5 / tracked) * F.col("n"))
    return found.select(F.col("t.item").alias("player_id"), F.col("t.count").cast("double").alias("est_times"))
