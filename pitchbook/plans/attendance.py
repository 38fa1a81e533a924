"""Who plays once cancellations are in and what they owe, who keeps coming back, who may cancel, and whom to invite."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchbook.functions.timecols import band_holds, epoch_seconds, month_start, ntz, seconds_of_day
from pitchbook.operators.holdings import CANCELLATION, SIGNUP, holding_changes
from pitchbook.operators.ranking import competition_rank, top_k_per_group
from pitchbook.sources.sinks import cut_lineage
from pitchbook.sources.tables import DEFAULT_AS_OF, DESK_ACCOUNTS, read_table

# ---------------------------------------------------------------- match_lineups


def match_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Every match's players at kick-off in the order of their sign-ups; those beyond the places wait.

    A sign-up stands unless the player cancelled that match at the same time or
    later; whatever is dated after kick-off doesn't count.  A player has one
    place per match, however many of their sign-ups stand.  Matches at unknown
    stadiums are left out.
    """
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "max_players")
    matches = read_table(spark, root, "match_offer").join(stadiums, "stadium_id").select(
        F.col("id").alias("match_id"), "start_time", "max_players"
    )
    pair = ["match_id", "player_id"]
    # Copies of a row go first, so a player's repeated sign-ups don't weigh on the joins.
    signups = read_table(spark, root, "matches_players").select(*pair, "signed_at").distinct().join(matches, "match_id")
    cancelled = read_table(spark, root, "cancellations").join(matches, "match_id").where("cancelled_at <= start_time")
    last = cancelled.groupBy(*pair).agg(F.max("cancelled_at").alias("last_cancelled"))
    standing = (
        signups.where("signed_at <= start_time").join(last, pair, "left")
        .where("last_cancelled IS NULL OR signed_at > last_cancelled")
        .groupBy(*pair).agg(F.min("signed_at").alias("signed_at"), F.first("max_players").alias("max_players"))
    )
    order = Window.partitionBy("match_id").orderBy("signed_at", "player_id")
    placed = standing.withColumn("position", F.row_number().over(order).cast("int"))
    return placed.select(*pair, "signed_at", "position", (F.col("position") <= F.col("max_players")).alias("plays"))


MATCH_LINEUPS_SQL = """
WITH m AS (SELECT m.id, m.start_time, s.max_players FROM match_offer m JOIN stadiums s ON s.id = m.stadium_id),
s AS (
  SELECT mp.match_id, mp.player_id, min(mp.signed_at) AS signed_at, any_value(m.max_players) AS max_players
  FROM matches_players mp JOIN m ON m.id = mp.match_id
  WHERE mp.signed_at <= m.start_time AND NOT EXISTS (
    SELECT 1 FROM cancellations c WHERE c.match_id = mp.match_id AND c.player_id = mp.player_id
      AND c.cancelled_at >= mp.signed_at AND c.cancelled_at <= m.start_time)
  GROUP BY 1, 2),
p AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY signed_at, player_id) AS position FROM s)
SELECT match_id, player_id, signed_at, CAST(position AS INTEGER) AS position, position <= max_players AS plays FROM p
"""


# ---------------------------------------------------------------- player_retention


def player_retention(spark: SparkSession, root: str) -> DataFrame:
    """For players who first played in the same month, how many are active in each month from then on.

    A player is active in a month if they signed up for a match that starts in
    it.  Months without any of these players have no row.
    """
    matches = read_table(spark, root, "match_offer").select(
        F.col("id").alias("match_id"), month_start("start_time").alias("month")
    )
    active = read_table(spark, root, "matches_players").select("match_id", "player_id").join(matches, "match_id")
    # One row per player and month leaves each task before anything is counted.
    active = active.select("player_id", "month").distinct()
    first = active.groupBy("player_id").agg(F.min("month").alias("cohort"))
    counts = active.join(first, "player_id").groupBy("cohort", "month").agg(F.count("*").alias("active"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    later = F.round(F.months_between("month", "cohort")).cast("int").alias("months_later")
    return counts.join(sizes, "cohort").select(
        "cohort", later, "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


PLAYER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT mp.player_id, CAST(date_trunc('month', m.start_time) AS DATE) AS month
  FROM matches_players mp JOIN match_offer m ON m.id = mp.match_id),
f AS (SELECT player_id, min(month) AS cohort FROM a GROUP BY 1),
n AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort, CAST(date_diff('month', f.cohort, a.month) AS INTEGER) AS months_later, any_value(n.cohort_size) AS cohort_size,
       count(*) AS active, count(*) / any_value(n.cohort_size) AS retention
FROM a JOIN f USING (player_id) JOIN n ON n.cohort = f.cohort GROUP BY 1, 2
"""


# ---------------------------------------------------------------- repeat_no_shows


def _persons(spark: SparkSession, root: str) -> DataFrame:
    """Ids of registered players, each once, without the desk accounts that book for many people."""
    ids = read_table(spark, root, "players").select(F.col("id").alias("player_id")).distinct()
    return ids.where(~F.col("player_id").isin(*DESK_ACCOUNTS))


def repeat_no_shows(spark: SparkSession, root: str, hours: float = 4) -> DataFrame:
    """Players by how many of their admitted sign-ups they cancelled, most first.

    A sign-up is admitted if it starts more than ``hours`` from every match the
    player holds at that time; only the cancellation of a held match counts.
    """
    players = _persons(spark, root)
    matches = read_table(spark, root, "match_offer").select(F.col("id").alias("match_id"), "start_time")
    cancellations = read_table(spark, root, "cancellations").join(players, "player_id", "left_semi")
    # Players without a cancellation aren't reported, so their sign-ups needn't be followed.
    signups = read_table(spark, root, "matches_players").join(
        cancellations.select("player_id").distinct(), "player_id", "left_semi"
    )
    counts = holding_changes(signups, cancellations, matches, hours).groupBy("player_id").agg(
        F.count_if(F.col("kind") == SIGNUP).alias("admitted"), F.count_if(F.col("kind") == CANCELLATION).alias("cancelled")
    )
    return competition_rank(counts.where("cancelled > 0"), "cancelled").select(
        "player_id", "admitted", "cancelled", "position"
    )


REPEAT_NO_SHOWS_SQL = """
WITH RECURSIVE e AS (
  SELECT player_id, match_id, signed_at AS at, 1 AS kind FROM matches_players
  UNION SELECT player_id, match_id, cancelled_at, 2 FROM cancellations),
r AS (
  SELECT e.player_id, e.match_id, e.kind, epoch(m.start_time) AS s,
         row_number() OVER (PARTITION BY e.player_id ORDER BY e.at, e.kind, e.match_id) AS rn
  FROM e JOIN match_offer m ON m.id = e.match_id
  WHERE e.player_id > 2 AND e.player_id IN (SELECT id FROM players)),
f AS (
  SELECT player_id, 0::BIGINT AS rn, 0 AS kind, false AS counts, []::STRUCT(m BIGINT, s DOUBLE)[] AS held
  FROM r WHERE rn = 1
  UNION ALL
  SELECT x.player_id, x.rn, x.kind, x.counts,
         CASE WHEN NOT x.counts THEN x.held
              WHEN x.kind = 1 THEN list_append(x.held, {'m': x.match_id, 's': x.s})
              ELSE list_filter(x.held, lambda a: a.m <> x.match_id) END
  FROM (
    SELECT r.*, f.held,
           CASE WHEN r.kind = 1 THEN len(list_filter(f.held, lambda a: abs(a.s - r.s) <= 14400)) = 0
                ELSE len(list_filter(f.held, lambda a: a.m = r.match_id)) > 0 END AS counts
    FROM f JOIN r ON r.player_id = f.player_id AND r.rn = f.rn + 1) x),
n AS (
  SELECT player_id, count(*) FILTER (kind = 1) AS admitted, count(*) FILTER (kind = 2) AS cancelled
  FROM f WHERE counts GROUP BY 1)
SELECT player_id, admitted, cancelled, CAST(rank() OVER (ORDER BY cancelled DESC) AS INTEGER) AS position
FROM n WHERE cancelled > 0
"""


# ---------------------------------------------------------------- match_invitations


def match_invitations(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 10, hours: float = 4
) -> DataFrame:
    """Whom to invite to the matches of the next ``days`` days that have places left.

    The players who visited the stadium most often are invited, one for each
    place, but for those who signed up for a match within ``hours`` of it.

    A match with ``p`` places and ``b`` such busy visitors finds its guests among
    the first ``p + b`` visitors of its stadium, so only those are joined to it,
    and no more than the most that any match needs are ranked for a stadium.
    """
    h = int(hours * 3600)
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "max_players")
    matches = read_table(spark, root, "match_offer").select(F.col("id").alias("match_id"), "stadium_id", "start_time")
    signups = read_table(spark, root, "matches_players").where(F.col("signed_at") <= ntz(as_of)).select("match_id", "player_id")
    coming = F.col("start_time").between(ntz(as_of), ntz(as_of + timedelta(days=days)))
    upcoming = matches.where(coming).join(stadiums, "stadium_id")
    taken = signups.join(upcoming, "match_id", "left_semi").groupBy("match_id").agg(F.count("*").alias("taken"))
    free = F.col("max_players") - F.coalesce("taken", F.lit(0))
    open_matches = upcoming.join(taken, "match_id", "left").select(
        "match_id", "stadium_id", epoch_seconds("start_time").alias("_s"), free.alias("free")
    ).where("free > 0")

    past = matches.where(F.col("start_time") < ntz(as_of)).join(open_matches, "stadium_id", "left_semi")
    visits = (
        signups.distinct().join(past, "match_id").groupBy("stadium_id", "player_id").agg(F.count("*").alias("visits"))
        .join(_persons(spark, root), "player_id", "left_semi")
    )
    # A visitor is busy if they signed up for any match near the open one; buckets of ``hours`` bring those together.
    near = matches.where(
        F.col("start_time").between(ntz(as_of - timedelta(hours=hours)), ntz(as_of + timedelta(days=days, hours=hours)))
    ).select("match_id", epoch_seconds("start_time").alias("_busy"))
    engaged = signups.join(near, "match_id").select("player_id", "_busy").distinct()
    engaged = engaged.join(visits.select("player_id", "stadium_id"), "player_id").withColumn("_b", F.floor(F.col("_busy") / h))
    around = F.explode(F.array(*[F.floor(F.col("_s") / h) + d for d in (-1, 0, 1)]))
    busy = cut_lineage(
        engaged.join(open_matches.select("match_id", "stadium_id", "_s", around.alias("_b")), ["stadium_id", "_b"])
        .where(F.abs(F.col("_s") - F.col("_busy")) <= h).select("match_id", "player_id").distinct()
    )
    n_busy = busy.groupBy("match_id").agg(F.count("*").alias("n_busy"))
    wanted = open_matches.join(n_busy, "match_id", "left").withColumn("_last", F.col("free") + F.coalesce("n_busy", F.lit(0)))
    most = wanted.agg(F.coalesce(F.max("_last"), F.lit(0))).first()[0]
    ranked = top_k_per_group(visits, ["stadium_id"], [F.desc("visits"), F.col("player_id")], most, "_rank")
    able = wanted.join(ranked, "stadium_id").where("_rank <= _last").join(busy, ["match_id", "player_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("match_id").orderBy("_rank")).cast("int")
    return able.withColumn("position", place).where("position <= free").select("match_id", "player_id", "visits", "position")


MATCH_INVITATIONS_SQL = """
WITH su AS (SELECT match_id, player_id FROM matches_players WHERE signed_at <= TIMESTAMP '2024-07-01 12:00:00'),
o AS (
  SELECT m.id, m.stadium_id, m.start_time,
         s.max_players - (SELECT count(*) FROM su WHERE su.match_id = m.id) AS free
  FROM match_offer m JOIN stadiums s ON s.id = m.stadium_id
  WHERE m.start_time BETWEEN TIMESTAMP '2024-07-01 12:00:00' AND TIMESTAMP '2024-07-11 12:00:00'),
v AS (
  SELECT m.stadium_id, su.player_id, count(DISTINCT m.id) AS visits
  FROM su JOIN match_offer m ON m.id = su.match_id
  WHERE m.start_time < TIMESTAMP '2024-07-01 12:00:00' AND su.player_id > 2 AND su.player_id IN (SELECT id FROM players)
  GROUP BY 1, 2),
busy AS (
  SELECT DISTINCT o.id, su.player_id FROM o
  JOIN match_offer m ON abs(epoch(m.start_time) - epoch(o.start_time)) <= 14400 JOIN su ON su.match_id = m.id),
c AS (
  SELECT o.id AS match_id, v.player_id, v.visits, o.free,
         row_number() OVER (PARTITION BY o.id ORDER BY v.visits DESC, v.player_id) AS position
  FROM o JOIN v ON v.stadium_id = o.stadium_id
  WHERE o.free > 0 AND NOT EXISTS (SELECT 1 FROM busy b WHERE b.id = o.id AND b.player_id = v.player_id))
SELECT match_id, player_id, visits, CAST(position AS INTEGER) AS position FROM c WHERE position <= free
"""


# ---------------------------------------------------------------- player_invoices


def player_invoices(spark: SparkSession, root: str) -> DataFrame:
    """What each player owes per month for the matches in which they had a place.

    A place costs the lowest price among the stadium's bands that hold the
    match's start; without such a band it is free and counted in ``unpriced``.
    """
    matches = read_table(spark, root, "match_offer").select("id", "stadium_id", "start_time")
    bands = read_table(spark, root, "tariffs").withColumnRenamed("stadium_id", "_stadium")
    held = (F.col("stadium_id") == F.col("_stadium")) & band_holds(seconds_of_day("start_time"), "tarif_starts", "tarif_ends")
    prices = matches.join(bands, held, "left").groupBy(F.col("id").alias("match_id"), month_start("start_time").alias("month")).agg(
        F.min("price").alias("price")
    )
    places = match_lineups(spark, root).where("plays").select("match_id", "player_id")
    return places.join(prices, "match_id").groupBy("player_id", "month").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("amount"),
    )


PLAYER_INVOICES_SQL = f"""
WITH line AS ({MATCH_LINEUPS_SQL}),
m AS (SELECT id, stadium_id, start_time, hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS t FROM match_offer),
p AS (
  SELECT m.id, any_value(m.start_time) AS start_time, min(b.price) AS price
  FROM m LEFT JOIN tariffs b ON b.stadium_id = m.stadium_id AND
    CASE WHEN tarif_starts <= tarif_ends THEN t BETWEEN tarif_starts AND tarif_ends ELSE t >= tarif_starts OR t <= tarif_ends END
  GROUP BY m.id)
SELECT player_id, CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS matches,
       count(*) - count(price) AS unpriced, CAST(coalesce(sum(price), 0) AS DECIMAL(20, 2)) AS amount
FROM line JOIN p ON p.id = line.match_id WHERE plays GROUP BY ALL
"""


# ---------------------------------------------------------------- cancellation_risk


def cancellation_risk(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, prior_signups: float = 10
) -> DataFrame:
    """For each player and match first signed from ``as_of`` on, how likely the player is to cancel.

    The estimate is the player's share of cancelled sign-ups, drawn towards
    the share of all players as if they had ``prior_signups`` more sign-ups at
    that rate.  It is learned from matches that began before ``as_of`` and
    cancellations dated before it, so later ones change nothing.
    """
    pair = ["match_id", "player_id"]
    starts = read_table(spark, root, "match_offer").select(F.col("id").alias("match_id"), "start_time")
    first = read_table(spark, root, "matches_players").groupBy(*pair).agg(F.min("signed_at").alias("signed_at")).join(starts, "match_id")
    cancelled = read_table(spark, root, "cancellations").where(F.col("cancelled_at") < ntz(as_of)).groupBy(*pair).agg(
        F.max("cancelled_at").alias("cancelled_at")
    )
    past = first.where((F.col("signed_at") < ntz(as_of)) & (F.col("start_time") < ntz(as_of))).join(cancelled, pair, "left")
    habits = past.groupBy("player_id").agg(F.count("*").alias("n"), F.count_if(F.col("cancelled_at") >= F.col("signed_at")).alias("gone"))
    # One row: the share of all players, one half if nobody ever signed up.
    usual = habits.agg(((F.sum("gone") + 1) / (F.sum("n") + 2)).alias("usual")).select(F.coalesce("usual", F.lit(0.5)).alias("usual"))
    known = (F.coalesce("gone", F.lit(0)) + prior_signups * F.col("usual")) / (F.coalesce("n", F.lit(0)) + prior_signups)
    new = first.where(F.col("signed_at") >= ntz(as_of)).join(habits, "player_id", "left")
    return new.withColumn("usual", usual.scalar()).select(*pair, "signed_at", known.alias("risk"))
