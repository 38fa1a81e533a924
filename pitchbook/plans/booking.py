"""Booking reports: schedules, prices, places, rosters, activity and companions.

Each job takes the session and the snapshot folder and returns a lazy
``DataFrame``.  Small dimensions (stadiums, tariffs) are joined without hints:
the planner broadcasts them when their file size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
beyond it; adaptive execution repeats the check on runtime sizes.

The ``*_SQL`` constants state each result in DuckDB SQL over views named like
the tables, with the default parameters; the tests compare the two.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchbook.functions.timecols import (
    band_holds,
    day_part,
    epoch_seconds,
    format_start,
    literal_seconds_of_day,
    month_start,
    ntz,
    seconds_of_day,
    shift,
)
from pitchbook.operators.intervals import close_pairs
from pitchbook.operators.ranking import competition_rank, top_k_per_group
from pitchbook.sources.tables import DEFAULT_AS_OF, DESK_ACCOUNTS, read_table


def _signup_counts(signups: DataFrame) -> DataFrame:
    """Sign-up rows per match (repeats and unknown players count)."""
    return signups.groupBy("match_id").agg(F.count("*").alias("signups"))


def _bands(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tariffs").select(
        F.col("stadium_id").alias("_band_stadium"), "tarif_starts", "tarif_ends", "price"
    )


# ---------------------------------------------------------------- schedule_board


def schedule_board(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Matches starting in the next ``days`` days: address, formatted start, band price, places left.

    Every match is priced twice.  Mode 'default' reads the true time of day and
    lets a band that starts after it ends run past midnight.  Mode 'literal'
    reproduces the legacy time format that put seconds in place of minutes and
    never wraps.  Places left are capacity minus all sign-up rows of the match.
    """
    matches = read_table(spark, root, "match_offer").where(
        F.col("start_time").between(ntz(as_of), ntz(shift(as_of, days=days)))
    ).select(F.col("id").alias("match_id"), "stadium_id", "start_time")
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "address", "max_players")
    counts = _signup_counts(
        read_table(spark, root, "matches_players").select("match_id").join(matches.select("match_id"), "match_id", "left_semi")
    )
    modes = matches.withColumn("mode", F.explode(F.array(F.lit("default"), F.lit("literal")))).withColumn(
        "_t", F.when(F.col("mode") == "default", seconds_of_day("start_time")).otherwise(literal_seconds_of_day("start_time"))
    )
    bands = _bands(spark, root)
    holds = F.when(
        F.col("mode") == "default", band_holds(F.col("_t"), "tarif_starts", "tarif_ends", wrap=True)
    ).otherwise(band_holds(F.col("_t"), "tarif_starts", "tarif_ends", wrap=False))
    priced = modes.join(bands, (F.col("stadium_id") == F.col("_band_stadium")) & holds, "left")
    return (
        priced.join(stadiums, "stadium_id", "left")
        .join(counts, "match_id", "left")
        .select(
            "match_id",
            "mode",
            "address",
            format_start("start_time").alias("start_text"),
            "price",
            (F.col("max_players").cast("long") - F.coalesce(F.col("signups"), F.lit(0))).alias("places_left"),
        )
    )


SCHEDULE_BOARD_SQL = """
WITH m AS (
  SELECT id, stadium_id, start_time FROM match_offer
  WHERE start_time BETWEEN TIMESTAMP '2024-07-01 12:00:00' AND TIMESTAMP '2024-07-11 12:00:00'
), modes(mode) AS (VALUES ('default'), ('literal')),
mm AS (
  SELECT m.*, modes.mode,
    CASE WHEN modes.mode = 'default'
         THEN hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time)
         ELSE hour(start_time) * 3600 + second(start_time) * 61 END AS t
  FROM m CROSS JOIN modes
), n AS (SELECT match_id, count(*) AS c FROM matches_players GROUP BY match_id)
SELECT mm.id AS match_id, mm.mode, s.address, strftime(mm.start_time, '%d %B, %H:%M') AS start_text,
       t.price, CAST(s.max_players AS BIGINT) - coalesce(n.c, 0) AS places_left
FROM mm
LEFT JOIN tariffs t ON t.stadium_id = mm.stadium_id AND (
  CASE WHEN mm.mode = 'default' AND t.tarif_starts > t.tarif_ends
       THEN mm.t >= t.tarif_starts OR mm.t <= t.tarif_ends
       ELSE mm.t BETWEEN t.tarif_starts AND t.tarif_ends END)
LEFT JOIN stadiums s ON s.id = mm.stadium_id
LEFT JOIN n ON n.match_id = mm.id
"""


# ---------------------------------------------------------------- band_coverage

DAY_SECONDS = 86400


def band_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per stadium, the seconds of the day that no price band holds and that several bands hold.

    A band holds its start and end second; a band whose start lies after its
    end runs past midnight.  Copies of a band count as separate bands, as they
    do when matches are priced.  Bands are cut into at most two segments
    within the day, each segment adds +1 at its start and -1 after its end,
    and a running sum over one stadium's distinct boundaries gives the number
    of bands on every stretch between two boundaries.  The window only sees a
    stadium's boundaries (at most one per second of the day), never its
    seconds.  Stadiums without bands are uncovered all day; bands naming no
    known stadium are left out.
    """
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id")).distinct()
    bands = read_table(spark, root, "tariffs").select("stadium_id", "tarif_starts", "tarif_ends").join(
        stadiums, "stadium_id", "left_semi"
    )
    last = DAY_SECONDS - 1
    lo, hi = F.col("tarif_starts"), F.col("tarif_ends")
    segments = bands.select(
        "stadium_id",
        F.explode(
            F.when(lo <= hi, F.array(F.struct(lo.alias("a"), hi.alias("b")))).otherwise(
                F.array(F.struct(lo.alias("a"), F.lit(last).alias("b")), F.struct(F.lit(0).alias("a"), hi.alias("b")))
            )
        ).alias("seg"),
    ).select(
        "stadium_id",
        F.greatest(F.col("seg.a"), F.lit(0)).alias("a"),
        F.least(F.col("seg.b"), F.lit(last)).alias("b"),
    ).where(F.col("a") <= F.col("b"))
    edges = (
        segments.select("stadium_id", F.explode(F.array(
            F.struct(F.col("a").alias("t"), F.lit(1).alias("d")),
            F.struct((F.col("b") + 1).alias("t"), F.lit(-1).alias("d")),
        )).alias("e"))
        .select("stadium_id", "e.t", "e.d")
        .unionByName(stadiums.select("stadium_id", F.lit(0).alias("t"), F.lit(0).alias("d")))
        .unionByName(stadiums.select("stadium_id", F.lit(DAY_SECONDS).alias("t"), F.lit(0).alias("d")))
        .groupBy("stadium_id", "t")
        .agg(F.sum("d").alias("d"))
    )
    along = Window.partitionBy("stadium_id").orderBy("t")
    stretches = edges.select(
        "stadium_id",
        F.sum("d").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("level"),
        (F.lead("t").over(along) - F.col("t")).alias("length"),
    ).where(F.col("length").isNotNull())
    counts = bands.groupBy("stadium_id").agg(F.count("*").alias("bands"))
    return (
        stretches.groupBy("stadium_id")
        .agg(
            F.sum(F.when(F.col("level") == 0, F.col("length")).otherwise(0)).alias("uncovered_seconds"),
            F.sum(F.when(F.col("level") >= 2, F.col("length")).otherwise(0)).alias("overlap_seconds"),
        )
        .join(counts, "stadium_id", "left")
        .select(
            "stadium_id",
            F.coalesce(F.col("bands"), F.lit(0)).cast("long").alias("bands"),
            F.col("uncovered_seconds").cast("long").alias("uncovered_seconds"),
            F.col("overlap_seconds").cast("long").alias("overlap_seconds"),
        )
    )


BAND_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT id FROM stadiums),
b AS (SELECT stadium_id, tarif_starts AS lo, tarif_ends AS hi FROM tariffs WHERE stadium_id IN (SELECT id FROM s)),
per_second AS (
  SELECT s.id, r.range AS t, count(b.stadium_id) AS n
  FROM s CROSS JOIN range(86400) r
  LEFT JOIN b ON b.stadium_id = s.id
   AND CASE WHEN b.lo <= b.hi THEN r.range BETWEEN b.lo AND b.hi ELSE r.range >= b.lo OR r.range <= b.hi END
  GROUP BY s.id, r.range)
SELECT id AS stadium_id, CAST((SELECT count(*) FROM b WHERE b.stadium_id = id) AS BIGINT) AS bands,
       CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS uncovered_seconds,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS overlap_seconds
FROM per_second GROUP BY id
"""


# ---------------------------------------------------------------- match_prices


def match_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every match with the price of each band of its stadium holding its time of day.

    Overlapping and repeated bands give a row each; a match with no holding
    band gives one row with NULL price.  Bands may run past midnight.
    """
    matches = read_table(spark, root, "match_offer").select(
        F.col("id").alias("match_id"), "stadium_id", "start_time", seconds_of_day("start_time").alias("_t")
    )
    holds = band_holds(F.col("_t"), "tarif_starts", "tarif_ends", wrap=True)
    return matches.join(
        _bands(spark, root), (F.col("stadium_id") == F.col("_band_stadium")) & holds, "left"
    ).select("match_id", "stadium_id", "start_time", "tarif_starts", "price")


MATCH_PRICES_SQL = """
WITH m AS (
  SELECT id, stadium_id, start_time,
         hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS t
  FROM match_offer)
SELECT m.id AS match_id, m.stadium_id, m.start_time, t.tarif_starts, t.price
FROM m LEFT JOIN tariffs t ON t.stadium_id = m.stadium_id AND (
  CASE WHEN t.tarif_starts > t.tarif_ends THEN m.t >= t.tarif_starts OR m.t <= t.tarif_ends
       ELSE m.t BETWEEN t.tarif_starts AND t.tarif_ends END)
"""


# ---------------------------------------------------------------- free_places


def free_places(spark: SparkSession, root: str) -> DataFrame:
    """Places left in every match: capacity minus sign-up rows, negative when overbooked."""
    matches = read_table(spark, root, "match_offer").select(F.col("id").alias("match_id"), "stadium_id")
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "max_players")
    counts = _signup_counts(read_table(spark, root, "matches_players").select("match_id"))
    return (
        matches.join(stadiums, "stadium_id", "left")
        .join(counts, "match_id", "left")
        .select(
            "match_id",
            "stadium_id",
            F.col("max_players").cast("int").alias("capacity"),
            F.coalesce(F.col("signups"), F.lit(0)).alias("signups"),
        )
        .withColumn("places_left", F.col("capacity").cast("long") - F.col("signups"))
    )


FREE_PLACES_SQL = """
WITH n AS (SELECT match_id, count(*) AS c FROM matches_players GROUP BY match_id)
SELECT m.id AS match_id, m.stadium_id, CAST(s.max_players AS INTEGER) AS capacity,
       CAST(coalesce(n.c, 0) AS BIGINT) AS signups,
       CAST(s.max_players AS BIGINT) - coalesce(n.c, 0) AS places_left
FROM match_offer m LEFT JOIN stadiums s ON s.id = m.stadium_id LEFT JOIN n ON n.match_id = m.id
"""


# ---------------------------------------------------------------- default_places


def default_places(spark: SparkSession, root: str) -> DataFrame:
    """Each match's stored places, or its stadium's capacity where none is stored."""
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "max_players")
    return (
        read_table(spark, root, "match_offer")
        .join(stadiums, "stadium_id", "left")
        .select("id", "stadium_id", "start_time", F.coalesce("places", "max_players").cast("int").alias("places"))
    )


DEFAULT_PLACES_SQL = """
SELECT m.id, m.stadium_id, m.start_time, CAST(coalesce(m.places, s.max_players) AS INTEGER) AS places
FROM match_offer m LEFT JOIN stadiums s ON s.id = m.stadium_id
"""


# ---------------------------------------------------------------- overbooked_matches


def overbooked_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches at known stadiums with more sign-up rows than the stadium holds."""
    matches = read_table(spark, root, "match_offer").select(F.col("id").alias("match_id"), "stadium_id")
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "max_players")
    counts = _signup_counts(read_table(spark, root, "matches_players").select("match_id"))
    return (
        matches.join(stadiums, "stadium_id")
        .join(counts, "match_id")
        .where(F.col("signups") > F.col("max_players"))
        .select(
            "match_id",
            F.col("max_players").cast("int").alias("capacity"),
            "signups",
            (F.col("signups") - F.col("max_players")).alias("excess"),
        )
    )


OVERBOOKED_MATCHES_SQL = """
WITH n AS (SELECT match_id, count(*) AS c FROM matches_players GROUP BY match_id)
SELECT m.id AS match_id, CAST(s.max_players AS INTEGER) AS capacity, CAST(n.c AS BIGINT) AS signups,
       CAST(n.c - s.max_players AS BIGINT) AS excess
FROM match_offer m JOIN stadiums s ON s.id = m.stadium_id JOIN n ON n.match_id = m.id
WHERE n.c > s.max_players
"""


# ---------------------------------------------------------------- upcoming_rosters


def _players_once(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Players with repeated copies of a row collapsed (rows equal in id are copies)."""
    return read_table(spark, root, "players").select("id", *cols).dropDuplicates(["id"])


def upcoming_rosters(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every sign-up for a match that starts after ``as_of``, with start, address and player names."""
    matches = read_table(spark, root, "match_offer").where(F.col("start_time") > ntz(as_of)).select(
        F.col("id").alias("match_id"), "stadium_id", "start_time"
    )
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "address")
    players = _players_once(spark, root, "firstname", "lastname").withColumnRenamed("id", "player_id")
    return (
        read_table(spark, root, "matches_players")
        .select("match_id", "player_id")
        .join(matches, "match_id")
        .join(stadiums, "stadium_id", "left")
        .join(players, "player_id", "left")
        .select("match_id", "player_id", "start_time", "address", "firstname", "lastname")
    )


UPCOMING_ROSTERS_SQL = """
WITH p AS (SELECT DISTINCT id, firstname, lastname FROM players)
SELECT mp.match_id, mp.player_id, m.start_time, s.address, p.firstname, p.lastname
FROM matches_players mp
JOIN match_offer m ON m.id = mp.match_id
LEFT JOIN stadiums s ON s.id = m.stadium_id
LEFT JOIN p ON p.id = mp.player_id
WHERE m.start_time > TIMESTAMP '2024-07-01 12:00:00'
"""


# ---------------------------------------------------------------- member_activity


def member_activity(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, weeks: int = 2) -> DataFrame:
    """Sign-ups per player for matches played in the last ``weeks`` weeks, most active first."""
    recent = read_table(spark, root, "match_offer").where(
        F.col("start_time").between(ntz(shift(as_of, weeks=-weeks)), ntz(as_of))
    ).select(F.col("id").alias("match_id"))
    times = (
        read_table(spark, root, "matches_players")
        .select("match_id", "player_id")
        .join(recent, "match_id", "left_semi")
        .groupBy("player_id")
        .agg(F.count("*").alias("times"))
    )
    names = _players_once(spark, root, "lastname").withColumnRenamed("id", "player_id")
    named = times.join(names, "player_id", "left")
    return competition_rank(named, "times").select("player_id", "lastname", "times", "position")


MEMBER_ACTIVITY_SQL = """
WITH t AS (
  SELECT mp.player_id, count(*) AS times FROM matches_players mp
  JOIN match_offer m ON m.id = mp.match_id
  WHERE m.start_time BETWEEN TIMESTAMP '2024-06-17 12:00:00' AND TIMESTAMP '2024-07-01 12:00:00'
  GROUP BY mp.player_id),
p AS (SELECT DISTINCT id, lastname FROM players)
SELECT t.player_id, p.lastname, CAST(t.times AS BIGINT) AS times,
       CAST(rank() OVER (ORDER BY t.times DESC) AS INTEGER) AS position
FROM t LEFT JOIN p ON p.id = t.player_id
"""


# ---------------------------------------------------------------- top_companions


def _recent_signups(spark: SparkSession, root: str, as_of: datetime, weeks: int) -> DataFrame:
    recent = read_table(spark, root, "match_offer").where(
        F.col("start_time").between(ntz(shift(as_of, weeks=-weeks)), ntz(as_of))
    ).select(F.col("id").alias("match_id"))
    return read_table(spark, root, "matches_players").select("match_id", "player_id").join(recent, "match_id", "left_semi")


def top_companions(
    spark: SparkSession,
    root: str,
    player: int = 17,
    as_of: datetime = DEFAULT_AS_OF,
    weeks: int = 3,
    k: int = 10,
) -> DataFrame:
    """The ``k`` players with most sign-up rows in the recent matches ``player`` signed up for.

    The player counts as their own companion; ties go to the smaller id.
    """
    rows = _recent_signups(spark, root, as_of, weeks)
    theirs = rows.where(F.col("player_id") == player).select("match_id").distinct()
    counts = rows.join(theirs, "match_id", "left_semi").groupBy("player_id").agg(F.count("*").alias("times"))
    top = counts.orderBy(F.col("times").desc(), F.col("player_id").asc()).limit(k)
    # At most k rows remain, so numbering them in one task is bounded.
    order = Window.orderBy(F.col("times").desc(), F.col("player_id").asc())
    return top.withColumn("position", F.row_number().over(order).cast("int"))


TOP_COMPANIONS_SQL = """
WITH r AS (
  SELECT mp.match_id, mp.player_id FROM matches_players mp JOIN match_offer m ON m.id = mp.match_id
  WHERE m.start_time BETWEEN TIMESTAMP '2024-06-10 12:00:00' AND TIMESTAMP '2024-07-01 12:00:00'),
c AS (
  SELECT player_id, count(*) AS times FROM r
  WHERE match_id IN (SELECT match_id FROM r WHERE player_id = 17) GROUP BY player_id)
SELECT player_id, CAST(times AS BIGINT) AS times,
       CAST(row_number() OVER (ORDER BY times DESC, player_id) AS INTEGER) AS position
FROM c ORDER BY times DESC, player_id LIMIT 10
"""


def top_companions_all(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, weeks: int = 3, k: int = 10
) -> DataFrame:
    """For every player, the ``k`` players with most sign-up rows in the recent matches they share.

    The player counts as their own companion; see :func:`companions` for the plan.
    """
    return companions(_recent_signups(spark, root, as_of, weeks), k)


def companions(signups: DataFrame, k: int = 10, exclude: DataFrame | None = None, block: int = 256) -> DataFrame:
    """For every player, the ``k`` players with most sign-up rows in the recent matches they share.

    Sign-ups are first collapsed to one row per match and player.  The players
    of a match are dealt into blocks of about ``block``; each block meets all
    players of the match, and the blocks of a large match are spread over
    tasks.  An ordinary match is one block.

    ``signups`` holds ``match_id, player_id`` rows.  ``exclude`` optionally
    holds distinct ``player_id, companion_id`` pairs that may not be returned.
    """
    per_match = signups.groupBy("match_id", "player_id").agg(F.count("*").alias("_n"))
    blocks = per_match.groupBy("match_id").agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks"))
    sized = per_match.join(blocks, "match_id")
    players = sized.select("match_id", F.pmod(F.xxhash64("player_id"), "_blocks").cast("int").alias("_block"), "player_id")
    members = sized.select(
        "match_id", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"),
        F.col("player_id").alias("companion_id"), "_n",
    )
    pairs = players.join(members, ["match_id", "_block"]).groupBy("player_id", "companion_id").agg(
        F.sum("_n").cast("long").alias("times")
    )
    if exclude is not None:
        pairs = pairs.join(exclude, ["player_id", "companion_id"], "left_anti")
    return top_k_per_group(pairs, ["player_id"], [F.col("times").desc(), F.col("companion_id").asc()], k)


TOP_COMPANIONS_ALL_SQL = """
WITH r AS (
  SELECT mp.match_id, mp.player_id FROM matches_players mp JOIN match_offer m ON m.id = mp.match_id
  WHERE m.start_time BETWEEN TIMESTAMP '2024-06-10 12:00:00' AND TIMESTAMP '2024-07-01 12:00:00'),
pm AS (SELECT DISTINCT match_id, player_id FROM r),
t AS (
  SELECT pm.player_id, r.player_id AS companion_id, count(*) AS times
  FROM pm JOIN r ON r.match_id = pm.match_id GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY times DESC, companion_id) AS position FROM t)
SELECT player_id, companion_id, CAST(times AS BIGINT) AS times, CAST(position AS INTEGER) AS position
FROM ranked WHERE position <= 10
"""


def friend_suggestions(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, weeks: int = 3, k: int = 10
) -> DataFrame:
    """For every player, the ``k`` players they most often shared recent matches with who are not
    yet approved friends (in either request direction) and not the player.

    The two desk accounts, which stand for many people, and ids that no player
    has neither get suggestions nor are suggested.
    """
    people = read_table(spark, root, "players").where(~F.col("id").isin(*DESK_ACCOUNTS)).select(F.col("id").alias("player_id"))
    signups = _recent_signups(spark, root, as_of, weeks).join(people, "player_id", "left_semi")
    approved = read_table(spark, root, "friend_requests").where(F.col("status") == "approved")
    friends = approved.select(
        F.col("initiator_user_id").alias("player_id"), F.col("target_user_id").alias("companion_id")
    ).unionByName(
        approved.select(F.col("target_user_id").alias("player_id"), F.col("initiator_user_id").alias("companion_id"))
    )
    selves = signups.select("player_id").distinct().withColumn("companion_id", F.col("player_id"))
    return companions(signups, k, exclude=friends.unionByName(selves).distinct())


FRIEND_SUGGESTIONS_SQL = """
WITH r AS (
  SELECT mp.match_id, mp.player_id FROM matches_players mp JOIN match_offer m ON m.id = mp.match_id
  WHERE m.start_time BETWEEN TIMESTAMP '2024-06-10 12:00:00' AND TIMESTAMP '2024-07-01 12:00:00'
    AND mp.player_id IN (SELECT id FROM players WHERE id NOT IN (1, 2))),
pm AS (SELECT DISTINCT match_id, player_id FROM r),
f AS (SELECT initiator_user_id AS a, target_user_id AS b FROM friend_requests WHERE status = 'approved'
      UNION SELECT target_user_id, initiator_user_id FROM friend_requests WHERE status = 'approved'),
t AS (
  SELECT pm.player_id, r.player_id AS companion_id, count(*) AS times
  FROM pm JOIN r ON r.match_id = pm.match_id
  WHERE r.player_id <> pm.player_id
    AND NOT EXISTS (SELECT 1 FROM f WHERE f.a = pm.player_id AND f.b = r.player_id)
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY times DESC, companion_id) AS position FROM t)
SELECT player_id, companion_id, CAST(times AS BIGINT) AS times, CAST(position AS INTEGER) AS position
FROM ranked WHERE position <= 10
"""


# ---------------------------------------------------------------- day parts


def match_day_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every match labelled night, morning, day or evening by its start hour."""
    return read_table(spark, root, "match_offer").select(
        F.col("id").alias("match_id"), "start_time", day_part("start_time").alias("day_part")
    )


_DAY_PART_SQL = """CASE WHEN hour(m.start_time) < 6 THEN 'night' WHEN hour(m.start_time) < 12 THEN 'morning'
                 WHEN hour(m.start_time) < 18 THEN 'day' ELSE 'evening' END"""

MATCH_DAY_PARTS_SQL = f"""
SELECT m.id AS match_id, m.start_time, {_DAY_PART_SQL} AS day_part FROM match_offer m
"""


def signups_by_day_part(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up rows of existing matches per part of day of the match start, with their share."""
    matches = read_table(spark, root, "match_offer").select(
        F.col("id").alias("match_id"), day_part("start_time").alias("day_part")
    )
    counts = (
        read_table(spark, root, "matches_players")
        .select("match_id")
        .join(matches, "match_id")
        .groupBy("day_part")
        .agg(F.count("*").alias("signups"))
    )
    # At most four rows, so the share's total is taken over one small window.
    return counts.withColumn("share", F.col("signups") / F.sum("signups").over(Window.partitionBy()))


SIGNUPS_BY_DAY_PART_SQL = f"""
WITH c AS (
  SELECT {_DAY_PART_SQL} AS day_part, count(*) AS signups
  FROM matches_players mp JOIN match_offer m ON m.id = mp.match_id GROUP BY 1)
SELECT day_part, CAST(signups AS BIGINT) AS signups, signups / sum(signups) OVER () AS share FROM c
"""


# ---------------------------------------------------------------- monthly stadium reports


def stadium_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per stadium and month: matches, sign-up rows, seats offered and the fill rate."""
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "max_players")
    matches = (
        read_table(spark, root, "match_offer")
        .select(F.col("id").alias("match_id"), "stadium_id", month_start("start_time").alias("month"))
        .join(stadiums, "stadium_id")
    )
    counts = _signup_counts(read_table(spark, root, "matches_players").select("match_id"))
    return (
        matches.join(counts, "match_id", "left")
        .groupBy("stadium_id", "month")
        .agg(
            F.count("*").alias("matches"),
            F.coalesce(F.sum("signups"), F.lit(0)).cast("long").alias("signups"),
            F.sum("max_players").cast("long").alias("seats"),
        )
        .withColumn("fill_rate", F.col("signups") / F.col("seats"))
    )


STADIUM_UTILISATION_SQL = """
WITH n AS (SELECT match_id, count(*) AS c FROM matches_players GROUP BY match_id)
SELECT m.stadium_id, CAST(date_trunc('month', m.start_time) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS matches, CAST(coalesce(sum(n.c), 0) AS BIGINT) AS signups,
       CAST(sum(s.max_players) AS BIGINT) AS seats,
       coalesce(sum(n.c), 0) / sum(s.max_players) AS fill_rate
FROM match_offer m JOIN stadiums s ON s.id = m.stadium_id LEFT JOIN n ON n.match_id = m.id
GROUP BY 1, 2
"""


def stadium_load_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per stadium, weekday (Monday = 0) and start hour: matches, sign-ups, seats and fill rate.

    The week profile of each pitch over the whole schedule, for staffing and
    for placing price bands.  Sign-ups are counted per match first (partial
    aggregation), so a crowded match costs one row in the final grouping.
    """
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "max_players")
    matches = (
        read_table(spark, root, "match_offer")
        .select(
            F.col("id").alias("match_id"),
            "stadium_id",
            F.weekday("start_time").alias("weekday"),
            F.hour("start_time").alias("hour"),
        )
        .join(stadiums, "stadium_id")
    )
    counts = _signup_counts(read_table(spark, root, "matches_players").select("match_id"))
    return (
        matches.join(counts, "match_id", "left")
        .groupBy("stadium_id", "weekday", "hour")
        .agg(
            F.count("*").alias("matches"),
            F.coalesce(F.sum("signups"), F.lit(0)).cast("long").alias("signups"),
            F.sum("max_players").cast("long").alias("seats"),
        )
        .withColumn("fill_rate", F.col("signups") / F.col("seats"))
    )


STADIUM_LOAD_BY_HOUR_SQL = """
WITH n AS (SELECT match_id, count(*) AS c FROM matches_players GROUP BY match_id)
SELECT m.stadium_id, CAST(isodow(m.start_time) - 1 AS INTEGER) AS weekday, CAST(hour(m.start_time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS matches, CAST(coalesce(sum(n.c), 0) AS BIGINT) AS signups,
       CAST(sum(s.max_players) AS BIGINT) AS seats,
       coalesce(sum(n.c), 0) / sum(s.max_players) AS fill_rate
FROM match_offer m JOIN stadiums s ON s.id = m.stadium_id LEFT JOIN n ON n.match_id = m.id
GROUP BY 1, 2, 3
"""


def signup_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per stadium: every sign-up row pays the cheapest holding band of its match."""
    matches = read_table(spark, root, "match_offer").where(F.col("stadium_id").isNotNull()).select(
        F.col("id").alias("match_id"),
        "stadium_id",
        month_start("start_time").alias("month"),
        seconds_of_day("start_time").alias("_t"),
    )
    holds = band_holds(F.col("_t"), "tarif_starts", "tarif_ends", wrap=True)
    priced = (
        matches.join(_bands(spark, root), (F.col("stadium_id") == F.col("_band_stadium")) & holds, "left")
        .groupBy("match_id", "stadium_id", "month")
        .agg(F.min("price").alias("price"))
    )
    counts = _signup_counts(read_table(spark, root, "matches_players").select("match_id"))
    return (
        priced.join(counts, "match_id")
        .groupBy("stadium_id", "month")
        .agg(
            F.sum(F.when(F.col("price").isNotNull(), F.col("signups")).otherwise(0)).cast("long").alias("priced_signups"),
            F.sum(F.when(F.col("price").isNull(), F.col("signups")).otherwise(0)).cast("long").alias("unpriced_signups"),
            F.sum(F.col("price") * F.col("signups")).cast("decimal(20,2)").alias("revenue"),
        )
    )


SIGNUP_REVENUE_SQL = """
WITH m AS (
  SELECT id, stadium_id, CAST(date_trunc('month', start_time) AS DATE) AS month,
         hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS t
  FROM match_offer WHERE stadium_id IS NOT NULL),
p AS (
  SELECT m.id, m.stadium_id, m.month, min(t.price) AS price
  FROM m LEFT JOIN tariffs t ON t.stadium_id = m.stadium_id AND (
    CASE WHEN t.tarif_starts > t.tarif_ends THEN m.t >= t.tarif_starts OR m.t <= t.tarif_ends
         ELSE m.t BETWEEN t.tarif_starts AND t.tarif_ends END)
  GROUP BY 1, 2, 3)
SELECT p.stadium_id, p.month,
       CAST(count(p.price) AS BIGINT) AS priced_signups,
       CAST(count(*) - count(p.price) AS BIGINT) AS unpriced_signups,
       CAST(sum(p.price) AS DECIMAL(20, 2)) AS revenue
FROM matches_players mp JOIN p ON p.id = mp.match_id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- signup_calendar


def signup_calendar(
    spark: SparkSession, root: str, stadium: int = 1, start: date = date(2024, 8, 1), days: int = 31
) -> DataFrame:
    """Every day from ``start`` for ``days`` days with 1 when the stadium had a match that day."""
    end = shift(datetime.combine(start, datetime.min.time()), days=days)
    played = (
        read_table(spark, root, "match_offer")
        .where(
            (F.col("stadium_id") == stadium)
            & (F.col("start_time") >= ntz(datetime.combine(start, datetime.min.time())))
            & (F.col("start_time") < ntz(end))
        )
        .select(F.to_date("start_time").alias("day"))
        .distinct()
        .withColumn("day_matched", F.lit(1))
    )
    calendar = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    return calendar.join(played, "day", "left").select(
        "day", F.coalesce(F.col("day_matched"), F.lit(0)).alias("day_matched")
    )


SIGNUP_CALENDAR_SQL = """
WITH days AS (SELECT CAST(DATE '2024-08-01' + INTERVAL (i) DAY AS DATE) AS day FROM range(31) t(i)),
played AS (SELECT DISTINCT CAST(start_time AS DATE) AS day FROM match_offer WHERE stadium_id = 1)
SELECT d.day, CAST(CASE WHEN p.day IS NULL THEN 0 ELSE 1 END AS INTEGER) AS day_matched
FROM days d LEFT JOIN played p ON p.day = d.day
"""


# ---------------------------------------------------------------- approximate reports


def approx_distinct_players_by_stadium(spark: SparkSession, root: str, log_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct players signed up per stadium and month.

    The sketch keeps the hashes themselves while they are few, so small groups
    are as good as exact; large ones have a standard error of about 0.8%.
    """
    matches = read_table(spark, root, "match_offer").where(F.col("stadium_id").isNotNull()).select(
        F.col("id").alias("match_id"), "stadium_id", month_start("start_time").alias("month")
    )
    return (
        read_table(spark, root, "matches_players")
        .select("match_id", "player_id")
        .join(matches, "match_id")
        .groupBy("stadium_id", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("player_id", log_registers)).cast("double").alias("approx_players"))
    )


# ---------------------------------------------------------------- signup_clashes


def signup_clashes(spark: SparkSession, root: str, hours: float = 4) -> DataFrame:
    """Pairs of different matches of one player that start at most ``hours`` apart."""
    matches = read_table(spark, root, "match_offer").select(
        F.col("id").alias("match_id"), "start_time", epoch_seconds("start_time").alias("_s")
    )
    signed = read_table(spark, root, "matches_players").select("player_id", "match_id").distinct().join(matches, "match_id")
    return close_pairs(signed, "player_id", "match_id", "_s", int(hours * 3600), carry="start_time").select(
        "player_id",
        F.col("_item_a").alias("match_a"),
        F.col("_item_b").alias("match_b"),
        F.col("_carry_a").alias("start_a"),
        F.col("_carry_b").alias("start_b"),
    )


SIGNUP_CLASHES_SQL = """
WITH d AS (
  SELECT DISTINCT mp.player_id, mp.match_id, m.start_time
  FROM matches_players mp JOIN match_offer m ON m.id = mp.match_id)
SELECT a.player_id, a.match_id AS match_a, b.match_id AS match_b, a.start_time AS start_a, b.start_time AS start_b
FROM d a JOIN d b ON a.player_id = b.player_id AND a.match_id < b.match_id
 AND abs(epoch(a.start_time) - epoch(b.start_time)) <= 14400
"""


# ---------------------------------------------------------------- players_with_signups


def players_with_signups(spark: SparkSession, root: str) -> DataFrame:
    """Players with at least one sign-up row, each listed once."""
    signed = read_table(spark, root, "matches_players").select(F.col("player_id").alias("id"))
    return read_table(spark, root, "players").join(signed, "id", "left_semi").dropDuplicates(["id"])


PLAYERS_WITH_SIGNUPS_SQL = """
SELECT DISTINCT * FROM players WHERE id IN (SELECT player_id FROM matches_players)
"""
