"""Social reports: friends, messages and likes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.functions.timecols import years_before
from pitchbook.operators.ranking import top_k_per_group
from pitchbook.sources.tables import DEFAULT_AS_OF, read_table


def _approved(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "friend_requests").where(F.col("status") == "approved").select(
        "initiator_user_id", "target_user_id"
    )


def _friends_of(spark: SparkSession, root: str, user: int) -> DataFrame:
    """Distinct users linked to ``user`` by an approved request in either direction."""
    approved = _approved(spark, root)
    return (
        approved.where(F.col("initiator_user_id") == user)
        .select(F.col("target_user_id").alias("friend_id"))
        .union(approved.where(F.col("target_user_id") == user).select(F.col("initiator_user_id").alias("friend_id")))
        .distinct()
    )


# ---------------------------------------------------------------- top_correspondent


def top_correspondent(spark: SparkSession, root: str, user: int = 1) -> DataFrame:
    """The approved friend who exchanged most messages with ``user``, in two precedence modes.

    T holds targets of approved requests ``user`` sent, I initiators of approved
    requests ``user`` received.  Mode 'default' counts messages to ``user``
    from a friend and from ``user`` to a friend.  Mode 'literal' keeps the
    legacy filter ``a AND b OR c`` as written: it also counts every message
    sent by a member of I, and every message received by a member of I.
    """
    approved = _approved(spark, root)
    in_t = approved.where(F.col("initiator_user_id") == user).select(F.col("target_user_id").alias("_f")).distinct()
    in_i = approved.where(F.col("target_user_id") == user).select(F.col("initiator_user_id").alias("_f")).distinct()
    flags = in_t.withColumn("_t", F.lit(True)).join(in_i.withColumn("_i", F.lit(True)), "_f", "full").select(
        "_f", F.coalesce("_t", F.lit(False)).alias("_t"), F.coalesce("_i", F.lit(False)).alias("_i")
    )
    sender = flags.select(F.col("_f").alias("from_user_id"), F.col("_t").alias("_ft"), F.col("_i").alias("_fi"))
    recipient = flags.select(F.col("_f").alias("to_user_id"), F.col("_t").alias("_tt"), F.col("_i").alias("_ti"))
    msgs = (
        read_table(spark, root, "messages")
        .select("from_user_id", "to_user_id")
        .join(sender, "from_user_id", "left")
        .join(recipient, "to_user_id", "left")
        .na.fill(False, ["_ft", "_fi", "_tt", "_ti"])
    )
    to_me, from_me = F.col("to_user_id") == user, F.col("from_user_id") == user
    ft, fi, tt, ti = F.col("_ft"), F.col("_fi"), F.col("_tt"), F.col("_ti")

    def credit(mode: str, cond: Column, who: str) -> Column:
        return F.when(cond, F.struct(F.lit(mode).alias("mode"), F.col(who).alias("user_id")))

    credits = F.array(
        credit("default", to_me & (ft | fi), "from_user_id"),
        credit("default", from_me & (tt | ti), "to_user_id"),
        credit("literal", (to_me & ft) | fi, "from_user_id"),
        credit("literal", (from_me & tt) | ti, "to_user_id"),
    )
    totals = (
        msgs.select(F.explode(F.filter(credits, lambda c: c.isNotNull())).alias("c"))
        .select("c.mode", "c.user_id")
        .groupBy("mode", "user_id")
        .agg(F.count("*").alias("total_messages"))
    )
    return top_k_per_group(totals, ["mode"], [F.col("total_messages").desc(), F.col("user_id").asc()], 1).select(
        "mode", "user_id", "total_messages"
    )


TOP_CORRESPONDENT_SQL = """
WITH a AS (SELECT * FROM friend_requests WHERE status = 'approved'),
t AS (SELECT DISTINCT target_user_id AS f FROM a WHERE initiator_user_id = 1),
i AS (SELECT DISTINCT initiator_user_id AS f FROM a WHERE target_user_id = 1),
c AS (
  SELECT 'default' AS mode, from_user_id AS user_id FROM messages
   WHERE to_user_id = 1 AND (from_user_id IN (SELECT f FROM t) OR from_user_id IN (SELECT f FROM i))
  UNION ALL
  SELECT 'default', to_user_id FROM messages
   WHERE from_user_id = 1 AND (to_user_id IN (SELECT f FROM t) OR to_user_id IN (SELECT f FROM i))
  UNION ALL
  SELECT 'literal', from_user_id FROM messages
   WHERE to_user_id = 1 AND from_user_id IN (SELECT f FROM t) OR from_user_id IN (SELECT f FROM i)
  UNION ALL
  SELECT 'literal', to_user_id FROM messages
   WHERE from_user_id = 1 AND to_user_id IN (SELECT f FROM t) OR to_user_id IN (SELECT f FROM i)),
s AS (SELECT mode, user_id, count(*) AS total_messages FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY mode ORDER BY total_messages DESC, user_id) AS rn FROM s)
SELECT mode, user_id, CAST(total_messages AS BIGINT) AS total_messages FROM r WHERE rn = 1
"""


def top_correspondent_all(spark: SparkSession, root: str) -> DataFrame:
    """For every user, the approved friend with whom they exchanged most messages.

    Messages are first counted per ordered (sender, recipient) pair; each pair
    count is credited to both users, then kept only for approved friendships.
    """
    approved = _approved(spark, root)
    friends = (
        approved.select(F.col("initiator_user_id").alias("user_id"), F.col("target_user_id").alias("friend_id"))
        .union(approved.select(F.col("target_user_id").alias("user_id"), F.col("initiator_user_id").alias("friend_id")))
        .distinct()
    )
    pairs = read_table(spark, root, "messages").groupBy("from_user_id", "to_user_id").agg(F.count("*").alias("_n"))
    credited = pairs.select(
        F.col("to_user_id").alias("user_id"), F.col("from_user_id").alias("friend_id"), "_n"
    ).union(pairs.select(F.col("from_user_id").alias("user_id"), F.col("to_user_id").alias("friend_id"), "_n"))
    totals = (
        credited.join(friends, ["user_id", "friend_id"], "left_semi")
        .groupBy("user_id", "friend_id")
        .agg(F.sum("_n").alias("total_messages"))
    )
    return top_k_per_group(
        totals, ["user_id"], [F.col("total_messages").desc(), F.col("friend_id").asc()], 1
    ).select("user_id", "friend_id", "total_messages")


TOP_CORRESPONDENT_ALL_SQL = """
WITH a AS (SELECT * FROM friend_requests WHERE status = 'approved'),
f AS (SELECT initiator_user_id AS u, target_user_id AS f FROM a UNION SELECT target_user_id, initiator_user_id FROM a),
t AS (
  SELECT f.u AS user_id, f.f AS friend_id,
         (SELECT count(*) FROM messages m WHERE m.from_user_id = f.f AND m.to_user_id = f.u)
       + (SELECT count(*) FROM messages m WHERE m.from_user_id = f.u AND m.to_user_id = f.f) AS total_messages
  FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_messages DESC, friend_id) AS rn
      FROM t WHERE total_messages > 0)
SELECT user_id, friend_id, CAST(total_messages AS BIGINT) AS total_messages FROM r WHERE rn = 1
"""


# ---------------------------------------------------------------- friend_message_flags


def friend_message_flags(spark: SparkSession, root: str, user: int = 1) -> DataFrame:
    """Each message sent or received by ``user``, flagged when the other party is an approved friend."""
    friends = _friends_of(spark, root, user).withColumn("is_friend", F.lit(True))
    mine = (
        read_table(spark, root, "messages")
        .where((F.col("from_user_id") == user) | (F.col("to_user_id") == user))
        .select(
            "id",
            "from_user_id",
            "to_user_id",
            F.when(F.col("from_user_id") == user, F.col("to_user_id")).otherwise(F.col("from_user_id")).alias("other_id"),
        )
    )
    return mine.join(friends, mine["other_id"] == friends["friend_id"], "left").select(
        "id", "from_user_id", "to_user_id", "other_id", F.coalesce("is_friend", F.lit(False)).alias("is_friend")
    )


FRIEND_MESSAGE_FLAGS_SQL = """
WITH a AS (SELECT * FROM friend_requests WHERE status = 'approved'),
f AS (SELECT target_user_id AS f FROM a WHERE initiator_user_id = 1
      UNION SELECT initiator_user_id FROM a WHERE target_user_id = 1),
m AS (SELECT id, from_user_id, to_user_id,
             CASE WHEN from_user_id = 1 THEN to_user_id ELSE from_user_id END AS other_id
      FROM messages WHERE from_user_id = 1 OR to_user_id = 1)
SELECT m.*, m.other_id IN (SELECT f FROM f) AS is_friend FROM m
"""


# ---------------------------------------------------------------- likes


def likes_on_young_media(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, years: int = 10) -> DataFrame:
    """Likes received on media owned by users younger than ``years`` years."""
    young = read_table(spark, root, "profiles").where(F.col("birthday") > F.lit(years_before(as_of, years))).select(
        F.col("player_id").alias("user_id")
    )
    media = read_table(spark, root, "media").select("id", "user_id").join(young, "user_id", "left_semi").select(
        F.col("id").alias("media_id")
    )
    return read_table(spark, root, "likes").select("media_id").join(media, "media_id", "left_semi").agg(
        F.count("*").alias("total")
    )


LIKES_ON_YOUNG_MEDIA_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total FROM likes
WHERE media_id IN (SELECT id FROM media WHERE user_id IN (
  SELECT player_id FROM profiles WHERE birthday > DATE '2014-07-01'))
"""


def likes_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Likes given by women and by men, in one row; likes are counted per user before the join."""
    per_user = read_table(spark, root, "likes").groupBy("user_id").agg(F.count("*").alias("_n"))
    genders = read_table(spark, root, "profiles").select(F.col("player_id").alias("user_id"), "gender").distinct()
    joined = per_user.join(genders, "user_id")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("gender") == "f", F.col("_n"))), F.lit(0)).cast("long").alias("female_likes"),
        F.coalesce(F.sum(F.when(F.col("gender") == "m", F.col("_n"))), F.lit(0)).cast("long").alias("male_likes"),
    )


LIKES_BY_GENDER_SQL = """
SELECT CAST((SELECT count(*) FROM likes WHERE user_id IN (SELECT player_id FROM profiles WHERE gender = 'f')) AS BIGINT) AS female_likes,
       CAST((SELECT count(*) FROM likes WHERE user_id IN (SELECT player_id FROM profiles WHERE gender = 'm')) AS BIGINT) AS male_likes
"""


def message_party_names(spark: SparkSession, root: str) -> DataFrame:
    """Messages with sender and recipient translated to first names."""
    names = read_table(spark, root, "players").select("id", "firstname").dropDuplicates(["id"])
    sender = names.select(F.col("id").alias("from_user_id"), F.col("firstname").alias("sender_name"))
    recipient = names.select(F.col("id").alias("to_user_id"), F.col("firstname").alias("recipient_name"))
    return (
        read_table(spark, root, "messages")
        .select("id", "from_user_id", "to_user_id")
        .join(sender, "from_user_id", "left")
        .join(recipient, "to_user_id", "left")
        .select("id", "sender_name", "recipient_name")
    )


MESSAGE_PARTY_NAMES_SQL = """
WITH p AS (SELECT DISTINCT id, firstname FROM players)
SELECT m.id, s.firstname AS sender_name, r.firstname AS recipient_name
FROM messages m LEFT JOIN p s ON s.id = m.from_user_id LEFT JOIN p r ON r.id = m.to_user_id
"""
