"""Table maintenance: archiving, cascading and restricted deletes, re-keying, audit logs, fixes.

Parquet cannot be updated in place, so every job reads one snapshot folder and
writes the next state of the tables it changes to an output folder (see
:mod:`pitchbook.sources.sinks`).  Each job returns the rows its change is
about, so a caller can check the change before publishing the new state.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.functions.text import comparable
from pitchbook.functions.timecols import ntz, parse_day_month_time, years_before
from pitchbook.sources.sinks import append_rows, default_output, replace_part, write_table
from pitchbook.sources.tables import DEFAULT_AS_OF, read_table


def _players_once(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Players with one row per id (rows sharing an id are copies)."""
    return read_table(spark, root, "players").select("id", *cols).dropDuplicates(["id"])


# ---------------------------------------------------------------- archive_expired


def archive_expired(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    weeks: int = 4,
) -> DataFrame:
    """Move sign-ups of matches that started over ``weeks`` weeks ago into the history table.

    Matches that some media row names stay live with their sign-ups.  The set
    of purged matches is computed once and written, so the history, the
    new ``match_offer`` and the new ``matches_players`` all follow the same
    decision.  History is the part of its cutoff in the history table; a rerun
    replaces that part, even by an empty one, instead of appending twice.  Returns the history rows.
    """
    out = out or default_output(spark, "archive_expired", root)
    cutoff = as_of - timedelta(weeks=weeks)
    matches = read_table(spark, root, "match_offer")
    signups = read_table(spark, root, "matches_players")
    media = read_table(spark, root, "media").select(F.col("match_id").alias("id"))
    purged = write_table(
        matches.where(F.col("start_time") < ntz(cutoff))
        .join(media, "id", "left_anti")
        .select(F.col("id").alias("match_id"), "start_time", "stadium_id"),
        f"{out}/archived_matches",
    )
    stadiums = read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "address")
    players = _players_once(spark, root, "firstname").withColumnRenamed("id", "player_id")
    history = (
        signups.join(purged, "match_id")
        .join(stadiums, "stadium_id", "left")
        .join(players, "player_id", "left")
        .select(
            "match_id",
            F.col("start_time").alias("match_time"),
            F.col("address").alias("stad_addr"),
            F.col("firstname").alias("player_name"),
            "player_id",
        )
    )
    history = replace_part(history, f"{out}/match_history", cutoff.strftime("cutoff-%Y-%m-%dT%H%M%S"))
    gone = purged.select(F.col("match_id").alias("id"))
    write_table(matches.join(gone, "id", "left_anti"), f"{out}/match_offer")
    write_table(signups.join(purged.select("match_id"), "match_id", "left_anti"), f"{out}/matches_players")
    return history


ARCHIVE_EXPIRED_SQL = """
WITH purged AS (
  SELECT id, start_time, stadium_id FROM match_offer
  WHERE start_time < TIMESTAMP '2024-06-03 12:00:00'
    AND id NOT IN (SELECT match_id FROM media WHERE match_id IS NOT NULL)),
p AS (SELECT DISTINCT id, firstname FROM players)
SELECT mp.match_id, pu.start_time AS match_time, s.address AS stad_addr, p.firstname AS player_name, mp.player_id
FROM matches_players mp JOIN purged pu ON pu.id = mp.match_id
LEFT JOIN stadiums s ON s.id = pu.stadium_id
LEFT JOIN p ON p.id = mp.player_id
"""


# ---------------------------------------------------------------- cascade_match_delete


def cascade_match_delete(spark: SparkSession, root: str, out: str | None = None, stadium: int = 1) -> DataFrame:
    """Delete every match of ``stadium`` and, with them, their sign-ups.

    Sign-ups naming unknown matches are kept: the cascade only follows the
    deleted rows.  Returns the sign-ups that remain.
    """
    out = out or default_output(spark, "cascade_match_delete", root)
    matches = read_table(spark, root, "match_offer")
    doomed = matches.where(F.col("stadium_id") == stadium).select(F.col("id").alias("match_id"))
    remaining = read_table(spark, root, "matches_players").join(doomed, "match_id", "left_anti")
    write_table(matches.where(~F.coalesce(F.col("stadium_id") == stadium, F.lit(False))), f"{out}/match_offer")
    return write_table(remaining, f"{out}/matches_players")


CASCADE_MATCH_DELETE_SQL = """
SELECT match_id, player_id, signed_at FROM matches_players
WHERE match_id NOT IN (SELECT id FROM match_offer WHERE stadium_id = 1)
"""


# ---------------------------------------------------------------- rekey_duplicate_players


def rekey_duplicate_players(spark: SparkSession, root: str) -> DataFrame:
    """Carry the smallest id of each group of players sharing an email into the sign-ups.

    The key map is one row per player id, built with an aggregation (partial
    on the map side) and a join, so a hot address costs no more than any
    other; AQE splits a hot player id on the sign-up side of the join.
    """
    players = read_table(spark, root, "players").select("id", comparable(F.col("email")).alias("_email")).where(
        F.col("_email").isNotNull()
    )
    survivors = players.groupBy("_email").agg(F.min("id").alias("_survivor"))
    key_map = (
        players.join(survivors, "_email")
        .where(F.col("id") != F.col("_survivor"))
        .select(F.col("id").alias("player_id"), "_survivor")
        .dropDuplicates(["player_id"])
    )
    return (
        read_table(spark, root, "matches_players")
        .join(key_map, "player_id", "left")
        .select(
            "match_id",
            F.coalesce(F.col("_survivor"), F.col("player_id")).alias("player_id"),
            F.col("player_id").alias("old_player_id"),
            "signed_at",
        )
    )


REKEY_DUPLICATE_PLAYERS_SQL = """
WITH k AS (SELECT id, lower(trim(email)) AS e FROM players WHERE email IS NOT NULL),
m AS (SELECT k.id, min(k2.id) AS survivor FROM k JOIN k k2 ON k.e = k2.e GROUP BY k.id)
SELECT mp.match_id, coalesce(m.survivor, mp.player_id) AS player_id, mp.player_id AS old_player_id, mp.signed_at
FROM matches_players mp LEFT JOIN m ON m.id = mp.player_id
"""


# ---------------------------------------------------------------- audit logs


def audit_player_inserts(
    spark: SparkSession, root: str, out: str | None = None, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Log every inserted player row (the ``players`` table is the batch) and append the log."""
    out = out or default_output(spark, "audit_player_inserts", root)
    log = read_table(spark, root, "players").select(
        ntz(as_of).alias("created_at"),
        F.col("id").alias("player_id"),
        F.col("lastname").alias("player_lastname"),
        F.col("phone").alias("player_phone"),
    )
    append_rows(log, f"{out}/logs")
    return log


AUDIT_PLAYER_INSERTS_SQL = """
SELECT TIMESTAMP '2024-07-01 12:00:00' AS created_at, id AS player_id, lastname AS player_lastname,
       phone AS player_phone
FROM players
"""


def shop_log_rows(players: DataFrame, catalogs: DataFrame, products: DataFrame, at: F.Column) -> DataFrame:
    """One log row per inserted row of the three shop tables, stamped with ``at``."""

    def part(df: DataFrame, table: str, name: str) -> DataFrame:
        return df.select(
            at.alias("created_at"),
            F.lit(table).alias("table_name"),
            F.col("id").alias("primary_key_id"),
            F.col(name).alias("name"),
        )

    return (
        part(players, "players", "firstname")
        .unionByName(part(catalogs, "catalogs", "name"))
        .unionByName(part(products, "products", "name"))
    )


def audit_shop_inserts(
    spark: SparkSession, root: str, out: str | None = None, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Log the inserted rows of players, catalogs and products in one log and append it."""
    out = out or default_output(spark, "audit_shop_inserts", root)
    log = shop_log_rows(
        read_table(spark, root, "players"),
        read_table(spark, root, "catalogs"),
        read_table(spark, root, "products"),
        ntz(as_of),
    )
    append_rows(log, f"{out}/shop_logs")
    return log


AUDIT_SHOP_INSERTS_SQL = """
SELECT TIMESTAMP '2024-07-01 12:00:00' AS created_at, 'players' AS table_name, id AS primary_key_id,
       firstname AS name FROM players
UNION ALL SELECT TIMESTAMP '2024-07-01 12:00:00', 'catalogs', id, name FROM catalogs
UNION ALL SELECT TIMESTAMP '2024-07-01 12:00:00', 'products', id, name FROM products
"""


# ---------------------------------------------------------------- profiles


def keep_newest_profiles(spark: SparkSession, root: str, out: str | None = None, n: int = 5) -> DataFrame:
    """Keep the ``n`` most recently created profiles and write them as the new table.

    ``orderBy(...).limit(n)`` plans as a per-partition top-``n`` followed by one
    small merge, so no partition ever sorts the whole table.
    """
    out = out or default_output(spark, "keep_newest_profiles", root)
    newest = (
        read_table(spark, root, "profiles")
        .orderBy(F.col("created_at").desc_nulls_last(), F.col("player_id").desc())
        .limit(n)
    )
    return write_table(newest, f"{out}/profiles")


KEEP_NEWEST_PROFILES_SQL = """
SELECT * FROM profiles ORDER BY created_at DESC NULLS LAST, player_id DESC LIMIT 5
"""


def flag_minor_profiles(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, years: int = 18) -> DataFrame:
    """Set ``is_active`` to 1 on profiles born after ``as_of`` minus ``years`` calendar years."""
    limit = years_before(as_of, years)
    return read_table(spark, root, "profiles").select(
        "player_id",
        "birthday",
        F.when(F.col("birthday") > F.lit(limit), F.lit(1)).otherwise(F.col("is_active")).alias("is_active"),
    )


FLAG_MINOR_PROFILES_SQL = """
SELECT player_id, birthday,
       CASE WHEN birthday > DATE '2006-07-01' THEN 1 ELSE is_active END AS is_active
FROM profiles
"""


# ---------------------------------------------------------------- messages and media


def purge_future_messages(
    spark: SparkSession, root: str, out: str | None = None, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Delete messages dated after midnight of ``as_of``'s day; write and return the rest."""
    out = out or default_output(spark, "purge_future_messages", root)
    cut = datetime(as_of.year, as_of.month, as_of.day)
    kept = read_table(spark, root, "messages").where(F.col("created_at") <= ntz(cut))
    return write_table(kept, f"{out}/messages")


PURGE_FUTURE_MESSAGES_SQL = """
SELECT * FROM messages WHERE created_at <= TIMESTAMP '2024-07-01 00:00:00'
"""


def backfill_media_times(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fill missing creation and update times of media with ``as_of``, each column on its own."""
    now = ntz(as_of)
    return read_table(spark, root, "media").select(
        "id",
        F.coalesce(F.col("created_at"), now).alias("created_at"),
        F.coalesce(F.col("updated_at"), now).alias("updated_at"),
    )


BACKFILL_MEDIA_TIMES_SQL = """
SELECT id, coalesce(created_at, TIMESTAMP '2024-07-01 12:00:00') AS created_at,
       coalesce(updated_at, TIMESTAMP '2024-07-01 12:00:00') AS updated_at
FROM media
"""


# ---------------------------------------------------------------- products


PRODUCT_COLUMNS = ["id", "name", "description", "price", "catalog_id", "stock"]


def migrate_product_times(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turn the legacy ``d.m.yyyy H:mm`` text times of products into timestamps.

    Texts that don't parse become NULL in the new table and are kept aside in
    a reject set with the product id and the column.  Returns the new table.
    """
    out = out or default_output(spark, "migrate_product_times", root)
    products = read_table(spark, root, "products")
    parsed = products.select(
        *PRODUCT_COLUMNS,
        "created_at",
        "updated_at",
        parse_day_month_time("created_at").alias("_created"),
        parse_day_month_time("updated_at").alias("_updated"),
    )
    rejects = parsed.select(
        "id",
        F.explode(
            F.array(
                F.when(F.col("created_at").isNotNull() & F.col("_created").isNull(),
                       F.struct(F.lit("created_at").alias("column_name"), F.col("created_at").alias("value"))),
                F.when(F.col("updated_at").isNotNull() & F.col("_updated").isNull(),
                       F.struct(F.lit("updated_at").alias("column_name"), F.col("updated_at").alias("value"))),
            )
        ).alias("r"),
    ).where(F.col("r").isNotNull()).select("id", "r.column_name", "r.value")
    write_table(rejects, f"{out}/product_time_rejects")
    migrated = parsed.select(
        *PRODUCT_COLUMNS, F.col("_created").alias("created_at"), F.col("_updated").alias("updated_at")
    )
    return write_table(migrated, f"{out}/products")


def day_month_time_sql(col: str) -> str:
    """DuckDB expression parsing legacy 'd.m.yyyy H:mm' text, for reference SQL."""
    return (
        f"try_strptime(regexp_extract({col}, '^\\s*([0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}} "
        f"[0-9]{{1,2}}:[0-9]{{2}})\\s*$', 1), '%d.%m.%Y %H:%M')"
    )


MIGRATE_PRODUCT_TIMES_SQL = f"""
SELECT id, name, description, price, catalog_id, stock,
       {day_month_time_sql('created_at')} AS created_at,
       {day_month_time_sql('updated_at')} AS updated_at
FROM products
"""


def stamp_changes(old: DataFrame, new: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stamp the rows of a new product snapshot against the old one.

    ``old`` carries parsed ``created_at`` and ``updated_at`` timestamps.  New
    ids get ``as_of`` for both times; existing ids keep their creation time and
    get ``as_of`` as update time only when a value column changed (NULL-safe).
    One key join, no per-row Python.
    """
    now = ntz(as_of)
    values = [c for c in PRODUCT_COLUMNS if c != "id"]
    prior = old.select("id", *[F.col(c).alias(f"_old_{c}") for c in values], "created_at", "updated_at",
                       F.lit(True).alias("_seen"))
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return new.select(*PRODUCT_COLUMNS).join(prior, "id", "left").select(
        *PRODUCT_COLUMNS,
        F.when(F.col("_seen"), F.col("created_at")).otherwise(now).alias("created_at"),
        F.when(F.col("_seen").isNull() | changed, now).otherwise(F.col("updated_at")).alias("updated_at"),
    )


# ---------------------------------------------------------------- copy_players


def copy_players(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    ids: Iterable[int] = (1,),
    columns: Sequence[str] = ("id", "firstname"),
    move: bool = False,
) -> DataFrame:
    """Copy chosen player rows and columns into another namespace, optionally moving them.

    The chosen rows are appended to the target table; with ``move`` the
    source's next state loses them.  Returns the copied rows.
    """
    out = out or default_output(spark, "copy_players", root)
    wanted = [int(i) for i in ids]
    players = read_table(spark, root, "players")
    chosen = players.where(F.col("id").isin(wanted))
    copied = chosen.select(*columns)
    append_rows(copied, f"{out}/target/players")
    if move:
        write_table(players.where(~F.col("id").isin(wanted)), f"{out}/players")
    return copied


COPY_PLAYERS_SQL = """
SELECT id, firstname FROM players WHERE id IN (1)
"""


# ---------------------------------------------------------------- restrict_player_delete


def restrict_player_delete(
    spark: SparkSession, root: str, out: str | None = None, as_of: datetime = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Delete players without a sign-up in the last ``days`` days unless other rows refer to them.

    A doomed player is blocked when a profile or a media row (as owner) names
    them; blocked players stay.  Returns one row per doomed id with
    ``blocked`` and writes the players table without the deleted ids.
    """
    out = out or default_output(spark, "restrict_player_delete", root)
    players = read_table(spark, root, "players")
    recent = read_table(spark, root, "matches_players").where(
        (F.col("signed_at") >= ntz(as_of - timedelta(days=days))) & (F.col("signed_at") <= ntz(as_of))
    ).select(F.col("player_id").alias("id"))
    doomed = players.select("id").distinct().join(recent, "id", "left_anti")
    refs = (
        read_table(spark, root, "profiles").select(F.col("player_id").alias("id"))
        .unionByName(read_table(spark, root, "media").select(F.col("user_id").alias("id")))
        .distinct()
        .withColumn("_ref", F.lit(True))
    )
    decided = write_table(
        doomed.join(refs, "id", "left").select(
            F.col("id").alias("player_id"), F.coalesce(F.col("_ref"), F.lit(False)).alias("blocked")
        ),
        f"{out}/player_deletes",
    )
    deleted = decided.where(~F.col("blocked")).select(F.col("player_id").alias("id"))
    write_table(players.join(deleted, "id", "left_anti"), f"{out}/players")
    return decided


RESTRICT_PLAYER_DELETE_SQL = """
WITH doomed AS (
  SELECT DISTINCT id FROM players
  WHERE id NOT IN (SELECT player_id FROM matches_players
                   WHERE signed_at BETWEEN TIMESTAMP '2024-04-02 12:00:00' AND TIMESTAMP '2024-07-01 12:00:00'))
SELECT id AS player_id,
       (id IN (SELECT player_id FROM profiles) OR id IN (SELECT user_id FROM media WHERE user_id IS NOT NULL))
         AS blocked
FROM doomed
"""
