"""Player accounts: registration in batches, and accounts of one person merged in every table."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.functions.text import comparable
from pitchbook.functions.timecols import ntz
from pitchbook.operators.components import components
from pitchbook.operators.ranking import consecutive_ids
from pitchbook.operators.rows import repeat_rows
from pitchbook.sources.sinks import default_output, read_earlier_parts, replace_part, stored, write_table
from pitchbook.sources.tables import DEFAULT_AS_OF, FOREIGN_KEYS, TABLES, read_table

#: Where players are named, besides their profiles.
NAMED_IN = [key for key in FOREIGN_KEYS if key.parent == "players" and key.table != "profiles"]


def linked_accounts(contacts: DataFrame) -> DataFrame:
    """``player_id`` and ``survivor_id`` of every account to be replaced.

    ``contacts`` has ``player_id, email, phone``, any number of rows per
    account.  Accounts that share an email (case and surrounding white space
    ignored) or a phone are linked, also through others; the smallest id of a
    group survives.  NULLs and blank emails link nobody.
    """
    email = F.when(comparable(F.col("email")) != "", F.concat(F.lit("email "), comparable(F.col("email"))))
    phone = F.concat(F.lit("phone "), F.col("phone").cast("string"))
    shared = contacts.select("player_id", F.explode(F.array(email, phone)).alias("contact")).where("contact IS NOT NULL")
    # One link per account and contact, to the first that has it, however many share it.
    first = shared.groupBy("contact").agg(F.min("player_id").alias("first"))
    links = shared.join(first, "contact").where("player_id <> first")
    return components(links, "player_id", "first").select(F.col("node").alias("player_id"), F.col("root").alias("survivor_id"))


def with_survivors(rows: DataFrame, columns: list[str], replaced: DataFrame) -> DataFrame:
    """``rows`` with the ids in ``columns`` replaced by those of the surviving accounts."""
    for column in columns:
        ids = replaced.select(F.col("player_id").alias("_old"), F.col("survivor_id").alias("_new"))
        rows = rows.join(ids, F.col(column) == F.col("_old"), "left").withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
    return rows


def merge_linked_accounts(
    spark: SparkSession, root: str, out: str | None = None, contacts: DataFrame | None = None
) -> DataFrame:
    """Merge accounts linked by their ``contacts`` and carry the surviving ids into every table that names players.

    Without ``contacts`` those in the players table count.
    Writes ``players`` without the replaced accounts, one profile per
    survivor at most (that of the group's smallest id with one) and all other
    tables with surviving ids.  Returns one row per replaced account: its
    survivor, whether its profile was kept, and how many values named it in
    each table.
    """
    out = out or default_output(spark, "merge_linked_accounts", root)
    players = read_table(spark, root, "players")
    contacts = players.select(F.col("id").alias("player_id"), "email", "phone") if contacts is None else contacts
    replaced = stored(linked_accounts(contacts), "replaced_accounts")
    write_table(players.join(replaced, F.col("id") == F.col("player_id"), "left_anti"), f"{out}/players")

    profiles = read_table(spark, root, "profiles")
    owners = with_survivors(profiles.select("player_id", F.col("player_id").alias("owner")), ["owner"], replaced)
    keepers = owners.groupBy("owner").agg(F.min("player_id").alias("player_id"))
    kept = profiles.join(keepers, "player_id").withColumn("player_id", F.col("owner")).select(*profiles.columns)
    write_table(kept, f"{out}/profiles")

    tables = {key.table: [k.column for k in NAMED_IN if k.table == key.table] for key in NAMED_IN}
    named = []
    for table, columns in tables.items():
        rows = read_table(spark, root, table)
        write_table(with_survivors(rows, columns, replaced), f"{out}/{table}")
        # Counted before the join, so that a busy player is one row of it.
        named += [rows.groupBy(F.col(c).alias("player_id")).agg(F.count("*").alias("n")).withColumn("table", F.lit(table)) for c in columns]
    uses = reduce(DataFrame.unionByName, named).join(replaced, "player_id", "left_semi").groupBy("player_id").agg(
        *[F.sum(F.when(F.col("table") == table, F.col("n"))).alias(table) for table in tables]
    )
    counts = [F.coalesce(F.col(t), F.lit(0)).alias("signups" if t == "matches_players" else t) for t in tables]
    return replaced.join(uses, "player_id", "left").join(keepers.select("player_id", F.lit(True).alias("kept")), "player_id", "left").select(
        "player_id", "survivor_id", F.coalesce("kept", F.lit(False)).alias("profile_kept"), *counts
    )


def _first_come(requests: DataFrame) -> DataFrame:
    """``place`` of the requests that get their ``phone`` and ``email``, taken in order of ``place``.

    A request that is first for both gets them, and all others that ask for
    either are out.  That is repeated for those still undecided, nearly none
    after the first round; the first of them is always decided.
    """
    won, open_ = None, stored(requests.select("place", "phone", "email"), "registrations")
    while not open_.isEmpty():
        phones = open_.groupBy("phone").agg(F.min("place").alias("first_phone"))
        emails = open_.where("email IS NOT NULL").groupBy("email").agg(F.min("place").alias("first_email"))
        firsts = open_.join(phones, "phone").join(emails, "email", "left").where(
            "place = first_phone AND place = coalesce(first_email, place)"
        )
        winners = stored(firsts.select("place", "phone", "email"), "registered")
        won = winners if won is None else won.unionByName(winners)
        left = open_.join(winners, "phone", "left_anti").join(winners, "email", "left_anti")
        open_ = stored(left.select("place", "phone", "email"), "registrations")
    return requests.select("place").limit(0) if won is None else won.select("place")


def register_players(
    spark: SparkSession, registrations: DataFrame, batch: int, out: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Register a batch of new players, in order of their ``id``, and number them on from the last player.

    A registration is refused if one accepted before it, in this batch or an
    earlier one, has the same phone or else the same email (case and
    surrounding white space ignored; NULL emails never conflict).  Accepted
    players are written to ``out/players`` and logged in ``out/logs``, as the
    part of their batch: a batch that runs again sees only earlier ones and
    replaces its own part with the same rows.  Returns ``source_id, batch,
    player_id, reason`` for every registration.
    """
    part = f"{batch:09d}"
    columns = TABLES["players"].columns
    earlier = read_earlier_parts(spark, f"{out}/players", part, TABLES["players"].ddl)
    last_id = earlier.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    # Copies of a registration share one place; only the first of them can be accepted.
    alike = registrations.groupBy(*columns).agg(F.count("*").alias("copies"))
    asked = consecutive_ids(alike, [F.asc_nulls_first(c) for c in columns], "place").withColumn("_email", comparable(F.col("email")))
    phones = earlier.select("phone").withColumn("held", F.lit(0).cast("long"))
    emails = earlier.select(comparable(F.col("email")).alias("_email")).where("_email IS NOT NULL")
    free = asked.join(phones, "phone", "left_anti").join(emails, "_email", "left_anti")
    accepted = _first_come(free.select("place", "phone", F.col("_email").alias("email")))
    numbered = consecutive_ids(accepted, [F.col("place")], "player_id", start=last_id + 1)

    decided = asked.join(numbered, "place", "left")
    holders = phones.unionByName(decided.where("player_id IS NOT NULL").select("phone", F.col("place").alias("held")))
    decided = stored(decided.join(holders, "phone", "left"), "decisions")
    players = decided.where("player_id IS NOT NULL").select(F.col("player_id").alias("id"), *columns[1:])
    written = replace_part(players, f"{out}/players", part)
    replace_part(
        written.select(ntz(as_of).alias("created_at"), F.col("id").alias("player_id"), F.col("lastname").alias("player_lastname"), F.col("phone").alias("player_phone")),
        f"{out}/logs", part,
    )
    reason = F.when(F.col("player_id").isNull(), F.when(F.col("held") < F.col("place"), "phone").otherwise("email"))
    first = decided.select(F.col("id").alias("source_id"), "player_id", reason.alias("reason"))
    others = repeat_rows(
        decided.select(
            F.col("id").alias("source_id"), F.lit(None).cast("long").alias("player_id"),
            F.coalesce(reason, F.lit("phone")).alias("reason"), (F.col("copies") - 1).alias("more"),
        ), "more",
    )
    return first.unionByName(others).select("source_id", F.lit(batch).alias("batch"), "player_id", "reason")
