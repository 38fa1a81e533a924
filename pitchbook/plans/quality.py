"""Data quality: declared tables, key and domain checks, references, validated loads.

The checks are plain joins and aggregations.  Uniqueness is decided with a
group-by on the key (partial aggregation on the map side) and a join back,
never with a window over the key, so one value held by a third of the rows is
split by AQE like any other skewed join key instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from pitchbook.functions.text import comparable
from pitchbook.operators.rows import repeat_rows
from pitchbook.sources.sinks import default_output, new_version
from pitchbook.sources.tables import TABLES, read_table, stored_schema_mismatches, table_path

NAMESPACE = "booking"


# ---------------------------------------------------------------- keys


def later_holders(df: DataFrame, key: Column, rank: str, value: Column) -> DataFrame:
    """Rows that come after the first row of their key group, ranked by ``rank``.

    Returns ``_r`` (the row's rank value), ``_v`` (``value`` of the row) and
    ``_holder`` (the rank of the group's first row), one row per rejected row
    occurrence.  Rows with a NULL key are never rejected.  Copies of the first
    row are all rejected but one.  Work is two aggregations and one join.
    """
    per_rank = (
        df.select(key.alias("_k"), F.col(rank).alias("_r"), value.alias("_v"))
        .where(F.col("_k").isNotNull())
        .groupBy("_k", "_r")
        .agg(F.count("*").alias("_n"), F.first("_v").alias("_v"))
    )
    holders = per_rank.groupBy("_k").agg(F.min("_r").alias("_holder"))
    rejected = per_rank.join(holders, "_k").select(
        "_r", "_v", "_holder", (F.col("_n") - F.when(F.col("_r") == F.col("_holder"), 1).otherwise(0)).alias("_n")
    )
    return repeat_rows(rejected, "_n")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Player rows that break the primary key (id) or the unique email and phone keys."""
    players = read_table(spark, root, "players")
    checks = {
        "id": (F.col("id"), F.col("id").cast("string")),
        "email": (comparable(F.col("email")), F.col("email")),
        "phone": (F.col("phone"), F.col("phone").cast("string")),
    }
    parts = [
        later_holders(players, key, "id", value).select(
            F.lit(name).alias("column_name"),
            F.col("_r").alias("id"),
            F.col("_v").alias("value"),
            F.col("_holder").alias("holder_id"),
        )
        for name, (key, value) in checks.items()
    ]
    return reduce(DataFrame.unionByName, parts)


CHECK_UNIQUE_SQL = """
WITH r AS (
  SELECT 'id' AS column_name, id, CAST(id AS VARCHAR) AS value,
         row_number() OVER (PARTITION BY id ORDER BY id) AS rn, min(id) OVER (PARTITION BY id) AS holder_id
  FROM players
  UNION ALL
  SELECT 'email', id, email, row_number() OVER (PARTITION BY lower(trim(email)) ORDER BY id),
         min(id) OVER (PARTITION BY lower(trim(email)))
  FROM players WHERE email IS NOT NULL
  UNION ALL
  SELECT 'phone', id, CAST(phone AS VARCHAR), row_number() OVER (PARTITION BY phone ORDER BY id),
         min(id) OVER (PARTITION BY phone)
  FROM players)
SELECT column_name, id, value, holder_id FROM r WHERE rn > 1
"""


# ---------------------------------------------------------------- domains


def domain_rules() -> dict[str, list[tuple[str, Column]]]:
    """Declared domains per table: (rule, predicate that breaks it).

    Lengths count Unicode characters; NULL passes every rule.
    """
    return {
        "players": [
            ("firstname_length", F.char_length("firstname") > 50),
            ("lastname_length", F.char_length("lastname") > 50),
            ("email_length", F.char_length("email") > 120),
        ],
        "stadiums": [
            ("address_length", F.char_length("address") > 50),
            ("photo_path_length", F.char_length("photo_path") > 255),
        ],
        "match_offer": [("places_range", ~F.col("places").between(0, 255))],
        "tariffs": [
            ("price_range", ~F.col("price").between(0, 9.99)),
            ("band_range", ~F.col("tarif_starts").between(0, 86399) | ~F.col("tarif_ends").between(0, 86399)),
        ],
    }


ROW_IDS = {"players": "id", "stadiums": "id", "match_offer": "id", "tariffs": "stadium_id"}


def broken_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of ``rules`` a row breaks (a NULL predicate breaks nothing)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules]),
        lambda r: r.isNotNull(),
    )


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """One row per row occurrence and declared length, range or NOT NULL rule it breaks.

    Each table is scanned once: the broken rules of a row form an array that
    is exploded, so rows that break nothing produce nothing.
    """
    parts = [
        read_table(spark, root, table).select(
            F.lit(table).alias("table_name"),
            F.col(ROW_IDS[table]).alias("row_id"),
            F.explode(broken_rules(rules)).alias("rule"),
        )
        for table, rules in domain_rules().items()
    ]
    return reduce(DataFrame.unionByName, parts)


CHECK_DOMAIN_SQL = """
SELECT 'players' AS table_name, id AS row_id, 'firstname_length' AS rule FROM players WHERE length(firstname) > 50
UNION ALL SELECT 'players', id, 'lastname_length' FROM players WHERE length(lastname) > 50
UNION ALL SELECT 'players', id, 'email_length' FROM players WHERE length(email) > 120
UNION ALL SELECT 'stadiums', id, 'address_length' FROM stadiums WHERE length(address) > 50
UNION ALL SELECT 'stadiums', id, 'photo_path_length' FROM stadiums WHERE length(photo_path) > 255
UNION ALL SELECT 'match_offer', id, 'places_range' FROM match_offer WHERE places < 0 OR places > 255
UNION ALL SELECT 'tariffs', stadium_id, 'price_range' FROM tariffs WHERE price < 0 OR price > 9.99
UNION ALL SELECT 'tariffs', stadium_id, 'band_range' FROM tariffs
  WHERE tarif_starts NOT BETWEEN 0 AND 86399 OR tarif_ends NOT BETWEEN 0 AND 86399
"""


# ---------------------------------------------------------------- references

# Declared foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("profiles", "player_id", "players", "id"),
    ("tariffs", "stadium_id", "stadiums", "id"),
    ("match_offer", "stadium_id", "stadiums", "id"),
    ("matches_players", "match_id", "match_offer", "id"),
    ("media", "match_id", "match_offer", "id"),
    ("likes", "media_id", "media", "id"),
    ("products", "catalog_id", "catalogs", "id"),
]

# Media types are a fixed list: 1 photo, 2 video, 3 document, 4 other.
MEDIA_TYPE_IDS = [1, 2, 3, 4]


def orphans(child: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``column`` names no row of ``parents`` (a one-column frame)."""
    return child.where(F.col(column).isNotNull()).join(
        parents.select(F.col(parents.columns[0]).alias(column)).distinct(), column, "left_anti"
    )


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key names no parent row, one per row occurrence."""
    parts = []
    for child, column, parent, parent_col in FOREIGN_KEYS:
        child_rows = read_table(spark, root, child).select(column)
        rows = orphans(child_rows, column, read_table(spark, root, parent).select(parent_col))
        parts.append(rows.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                                 F.col(column).alias("value")))
    media_types = read_table(spark, root, "media").where(~F.col("media_type_id").isin(MEDIA_TYPE_IDS))
    parts.append(media_types.select(F.lit("media").alias("table_name"), F.lit("media_type_id").alias("column_name"),
                                    F.col("media_type_id").alias("value")))
    return reduce(DataFrame.unionByName, parts)


CHECK_REFERENCES_SQL = """
SELECT 'profiles' AS table_name, 'player_id' AS column_name, player_id AS value FROM profiles
  WHERE player_id NOT IN (SELECT id FROM players)
UNION ALL SELECT 'tariffs', 'stadium_id', stadium_id FROM tariffs
  WHERE stadium_id IS NOT NULL AND stadium_id NOT IN (SELECT id FROM stadiums)
UNION ALL SELECT 'match_offer', 'stadium_id', stadium_id FROM match_offer
  WHERE stadium_id IS NOT NULL AND stadium_id NOT IN (SELECT id FROM stadiums)
UNION ALL SELECT 'matches_players', 'match_id', match_id FROM matches_players
  WHERE match_id NOT IN (SELECT id FROM match_offer)
UNION ALL SELECT 'media', 'match_id', match_id FROM media WHERE match_id NOT IN (SELECT id FROM match_offer)
UNION ALL SELECT 'media', 'media_type_id', media_type_id FROM media WHERE media_type_id NOT IN (1, 2, 3, 4)
UNION ALL SELECT 'likes', 'media_id', media_id FROM likes WHERE media_id NOT IN (SELECT id FROM media)
UNION ALL SELECT 'products', 'catalog_id', catalog_id FROM products
  WHERE catalog_id IS NOT NULL AND catalog_id NOT IN (SELECT id FROM catalogs)
"""


# ---------------------------------------------------------------- validated writes


def write_verdicts(df: DataFrame, path: str) -> str:
    """Write accepted and rejected rows in one pass, as ``verdict=accepted|rejected`` partitions.

    ``df`` carries ``rules`` (array of broken rules).  Each call writes a new
    version ``v=<version>`` under ``path`` and deletes nothing; returns the
    folder of that version.
    """
    verdict = F.when(F.size("rules") > 0, F.lit("rejected")).otherwise(F.lit("accepted"))
    target = f"{path.rstrip('/')}/v={new_version()}"
    (
        df.withColumn("verdict", verdict)
        .withColumn("rules", F.when(F.size("rules") > 0, F.col("rules")))
        .write.mode("errorifexists")
        .partitionBy("verdict")
        .parquet(target)
    )
    return target


def _present(parents: DataFrame, key: str, flag: str) -> DataFrame:
    return parents.select(F.col(parents.columns[0]).alias(key)).distinct().withColumn(flag, F.lit(True))


def _unknown(column: str, flag: str) -> Column:
    """The key is set but names no parent (after a left join with :func:`_present`)."""
    return F.col(column).isNotNull() & F.col(flag).isNull()


def _checked_players(players: DataFrame) -> DataFrame:
    cols = players.columns
    copies = players.groupBy(*cols).agg(F.count("*").alias("_copies"))
    email_first = (
        players.select(comparable(F.col("email")).alias("_email"), "id").where(F.col("_email").isNotNull())
        .groupBy("_email").agg(F.min("id").alias("_email_holder"))
    )
    phone_first = players.groupBy("phone").agg(F.min("id").alias("_phone_holder"))
    # Of rows that share an id, the first in column order holds it.
    id_first = copies.groupBy("id").agg(F.min(F.struct(*cols)).alias("_id_holder"))
    rules = domain_rules()["players"] + [
        ("email_taken", F.col("id") > F.col("_email_holder")),
        ("phone_taken", F.col("id") > F.col("_phone_holder")),
    ]
    checked = (
        copies.withColumn("_email", comparable(F.col("email")))
        .join(email_first, "_email", "left")
        .join(phone_first, "phone", "left")
        .join(id_first, "id")
        .select(
            *cols, "_copies", broken_rules(rules).alias("_base"),
            F.struct(*cols).eqNullSafe(F.col("_id_holder")).cast("int").alias("_holds_id"),
        )
    )
    # One copy of the holder keeps the row's own rules; all others also break the key.
    first = checked.where("_holds_id = 1").select(*cols, F.col("_base").alias("rules"))
    repeats = checked.select(*cols, F.array_union(F.col("_base"), F.array(F.lit("repeated_id"))).alias("rules"),
                             (F.col("_copies") - F.col("_holds_id")).alias("_more"))
    return first.unionByName(repeat_rows(repeats, "_more"))


def load_booking_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the booking tables with their declared schemas, validate and write them.

    Every table is read with its declared schema; when any stored column type
    differs, nothing is written and ``ValueError`` names the mismatches.  Rows
    are checked against keys, domains and references (parents as read);
    accepted and rejected rows (with the rules they break) are written per
    table in one pass.  Returns ``table_name, rows_in, rows_accepted,
    rows_rejected``, counted from the written output.
    """
    names = ["players", "profiles", "stadiums", "tariffs", "match_offer", "matches_players"]
    problems = {n: stored_schema_mismatches(spark, root, n) for n in names}
    problems = {n: p for n, p in problems.items() if p}
    if problems:
        raise ValueError(f"stored schemas differ from the declared ones: {problems}")
    out = out or default_output(spark, "load_booking_tables", root)
    t = {n: read_table(spark, root, n) for n in names}

    checked = {
        "players": _checked_players(t["players"]),
        "profiles": t["profiles"].join(_present(t["players"], "player_id", "_p"), "player_id", "left")
        .withColumn("rules", broken_rules([("unknown_player", _unknown("player_id", "_p"))])).drop("_p"),
        "stadiums": t["stadiums"].withColumn("rules", broken_rules([domain_rules()["stadiums"][0]])),
        "tariffs": t["tariffs"].join(_present(t["stadiums"], "stadium_id", "_p"), "stadium_id", "left")
        .withColumn("rules", broken_rules([("unknown_stadium", _unknown("stadium_id", "_p")),
                                           ("price_range", F.col("price") > 9.99)])).drop("_p"),
        "match_offer": t["match_offer"].join(_present(t["stadiums"], "stadium_id", "_p"), "stadium_id", "left")
        .withColumn("rules", broken_rules([("unknown_stadium", _unknown("stadium_id", "_p")),
                                           ("places_range", F.col("places") > 255)])).drop("_p"),
        "matches_players": t["matches_players"].join(_present(t["match_offer"], "match_id", "_p"), "match_id", "left")
        .withColumn("rules", broken_rules([("unknown_match", _unknown("match_id", "_p"))])).drop("_p"),
    }
    written = {
        name: write_verdicts(df.select(*TABLES[name].columns, "rules"), f"{out}/{name}")
        for name, df in checked.items()
    }

    summaries = [
        # The schema is given, as a table without rows leaves no file to infer it from.
        spark.read.schema(f"{TABLES[name].ddl}, rules array<string>, verdict string").parquet(written[name])
        .groupBy()
        .agg(
            F.count("*").alias("rows_in"),
            F.count(F.when(F.col("verdict") == "accepted", 1)).alias("rows_accepted"),
            F.count(F.when(F.col("verdict") == "rejected", 1)).alias("rows_rejected"),
        )
        .select(F.lit(name).alias("table_name"), "rows_in", "rows_accepted", "rows_rejected")
        for name in names
    ]
    return reduce(DataFrame.unionByName, summaries)


LOAD_BOOKING_TABLES_SQL = """
WITH pe AS (SELECT lower(trim(email)) AS e, min(id) AS holder FROM players WHERE email IS NOT NULL GROUP BY 1),
pp AS (SELECT phone, min(id) AS holder FROM players GROUP BY 1),
pl AS (SELECT p.*, row_number() OVER (PARTITION BY p.id) AS copy FROM players p),
bad_players AS (
  SELECT count(*) AS n FROM pl
  LEFT JOIN pe ON pe.e = lower(trim(pl.email)) LEFT JOIN pp ON pp.phone = pl.phone
  WHERE pl.copy > 1 OR pl.id > pe.holder OR pl.id > pp.holder
     OR length(pl.firstname) > 50 OR length(pl.lastname) > 50 OR length(pl.email) > 120)
SELECT 'players' AS table_name, (SELECT count(*) FROM players) AS rows_in,
       (SELECT count(*) FROM players) - (SELECT n FROM bad_players) AS rows_accepted,
       (SELECT n FROM bad_players) AS rows_rejected
UNION ALL
SELECT 'profiles', count(*), count(*) FILTER (WHERE player_id IN (SELECT id FROM players)),
       count(*) FILTER (WHERE player_id NOT IN (SELECT id FROM players)) FROM profiles
UNION ALL
SELECT 'stadiums', count(*), count(*) FILTER (WHERE coalesce(length(address) <= 50, true)),
       count(*) FILTER (WHERE length(address) > 50) FROM stadiums
UNION ALL
SELECT 'tariffs', count(*),
       count(*) FILTER (WHERE NOT (coalesce(stadium_id NOT IN (SELECT id FROM stadiums), false) OR price > 9.99)),
       count(*) FILTER (WHERE coalesce(stadium_id NOT IN (SELECT id FROM stadiums), false) OR price > 9.99)
FROM tariffs
UNION ALL
SELECT 'match_offer', count(*),
       count(*) FILTER (WHERE NOT (coalesce(stadium_id NOT IN (SELECT id FROM stadiums), false)
                                   OR coalesce(places > 255, false))),
       count(*) FILTER (WHERE coalesce(stadium_id NOT IN (SELECT id FROM stadiums), false)
                              OR coalesce(places > 255, false))
FROM match_offer
UNION ALL
SELECT 'matches_players', count(*), count(*) FILTER (WHERE match_id IN (SELECT id FROM match_offer)),
       count(*) FILTER (WHERE match_id NOT IN (SELECT id FROM match_offer)) FROM matches_players
"""


# ---------------------------------------------------------------- products


def reject_nameless_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accept products unless both name and description are missing (blank strings count as present).

    Accepted and rejected products (reason ``nameless``) are written in one
    pass.  Returns ``id, accepted``.
    """
    out = out or default_output(spark, "reject_nameless_products", root)
    products = read_table(spark, root, "products")
    nameless = F.col("name").isNull() & F.col("description").isNull()
    written = write_verdicts(products.withColumn("rules", broken_rules([("nameless", nameless)])), f"{out}/products")
    return spark.read.parquet(written).select("id", (F.col("verdict") == "accepted").alias("accepted"))


REJECT_NAMELESS_PRODUCTS_SQL = """
SELECT id, NOT (name IS NULL AND description IS NULL) AS accepted FROM products
"""


# ---------------------------------------------------------------- typed loads


def hms_seconds(text: Column | str) -> Column:
    """Seconds since midnight of zero-padded 'HH:MM:SS' text; NULL unless it is a valid time."""
    c = F.col(text) if isinstance(text, str) else text
    pattern = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    h, m, s = (F.regexp_extract(c, pattern, i).cast("int") for i in (1, 2, 3))
    return F.when(c.rlike(pattern) & (h < 24) & (m < 60) & (s < 60), h * 3600 + m * 60 + s)


# How each text column of a tariff converts into its declared type.
TARIFF_CONVERSIONS: dict[str, object] = {
    "stadium_id": lambda c: F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint")),
    "tarif_starts": hms_seconds,
    "tarif_ends": hms_seconds,
    "price": lambda c: F.when(c.rlike(r"^[0-9]+(\.[0-9]+)?$"), c.try_cast("decimal(3,2)")),
}


def typed_load(text_rows: DataFrame, out: str) -> DataFrame:
    """Convert tariff rows given as text into their declared types.

    A column fails when its text is set but does not convert; such rows carry
    NULL there and ``ok`` false.  Converted rows go to the typed table and
    failing rows, with the failing columns and the raw text, to a reject set,
    both written in one pass.  Returns every row with ``ok``.
    """
    converted = text_rows.select(
        *[F.col(name).alias(f"_raw_{name}") for name in TARIFF_CONVERSIONS],
        *[conv(F.col(name)).alias(name) for name, conv in TARIFF_CONVERSIONS.items()],
    )
    failed = F.filter(
        F.array(*[
            F.when(F.col(f"_raw_{n}").isNotNull() & F.col(n).isNull(), F.lit(n)) for n in TARIFF_CONVERSIONS
        ]),
        lambda x: x.isNotNull(),
    )
    judged = converted.withColumn("rules", failed)
    rejected = F.size("rules") > 0
    written = write_verdicts(
        judged.select(
            *TARIFF_CONVERSIONS,
            *[F.when(rejected, F.col(f"_raw_{n}")).alias(f"raw_{n}") for n in TARIFF_CONVERSIONS],
            "rules",
        ),
        f"{out}/tariffs",
    )
    return text_rows.sparkSession.read.parquet(written).select(
        *TARIFF_CONVERSIONS, (F.col("verdict") == "accepted").alias("ok")
    )


# ---------------------------------------------------------------- declared tables


def _location(spark: SparkSession, table: str) -> str | None:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _same_place(stored: str | None, path: str) -> bool:
    """Whether a catalog location (qualified, e.g. ``file:/...``) is ``path``, which may leave out the file system."""
    if stored is None:
        return False
    kept, wanted = urlparse(stored), urlparse(path)
    same_system = not wanted.scheme or (kept.scheme, kept.netloc) == (wanted.scheme, wanted.netloc)
    return same_system and kept.path.rstrip("/") == wanted.path.rstrip("/")


def define_tables(
    spark: SparkSession, root: str, out: str | None = None, namespace: str = NAMESPACE, drop: bool = False
) -> DataFrame:
    """Create the booking namespace and its declared tables, idempotently, with comments.

    Tables are external: each one is declared over the snapshot file of that
    name in ``root`` (or, for a table the snapshot lacks, over an empty table
    written once under ``out``), so defining them copies no data and dropping
    them removes only catalog entries.  With ``drop`` the tables are dropped
    instead (the namespace stays, since dropping it would delete its folder).
    Returns the catalog's view of every declared column with the table's row
    count.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} COMMENT 'Booking tables of the football club'")
    out = out or default_output(spark, "define_tables", root)
    present = []
    for name, spec in TABLES.items():
        qualified = f"{namespace}.{name}"
        if drop:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            continue
        location = table_path(root, name)
        try:
            spark.read.parquet(location).schema
        except AnalysisException:
            location = f"{out}/{name}"
            spark.createDataFrame([], spec.schema).write.mode("ignore").parquet(location)
        columns = ", ".join(
            f"{f.name} {f.dataType.simpleString()}"
            + (" NOT NULL" if f.name in spec.primary_key else "")
            + (f" COMMENT '{spec.column_comments[f.name]}'" if f.name in spec.column_comments else "")
            for f in spec.schema.fields
        )
        if spark.catalog.tableExists(qualified) and not _same_place(_location(spark, qualified), location):
            # Defined over another snapshot: re-point it (external, so only the catalog entry goes).
            spark.sql(f"DROP TABLE {qualified}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet "
            f"COMMENT '{spec.comment}' LOCATION '{location}'"
        )
        present.append(name)
    if drop:
        return spark.createDataFrame([], "table_name string, column_name string, data_type string, "
                                         "comment string, table_comment string, rows bigint")
    listing = spark.createDataFrame(
        [
            (name, c.name, c.dataType, c.description, TABLES[name].comment)
            for name in present
            for c in spark.catalog.listColumns(f"{namespace}.{name}")
        ],
        "table_name string, column_name string, data_type string, comment string, table_comment string",
    )
    counts = reduce(
        DataFrame.unionByName,
        [spark.table(f"{namespace}.{name}").groupBy().count().select(F.lit(name).alias("table_name"),
                                                                     F.col("count").alias("rows"))
         for name in present],
    )
    return listing.join(counts, "table_name", "left")
