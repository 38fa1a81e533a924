"""Declared schemas of the club's tables and the readers that enforce them.

Every job reads through :func:`read_table`, which passes the declared schema to
the Parquet reader.  That keeps types stable whatever the writer inferred, and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchbook.sources.sinks import read_latest

# The clock every job reads unless the caller passes its own ``as_of``.
DEFAULT_AS_OF = datetime(2024, 7, 1, 12, 0, 0)

#: Player ids of the walk-in desk and the club desk, which book for many people.
DESK_ACCOUNTS = (1, 2)


@dataclass(frozen=True)
class TableSpec:
    """A table's declared columns, keys and documentation."""

    name: str
    ddl: str
    comment: str
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    column_comments: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "players",
            "id bigint, firstname string, lastname string, email string, phone bigint",
            "Registered players; id 1 is the walk-in desk, id 2 the club desk",
            primary_key=("id",),
            unique=("email", "phone"),
            column_comments={"phone": "unique, not null"},
        ),
        TableSpec(
            "profiles",
            "player_id bigint, homeland string, native_language string, birthday date, "
            "gender string, is_active int, created_at timestamp_ntz",
            "One profile per player",
            primary_key=("player_id",),
        ),
        TableSpec(
            "stadiums",
            "id bigint, address string, photo_path string, max_players smallint",
            "Pitches for rent",
            primary_key=("id",),
            column_comments={"max_players": "players the pitch holds"},
        ),
        TableSpec(
            "tariffs",
            "stadium_id bigint, tarif_starts int, tarif_ends int, price decimal(3,2)",
            "Price bands by time of day, bounds in seconds since midnight, both included",
            column_comments={"tarif_starts": "seconds since midnight", "tarif_ends": "seconds since midnight"},
        ),
        TableSpec(
            "match_offer",
            "id bigint, stadium_id bigint, start_time timestamp_ntz, places smallint",
            "Matches offered for booking",
            primary_key=("id",),
            column_comments={"places": "places left, as stored"},
        ),
        TableSpec(
            "matches_players",
            "match_id bigint, player_id bigint, signed_at timestamp_ntz",
            "Sign-ups of players for matches, in arrival order",
        ),
        TableSpec(
            "match_history",
            "match_id bigint, match_time timestamp_ntz, stad_addr string, player_name string, player_id bigint",
            "Archived sign-ups of past matches, partitioned by archive cutoff",
        ),
        TableSpec(
            "media_types",
            "id bigint, name string, created_at timestamp_ntz",
            "Kinds of media: 1 photo, 2 video, 3 document, 4 other",
            primary_key=("id",),
        ),
        TableSpec(
            "media",
            "id bigint, media_type_id bigint, match_id bigint, user_id bigint, body string, "
            "filename string, size int, location string, created_at timestamp_ntz, updated_at timestamp_ntz",
            "Photos and videos of matches",
            primary_key=("id",),
            column_comments={"location": "path to the file"},
        ),
        TableSpec(
            "comments",
            "id bigint, player_id bigint, media_id bigint, comment_text string, created_at timestamp_ntz",
            "Comments of players on media",
            primary_key=("id",),
        ),
        TableSpec(
            "logs",
            "created_at timestamp_ntz, player_id bigint, player_lastname string, player_phone bigint",
            "Log of inserted players",
        ),
        TableSpec(
            "cancellations",
            "match_id bigint, player_id bigint, cancelled_at timestamp_ntz",
            "Cancelled sign-ups as they arrive",
        ),
        TableSpec(
            "likes",
            "user_id bigint, media_id bigint, created_at timestamp_ntz",
            "Likes of media",
        ),
        TableSpec(
            "messages",
            "id bigint, from_user_id bigint, to_user_id bigint, body string, created_at timestamp_ntz",
            "Direct messages between players",
        ),
        TableSpec(
            "friend_requests",
            "initiator_user_id bigint, target_user_id bigint, status string, created_at timestamp_ntz",
            "Friend requests and their status",
        ),
        TableSpec(
            "products",
            "id bigint, name string, description string, price decimal(10,2), catalog_id bigint, "
            "stock bigint, created_at string, updated_at string",
            "Shop items with stock; times are legacy text d.m.yyyy H:mm",
            primary_key=("id",),
        ),
        TableSpec(
            "catalogs",
            "id bigint, name string",
            "Shop catalogs",
            primary_key=("id",),
        ),
        TableSpec(
            "shop_logs",
            "created_at timestamp_ntz, table_name string, primary_key_id bigint, name string",
            "Log of inserts into players, catalogs and products",
        ),
    ]
}


@dataclass(frozen=True)
class ForeignKey:
    """``table.column`` names a row of ``parent``; ``cascades`` if deleting that row deletes the ones that name it."""

    table: str
    column: str
    parent: str
    cascades: bool = False


#: The declared keys between the tables of a snapshot.
FOREIGN_KEYS = (
    ForeignKey("tariffs", "stadium_id", "stadiums", cascades=True),
    ForeignKey("match_offer", "stadium_id", "stadiums", cascades=True),
    ForeignKey("matches_players", "match_id", "match_offer", cascades=True),
    ForeignKey("cancellations", "match_id", "match_offer", cascades=True),
    ForeignKey("media", "match_id", "match_offer"),
    ForeignKey("likes", "media_id", "media"),
    ForeignKey("profiles", "player_id", "players"),
    ForeignKey("matches_players", "player_id", "players"),
    ForeignKey("cancellations", "player_id", "players"),
    ForeignKey("media", "user_id", "players"),
    ForeignKey("likes", "user_id", "players"),
    ForeignKey("messages", "from_user_id", "players"),
    ForeignKey("messages", "to_user_id", "players"),
    ForeignKey("friend_requests", "initiator_user_id", "players"),
    ForeignKey("friend_requests", "target_user_id", "players"),
    ForeignKey("products", "catalog_id", "catalogs"),
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the snapshot folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    To start from what other jobs have changed, ``root`` names their output
    folders before the snapshot, separated by commas, the latest first.  The
    table comes from the first folder that holds it, in its newest version.
    """
    *changed, snapshot = root.split(",")
    for folder in changed:
        try:
            return read_latest(spark, f"{folder.rstrip('/')}/{name}").select(*TABLES[name].columns)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return spark.read.schema(TABLES[name].schema).parquet(table_path(snapshot, name))


def stored_schema_mismatches(spark: SparkSession, root: str, name: str) -> list[str]:
    """Columns whose stored type differs from the declared one (empty when they agree)."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema.fields}
    problems = []
    for f in TABLES[name].schema.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif stored[f.name] != f.dataType:
            problems.append(f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    return problems
