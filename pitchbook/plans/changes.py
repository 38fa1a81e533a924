"""What changed between two snapshots of a table, and the logs that take the new rows."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.functions.timecols import ntz
from pitchbook.sources.sinks import replace_part
from pitchbook.sources.tables import DEFAULT_AS_OF

#: The column that names a row in the shop log.
NAMES = {"players": "firstname", "catalogs": "name", "products": "name"}


def table_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key`` that differs between two snapshots with the same columns.

    Columns: ``key``, ``op`` (insert, update, delete), ``changed`` (names of
    the differing columns of an update, in alphabetical order), ``row`` (as in
    ``new``, for deletes as in ``old``) and ``copies`` (rows with that key
    there).  NULL equals NULL.  Rows that share a key are copies of each
    other; if they aren't, the first in column order counts.  Both snapshots
    go through one aggregation, so nothing is joined.
    """
    others = [c for c in old.columns if c != key]
    sides = [df.select(key, F.struct(*others).alias("row"), F.lit(is_new).alias("is_new")) for df, is_new in ((old, False), (new, True))]
    both = sides[0].unionByName(sides[1]).groupBy(key).agg(
        F.min(F.when(~F.col("is_new"), F.col("row"))).alias("before"), F.count_if(~F.col("is_new")).alias("n_before"),
        F.min(F.when(F.col("is_new"), F.col("row"))).alias("after"), F.count_if("is_new").alias("n_after"),
    )
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in sorted(others)
    ]))
    op = F.when(F.col("n_before") == 0, "insert").when(F.col("n_after") == 0, "delete").when(F.size(differing) > 0, "update")
    return both.select(
        key, op.alias("op"), F.when(op == "update", F.array_join(differing, ",")).alias("changed"),
        F.when(op == "delete", F.col("before")).otherwise(F.col("after")).alias("row"),
        F.when(op == "delete", F.col("n_before")).otherwise(F.col("n_after")).alias("copies"),
    ).where("op IS NOT NULL")


def log_table_changes(
    spark: SparkSession, old: dict[str, DataFrame], new: dict[str, DataFrame], out: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List what was inserted, updated and deleted in players, products and catalogs, and log the inserts.

    ``old`` and ``new`` hold the tables by name.  Inserts go to
    ``out/shop_logs`` (time, table, key, name), inserted players also to
    ``out/logs`` (time, id, last name, phone), each as the part of its time,
    so a rerun logs nothing twice.
    """
    changes = {name: table_changes(old[name], new[name]) for name in NAMES}
    listed = reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), F.col("id").alias("primary_key_id"), "op", "changed", F.col(f"row.{NAMES[name]}").alias("name"), "copies")
        for name, rows in changes.items()
    ])
    part, at = as_of.strftime("%Y%m%dT%H%M%S"), ntz(as_of).alias("created_at")
    replace_part(listed.where("op = 'insert'").select(at, "table_name", "primary_key_id", "name"), f"{out}/shop_logs", part)
    players = changes["players"].where("op = 'insert'")
    replace_part(
        players.select(at, F.col("id").alias("player_id"), F.col("row.lastname").alias("player_lastname"), F.col("row.phone").alias("player_phone")),
        f"{out}/logs", part,
    )
    return listed
