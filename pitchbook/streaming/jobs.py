"""Streaming jobs: shop audit log, places left, admission and the booking write path.

Sources are Parquet file streams: new files of a table land in a folder and
each micro-batch takes at most ``files_per_batch`` of them.  Every job runs
with ``Trigger.AvailableNow`` (drain what is there, then stop), so a scheduler
can start it periodically; with a long-running trigger the same code serves
continuously.

Exactly-once across restarts comes from the checkpoint plus idempotent sinks:

* the audit log uses Spark's file sink, whose metadata log commits each
  micro-batch once;
* the other jobs publish through ``foreachBatch`` into partitions keyed by the
  micro-batch id with dynamic partition overwrite, and read only partitions of
  earlier micro-batches as state, so a micro-batch replayed after a crash
  rewrites exactly its own partition with the same content.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchbook.operators.admission import ADMITTED, UNKNOWN_MATCH, admit
from pitchbook.plans.maintenance import shop_log_rows
from pitchbook.sources.sinks import default_output
from pitchbook.sources.tables import TABLES, read_table


def stream_table(
    spark: SparkSession, root: str, name: str, source: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    """Stream the files of table ``name`` with its declared schema.

    ``source`` is a folder that receives the table's new files; without it the
    table's file in the snapshot folder ``root`` is the whole stream.
    """
    reader = spark.readStream.schema(TABLES[name].schema).option("maxFilesPerTrigger", files_per_batch)
    if source is None:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(source)


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run the query until the available input is processed, resuming from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch_partition(df: DataFrame, path: str, batch_id: int, first_by: str | None = None) -> None:
    """Replace partition ``batch_id`` of the table at ``path`` with ``df``.

    With ``first_by`` the table is partitioned by that column of ``df`` first,
    then by the micro-batch id, so readers can prune on it.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*([first_by] if first_by else []), "batch_id")
        .parquet(path)
    )


def published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything micro-batches published at ``path`` (empty before the first one)."""
    full = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that micro-batches before ``batch_id`` published at ``path``."""
    return published(spark, path, schema).where(F.col("batch_id") < batch_id)


# ---------------------------------------------------------------- stream_audit_log


def stream_audit_log(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    sources: dict[str, str] | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Log inserts into players, catalogs and products as they arrive.

    The three streams are unioned into one append-only Parquet log;
    ``logged_at`` is the processing time of the row's micro-batch.  Returns
    the log as committed so far.
    """
    out = out or default_output(spark, "stream_audit_log", root)
    sources = sources or {}
    streams = [stream_table(spark, root, n, sources.get(n), files_per_batch) for n in ("players", "catalogs", "products")]
    log = shop_log_rows(*streams, F.current_timestamp().cast("timestamp_ntz")).withColumnRenamed(
        "created_at", "logged_at"
    )
    drain(log.writeStream.format("parquet").outputMode("append").option("path", f"{out}/shop_logs"),
          f"{out}/_checkpoints/shop_logs")
    return spark.read.schema(log.schema).parquet(f"{out}/shop_logs")


# Deterministic part of the log, for checking: the time column is not fixed.
STREAM_AUDIT_LOG_ROWS_SQL = """
SELECT 'players' AS table_name, id AS primary_key_id, firstname AS name FROM players
UNION ALL SELECT 'catalogs', id, name FROM catalogs
UNION ALL SELECT 'products', id, name FROM products
"""


# ---------------------------------------------------------------- stream_free_places

COUNT_SCHEMA = "match_id bigint, signups bigint"


def places_left(spark: SparkSession, root: str, counts: DataFrame) -> DataFrame:
    """``counts`` (``match_id, signups`` and others) of known matches with ``capacity`` and ``places_left``."""
    capacity = (
        read_table(spark, root, "match_offer").select(F.col("id").alias("match_id"), "stadium_id")
        .join(read_table(spark, root, "stadiums").select(F.col("id").alias("stadium_id"), "max_players"),
              "stadium_id", "left")
    )
    extra = [c for c in counts.columns if c not in ("match_id", "signups")]
    return counts.join(capacity, "match_id").select(
        "match_id",
        F.col("max_players").cast("int").alias("capacity"),
        "signups",
        (F.col("max_players") - F.col("signups")).alias("places_left"),
        *extra,
    )


def count_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Publish the ``match_id, signups`` that micro-batch ``batch_id`` adds to or takes from matches."""
    write_batch_partition(changes.select("match_id", "signups"), path, batch_id)


def counted(spark: SparkSession, path: str) -> DataFrame:
    """Sign-ups per match: the sum of what all micro-batches added."""
    return published(spark, path, COUNT_SCHEMA).groupBy("match_id").agg(F.sum("signups").alias("signups"))


def stream_free_places(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep places left of each match current while sign-ups stream in.

    Rows naming unknown matches are dropped by a stream-static join.  Each
    micro-batch publishes what it adds per match as its own partition, one row
    for each match it touches, and readers sum them up.  Returns ``match_id,
    capacity, signups, places_left``.
    """
    out = out or default_output(spark, "stream_free_places", root)
    table = f"{out}/signup_counts"
    known = read_table(spark, root, "match_offer").select(F.col("id").alias("match_id"))
    signups = stream_table(spark, root, "matches_players", source, files_per_batch).join(known, "match_id")

    def publish(batch: DataFrame, batch_id: int) -> None:
        count_changes(batch.groupBy("match_id").agg(F.count("*").alias("signups")), table, batch_id)

    drain(signups.writeStream.foreachBatch(publish), f"{out}/_checkpoints/signup_counts")
    return places_left(spark, root, counted(spark, table))


STREAM_FREE_PLACES_SQL = """
SELECT mp.match_id, CAST(s.max_players AS INTEGER) AS capacity, count(*) AS signups,
       s.max_players - count(*) AS places_left
FROM matches_players mp JOIN match_offer m ON m.id = mp.match_id
LEFT JOIN stadiums s ON s.id = m.stadium_id
GROUP BY mp.match_id, s.max_players
"""


# ---------------------------------------------------------------- admission

DECISION_SCHEMA = "match_id bigint, player_id bigint, signed_at timestamp_ntz, start_time timestamp_ntz, decision string"
SIGNUP_SCHEMA = "match_id bigint, player_id bigint, signed_at timestamp_ntz"
STATE_SCHEMA = "player_id bigint, start_time timestamp_ntz, start_day date"


def _judge_batches(
    spark: SparkSession, root: str, decisions: str, hours: float
) -> Callable[[DataFrame, int], DataFrame]:
    """Decide one micro-batch against the admitted rows of earlier micro-batches and publish it.

    The admitted start times (the state) are kept in their own table,
    partitioned by start day and micro-batch.  A micro-batch reads only the
    day partitions its own starts can clash with (the range from its first to
    its last start day, widened by the clash window; two values reach the
    driver), so the cost of a micro-batch follows the stretch of schedule it
    touches, not the length of history.
    """
    starts = read_table(spark, root, "match_offer").select(F.col("id").alias("match_id"), "start_time")
    state = f"{decisions}_admitted_starts"
    reach = math.ceil(hours / 24)

    def judge(batch: DataFrame, batch_id: int) -> DataFrame:
        requests = batch.select("match_id", "player_id", "signed_at").join(starts, "match_id", "left")
        lo, hi = requests.agg(F.min(F.to_date("start_time")), F.max(F.to_date("start_time"))).first()
        admitted_before = None
        if lo is not None:
            admitted_before = (
                earlier_batches(spark, state, STATE_SCHEMA, batch_id)
                .where(F.col("start_day").between(lo - timedelta(days=reach), hi + timedelta(days=reach)))
                .select("player_id", "start_time")
            )
        decided = admit(requests, hours, admitted_before)
        write_batch_partition(decided.select("match_id", "player_id", "signed_at", "start_time", "decision"),
                              decisions, batch_id)
        judged = published(spark, decisions, DECISION_SCHEMA).where(F.col("batch_id") == batch_id)
        write_batch_partition(
            judged.where(F.col("decision") == ADMITTED)
            .select("player_id", "start_time", F.to_date("start_time").alias("start_day")),
            state,
            batch_id,
            first_by="start_day",
        )
        return judged

    return judge


def stream_admit_signups(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int = 1,
    hours: float = 4,
) -> DataFrame:
    """Admit streaming sign-ups in processing order.

    Within a micro-batch rows are judged by ``signed_at`` then ``match_id``
    with the batch admission operator; its state is the set of admitted start
    times of each player, read from the decisions that earlier micro-batches
    published.  A decision once published never changes.  Returns every
    decision so far.
    """
    out = out or default_output(spark, "stream_admit_signups", root)
    decisions = f"{out}/decisions"
    judge = _judge_batches(spark, root, decisions, hours)
    signups = stream_table(spark, root, "matches_players", source, files_per_batch)
    def publish(batch: DataFrame, batch_id: int) -> None:
        judge(batch, batch_id)

    drain(signups.writeStream.foreachBatch(publish), f"{out}/_checkpoints/decisions")
    return published(spark, decisions, DECISION_SCHEMA).select("match_id", "player_id", "signed_at", "decision")


def stream_signup_ingest(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int = 1,
    hours: float = 4,
) -> DataFrame:
    """Streaming booking write path: validate, admit, append, keep places current.

    Per micro-batch: rows naming unknown matches go to the quarantine, the
    others are admitted against earlier admissions, admitted rows are
    appended to the sign-up table, and the number of admitted rows per match is
    published as in :func:`stream_free_places`.  Returns each decided row with ``places_after`` (places left after its micro-batch, for
    admitted rows) and the micro-batch id.
    """
    out = out or default_output(spark, "stream_signup_ingest", root)
    decisions, signups_out = f"{out}/decisions", f"{out}/matches_players"
    quarantine, counts = f"{out}/quarantine", f"{out}/signup_counts"
    judge = _judge_batches(spark, root, decisions, hours)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        decided = judge(batch, batch_id)
        admitted = decided.where(F.col("decision") == ADMITTED)
        write_batch_partition(admitted.select("match_id", "player_id", "signed_at"), signups_out, batch_id)
        write_batch_partition(decided.where(F.col("decision") == UNKNOWN_MATCH)
                              .select("match_id", "player_id", "signed_at", F.lit("unknown_match").alias("reason")),
                              quarantine, batch_id)
        added = admitted.groupBy("match_id").agg(F.count("*").alias("signups"))
        count_changes(added, counts, batch_id)

    stream = stream_table(spark, root, "matches_players", source, files_per_batch)
    drain(stream.writeStream.foreachBatch(ingest), f"{out}/_checkpoints/ingest")
    # One row per match and micro-batch that admitted someone to it.
    so_far = F.sum("signups").over(Window.partitionBy("match_id").orderBy("batch_id"))
    after = places_left(spark, root, published(spark, counts, COUNT_SCHEMA).withColumn("signups", so_far)).select(
        "match_id", "batch_id", "places_left"
    )
    return (
        published(spark, decisions, DECISION_SCHEMA)
        .join(after, ["match_id", "batch_id"], "left")
        .select(
            "match_id", "player_id", "signed_at", "decision",
            F.when(F.col("decision") == ADMITTED, F.col("places_left")).alias("places_after"),
            "batch_id",
        )
    )


def current_places(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Places left of every match the streaming ingest has admitted sign-ups for, as of now."""
    return places_left(spark, root, counted(spark, f"{out}/signup_counts"))
