"""A monthly report per stadium that is kept current from new sign-ups alone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.functions.timecols import epoch_seconds, month_start, ntz
from pitchbook.sources.sinks import default_output, part_written, read_parts, replace_part
from pitchbook.sources.tables import read_table


def update_monthly_report(
    spark: SparkSession, root: str, since: datetime | None, until: datetime | None, out: str | None = None
) -> DataFrame:
    """Bring the report up to date with the sign-ups signed from ``since`` until before ``until``.

    A run stores what its own sign-ups add per stadium and month: counts, and
    sketches of the players and of the lead times, which merge like counts.
    The report combines the stored parts, a few bytes for each sign-up month,
    and no run reads sign-ups of another.  The report is stored after each run,
    as its part of ``out/report``; a run that is repeated returns it unchanged.

    ``approx_players`` is within about 2 % of the number of distinct players,
    ``lead_seconds`` near the median time from sign-up to start.
    """
    out = out or default_output(spark, "update_monthly_report", root)
    run = f"{since or datetime.min:%Y-%m-%dT%H%M%S}"
    if part_written(spark, f"{out}/report", run):
        return read_parts(spark, f"{out}/report").where(F.col("part") == run).drop("part")
    signups = read_table(spark, root, "matches_players")
    if since:
        signups = signups.where(F.col("signed_at") >= ntz(since))
    if until:
        signups = signups.where(F.col("signed_at") < ntz(until))
    matches = read_table(spark, root, "match_offer").where("stadium_id IS NOT NULL").select(
        F.col("id").alias("match_id"), "stadium_id", "start_time"
    )
    added = signups.join(matches, "match_id").groupBy("stadium_id", month_start("start_time").alias("month")).agg(
        F.count("*").alias("signups"),
        F.max("signed_at").alias("last_signed"),
        F.hll_sketch_agg("player_id", 14).alias("players"),
        F.kll_sketch_agg_bigint(epoch_seconds("start_time") - epoch_seconds("signed_at")).alias("leads"),
    )
    replace_part(added, f"{out}/parts", run)
    report = read_parts(spark, f"{out}/parts").groupBy("stadium_id", "month").agg(
        F.sum("signups").alias("signups"),
        F.max("last_signed").alias("last_signed"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).cast("double").alias("approx_players"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("leads"), F.lit(0.5)).alias("lead_seconds"),
    )
    return replace_part(report, f"{out}/report", run)
