"""Session settings the jobs are designed for.

Joins and aggregations shuffle on their keys and rely on adaptive execution:
AQE coalesces small shuffle partitions, splits skewed join partitions (a
player or match holding a third of all rows), and turns a join into a
broadcast only when the runtime size of one side is under the threshold, so
no job broadcasts a side whose size it has not measured.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int) -> dict[str, str]:
    """Settings for a cluster run; ``shuffle_partitions`` should give ~128 MB per partition."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.autoBroadcastJoinThreshold": "32m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        # Rankings that keep the first rows of each group drop the others before they shuffle, up to so many rows kept.
        "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }


def build_session(master: str | None, shuffle_partitions: int, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :func:`recommended_conf` plus ``extra`` settings.

    With ``master`` None the master comes from the launcher (``spark-submit``).
    """
    builder = SparkSession.builder.appName("pitchbook")
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
