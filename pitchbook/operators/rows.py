"""Row multiplicity: expand counted rows back into copies without a hot task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_rows(rows: DataFrame, count: str, per_task: int = 1_000_000, index: str | None = None) -> DataFrame:
    """Each row of ``rows`` repeated ``count`` times (rows with a count below 1 vanish).

    The copies are generated in chunks of at most ``per_task`` rows; the
    chunks are hashed over the cluster before they expand, so a row counted a
    third of a table's size is expanded by many tasks, not one.  Returns the
    columns of ``rows`` without ``count``, plus the copy's position ``1..count``
    as column ``index`` when one is named.
    """
    cols = [c for c in rows.columns if c != count]
    chunks = rows.where(F.col(count) > 0).select(
        *cols,
        F.col(count).alias("_total"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / per_task))).alias("_chunk"),
    )
    sized = chunks.repartition(*cols, "_chunk").withColumn(
        "_size", F.least(F.lit(per_task), F.col("_total") - F.col("_chunk") * per_task)
    )
    expanded = sized.select(*cols, "_chunk", F.explode(F.sequence(F.lit(1), F.col("_size"))).alias("_i"))
    if index:
        return expanded.select(*cols, (F.col("_chunk") * per_task + F.col("_i")).alias(index))
    return expanded.select(*cols)
