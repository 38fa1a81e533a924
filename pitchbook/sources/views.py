"""Named queries: session views over DataFrames, optionally with renamed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def define_view(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Create or replace the session view ``name`` over ``df``; ``columns`` renames by position.

    The view is a named logical plan, so queries on it are optimised together
    with ``df`` (filters and column pruning still reach the scans).
    """
    view = df.toDF(*columns) if columns else df
    view.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
