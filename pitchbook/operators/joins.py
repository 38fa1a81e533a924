"""Join helpers with the semantics of SQL lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_unique(df: DataFrame, dim: DataFrame, fk: str, key: str, value: str, alias: str) -> DataFrame:
    """Add ``alias`` = ``dim.value`` of the single ``dim`` row whose ``key`` equals ``df.fk``.

    Behaves like a scalar subquery: NULL when no row matches, and the job
    fails when a key that is looked up has several rows.  Repeated keys that
    nobody looks up do no harm.
    """
    per_key = dim.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_rows"), F.first(value).alias("_value"))
    several = F.raise_error(F.concat(F.lit(f"lookup of {key} "), F.col("_key").cast("string"), F.lit(" found several rows")))
    found = F.when(F.col("_rows") > 1, several).otherwise(F.col("_value"))
    return df.join(per_key, df[fk] == F.col("_key"), "left").withColumn(alias, found).drop("_key", "_rows", "_value")
