"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: White space that separates words: the space and the ASCII controls from tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_texts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Table ``table`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
