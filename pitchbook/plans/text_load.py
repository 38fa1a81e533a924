"""Loads of whole tables from delimited text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.plans.quality import write_verdicts
from pitchbook.sources.tables import TABLES
from pitchbook.sources.text_files import read_text


def load_text_tables(spark: SparkSession, files: dict[str, str], out: str) -> DataFrame:
    """Load each table of ``files`` (name to folder of text files) into its declared types.

    Converted rows are written to ``out/<table>`` as ``verdict=accepted``;
    lines that are broken or don't convert as ``verdict=rejected``, with their
    text and the columns at fault.  Returns one row per table and column:
    ``loaded`` and ``rejected`` rows of the table, ``filled`` values and, for
    text, their ``characters``.
    """
    return reduce(DataFrame.unionByName, [_load(spark, name, path, f"{out}/{name}") for name, path in files.items()])


def _load(spark: SparkSession, name: str, path: str, out: str) -> DataFrame:
    schema = TABLES[name].schema
    # The schema is given, as a load without rejects has no such partition to infer it from.
    rows = spark.read.schema(f"{TABLES[name].ddl}, verdict string").parquet(write_verdicts(read_text(spark, path, name), out))
    sizes = {f.name: F.coalesce(F.sum(F.length(f.name)), F.lit(0)) if f.dataType.typeName() == "string" else F.lit(None) for f in schema}
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled"), size.cast("long").alias("characters"))
        for c, size in sizes.items()
    ]
    counted = rows.agg(
        F.count_if(F.col("verdict") == "accepted").alias("loaded"), F.count_if(F.col("verdict") == "rejected").alias("rejected"),
        F.array(*columns).alias("columns"),
    )
    return counted.select(F.lit(name).alias("table_name"), "loaded", "rejected", F.explode("columns").alias("c")).select(
        "table_name", "c.column_name", "loaded", "rejected", "c.filled", "c.characters"
    )
