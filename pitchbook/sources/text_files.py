"""Tables as delimited text files, and loads that turn them back into their declared types.

One row is one line, so large files are read in parallel.  Fields are
separated by tabs; a backslash stands before ``t``, ``n``, ``r`` and another
backslash for characters that would end a field or a line; ``\\N`` is NULL.
A file may begin with a line of column names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType, TimestampNTZType

from pitchbook.sources.tables import TABLES

NULL = "\\N"
ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def text_fields(columns: list[str]) -> Column:
    """The row's ``columns`` as an array of escaped fields."""

    def field(name: str) -> Column:
        text = F.replace(F.col(name).cast("string"), F.lit("\\"), F.lit("\\\\"))
        for plain, escaped in ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return F.coalesce(text, F.lit(NULL))

    return F.array(*map(field, columns))


def write_text(rows: DataFrame, fields: str, names: list[str], path: str) -> None:
    """Write the arrays in column ``fields`` as lines; every file begins with ``names``."""
    line = F.array_join(fields, "\t")
    first_of_file = F.monotonically_increasing_id() % (1 << 33) == 0
    rows.select(F.when(first_of_file, F.concat(F.lit("\t".join(names) + "\n"), line)).otherwise(line).alias("value")).write.text(path)


def _unescaped(field: Column) -> Column:
    def plain(part: Column) -> Column:
        return reduce(lambda text, e: F.replace(text, F.lit(e[1]), F.lit(e[0])), ESCAPES, part)

    # Pairs of backslashes are taken out first, so that no other escape begins with the second of a pair.
    return F.when(field != NULL, F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\"))


def converted(text: Column, to: DataType) -> Column:
    """``text`` as a value of type ``to``; NULL if it isn't one, also if digits would be lost."""
    if isinstance(to, StringType):
        return text
    if isinstance(to, IntegralType):
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(to))
    if isinstance(to, DecimalType):
        whole = text.try_cast(DecimalType(38, 18))
        return F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z") & (whole == text.try_cast(to)), text.try_cast(to))
    if isinstance(to, DateType):
        return F.when(text.rlike(r"\A[0-9]{4,}-[0-9]{2}-[0-9]{2}\z"), text.try_cast(to))
    if isinstance(to, TimestampNTZType):
        return F.when(text.rlike(r"\A[0-9]{4,}-[0-9]{2}-[0-9]{2} [0-9:.]+\z"), text.try_cast(to))
    raise TypeError(f"no conversion from text to {to.simpleString()}")


def read_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The lines of the text files at ``path`` in the declared types of ``table``.

    Adds ``rules``, the names of the columns that don't convert, or ``fields``
    if the line has too few or too many, and ``line``, the text of such lines.
    Their columns are NULL, as is a column that a whole file lacks.  Files
    without a line of names hold the declared columns in order.
    """
    schema = TABLES[table].schema
    declared = F.array(*[F.lit(name) for name in schema.names])
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.split("value", "\t").alias("fields"), F.col("_metadata.file_path").alias("file")
    )
    is_names = F.size(F.array_except("fields", declared)) == 0
    # One row per file, sent to every task: a shuffle on the file would bring all lines of a large file into one.
    names = F.broadcast(lines.where(is_names).groupBy("file").agg(F.first("fields").alias("names")))
    rows = lines.where(~is_names).join(names, "file", "left").withColumn("names", F.coalesce("names", declared))
    whole = F.size("fields") == F.size("names")
    texts = rows.select("line", "names", whole.alias("whole"), F.when(whole, F.transform("fields", _unescaped)).alias("texts"))

    def text(name: str) -> Column:
        return F.get("texts", F.array_position("names", name).cast("int") - 1)

    parsed = texts.select("line", "whole", *[text(f.name).alias(f"text_{f.name}") for f in schema]).select(
        "*", *[converted(F.col(f"text_{f.name}"), f.dataType).alias(f.name) for f in schema]
    )
    failed = F.array_compact(F.array(*[
        F.when(F.col(f"text_{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for f in schema
    ]))
    judged = parsed.withColumn("rules", F.when(F.col("whole"), failed).otherwise(F.array(F.lit("fields"))))
    sound = F.size("rules") == 0
    return judged.select(
        *[F.when(sound, F.col(name)).alias(name) for name in schema.names], "rules", F.when(~sound, F.col("line")).alias("line")
    )
