"""Where jobs write, and how.

Parquet tables cannot be updated in place, and Spark refuses to overwrite a
path it is reading.  Jobs therefore read one snapshot folder and write the
next state of each table to an output folder, as a new version that deletes
nothing.  Unless the caller names one,
the output folder lives under the session's warehouse directory and is keyed
by the job and the input snapshot, so a rerun of the same job on the same
snapshot lands in the same place and replaces its own earlier output.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def default_output(spark: SparkSession, job: str, source_root: str) -> str:
    """Output folder for ``job`` run on snapshot ``source_root``."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    token = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse}/pitchbook/{job}/{token}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``).

    When the cluster names none, a folder under the warehouse is used so that
    checkpoints stay on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the stored copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_version() -> str:
    """A fresh version name; later versions sort after earlier ones."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return that version read back.

    Each call writes a folder ``v=<version>`` of its own and never replaces
    or deletes anything, so earlier states stay readable and a failed run
    leaves the published ones untouched.  :func:`read_latest` reads the newest
    version.
    """
    target = f"{path.rstrip('/')}/v={new_version()}"
    df.write.mode("errorifexists").format("parquet").save(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version that :func:`write_table` wrote at ``path``."""
    # Files, not rows, tell the versions, as the newest one may be empty.
    files = spark.read.parquet(path).inputFiles()
    return spark.read.parquet(f"{path.rstrip('/')}/v={max(f.rpartition('/v=')[2].partition('/')[0] for f in files)}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's checkpoint folder and read back.

    Later steps then start from the files: nothing before them is computed
    again, also not when executors are lost, and Spark knows the table's size
    when it picks a join.  The cluster clears the checkpoint folder.
    """
    return write_table(df, f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}")


def replace_part(df: DataFrame, path: str, part: str) -> DataFrame:
    """Make ``df`` the whole part ``part`` of the table at ``path``, and return it read back.

    Each call writes a version of its own and then notes it in a small list,
    so a part can also be replaced by an empty one, and readers never see half
    a part.  :func:`read_parts` reads the newest version of every part.
    """
    version = new_version()
    target = f"{path.rstrip('/')}/rows/part={part}/v={version}"
    df.write.mode("errorifexists").format("parquet").save(target)
    append_rows(df.sparkSession.createDataFrame([(part, version)], "part string, v string"), f"{path.rstrip('/')}/parts")
    return df.sparkSession.read.schema(df.schema).parquet(target)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`replace_part` wrote at ``path``: its parts in their newest versions, with column ``part``."""
    newest = spark.read.parquet(f"{path.rstrip('/')}/parts").groupBy("part").agg(F.max("v").alias("v"))
    return spark.read.parquet(f"{path.rstrip('/')}/rows").join(newest, ["part", "v"], "left_semi").drop("v")


def part_written(spark: SparkSession, path: str, part: str) -> bool:
    """Whether :func:`replace_part` has written ``part`` of the table at ``path``."""
    try:
        return not spark.read.parquet(f"{path.rstrip('/')}/parts").where(F.col("part") == part).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def newest_rows_sql(path: str, part: str, columns: list[str]) -> str:
    """A query for the newest version of ``part`` of a table that :func:`replace_part` writes, looked up whenever it runs."""
    newest = f"(SELECT max(v) FROM parquet.`{path}/parts` WHERE part = '{part}')"
    return f"SELECT {', '.join(columns)} FROM parquet.`{path}/rows` WHERE part = '{part}' AND v = {newest}"


def read_earlier_parts(spark: SparkSession, path: str, part: str, schema: str) -> DataFrame:
    """The parts named before ``part`` of a table that :func:`replace_part` writes; empty if there are none yet."""
    try:
        return read_parts(spark, path).where(F.col("part") < part)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, part string")


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``."""
    df.write.mode("append").format("parquet").save(path)


def append_by_position(df: DataFrame, path: str, columns: list[str]) -> None:
    """Append ``df`` to the table at ``path``, matching its columns to ``columns`` by position.

    This is ``INSERT INTO target SELECT ...``: the i-th column of ``df`` fills
    the i-th target column whatever its name.
    """
    if len(df.columns) != len(columns):
        raise ValueError(f"{len(df.columns)} columns given for {len(columns)} target columns")
    append_rows(df.toDF(*columns), path)
