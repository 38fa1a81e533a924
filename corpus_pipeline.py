"""From raw documents to a sharded training mix.

The stages run in order, each on what the one before has kept: texts in a
known language, one text of each group of near copies, no benchmark items,
sources mixed to their target weights, and shards of near-equal size.  All
stages but the last return the columns they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.llm.decontamination import benchmark_matches
from pitchbook.llm.language import document_model, predicted_language
from pitchbook.llm.mixing import mix_sources
from pitchbook.llm.sharding import balanced_shards
from pitchbook.llm.simhash import near_duplicate_groups
from pitchbook.llm.tables import read_texts
from pitchbook.sources.sinks import stored


def with_row_keys(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells every row from all others, and that column's name.

    Ids may be null or repeat.  The keys are written with the rows, so they
    are the same whenever the table is read.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), name), key


def without(docs: DataFrame, rows: DataFrame, key: str, name: str) -> DataFrame:
    """``docs`` but for the rows whose ``key`` is in ``rows``, and without that column.

    The keys are written first, so that Spark knows their size when it joins:
    few of them are broadcast, and the texts stay where they are.
    """
    return docs.join(stored(rows.select(key).distinct(), name), key, "left_anti").drop(key)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is one of the labelled ones and isn't in doubt; all, if none is labelled."""
    model = document_model(docs)
    if not model.languages:
        return docs
    return docs.where(~predicted_language(F.col("text"), model).ambiguous)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one without an id only if none has one."""
    keyed, key = with_row_keys(docs, "rows-to-compare")
    ranked = keyed.select(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", key).alias("rank"), "text")
    groups = near_duplicate_groups(ranked, "rank", "text", words=3, max_bits=3)
    return without(keyed, groups.where("rank <> component_id").select(f"rank.{key}"), key, "near-copies")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed, key = with_row_keys(docs, "rows-to-search")
    found = benchmark_matches(keyed, key, "text", read_texts(spark, sf_dir, "benchmark"), "item_id", "text")
    return without(keyed, found, key, "contaminated")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh as the square root of their bytes, in random order."""
    return mix_sources(docs, "doc_id", "source", "text")


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str, slot_map: str | None = None) -> DataFrame:
    """Documents with their ``shard``, 0 to 7; a map kept at ``slot_map`` is edited."""
    return balanced_shards(docs, "doc_id", "text", shards=8, slot_map=slot_map)


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", one_of_near_copies),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str, slot_map: str | None = None) -> DataFrame:
    """All stages on the documents of ``sf_dir``; each result is written, and read by the next stage.

    Name a place for the slot map to keep most documents in their shard from
    one run to the next.
    """
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        more = {"slot_map": slot_map} if stage is in_shards else {}
        docs = stored(stage(spark, docs, sf_dir, **more), f"corpus-{name}")
    return docs
