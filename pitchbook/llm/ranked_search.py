"""Ranked lexical search: for each item of a query set, the documents that score highest on its terms.

A document's score for an item sums, over the item's terms, the term's rarity
times how strongly the document uses it.  Two hierarchies keep most pairs from
being scored: one over the items, one over each block of documents.  A node
holds, for every term, the largest value below it, so the product of two nodes
is never less than any score of a pair below them.  Where it is less than the
weakest of the ``k`` best scores of every item in the node, the whole pair of
nodes is left out, and no result is lost.

Every task keeps the ``k`` best of its own documents for each item; one
grouped ranking then picks the best of all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.llm.tables import read_texts
from pitchbook.operators.ranking import top_k_per_group
from pitchbook.sources.sinks import stored

#: ASCII letters read in lower case, digits and all bytes beyond ASCII belong to terms; the rest separates them.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
#: A long text is cut into terms so many bytes at a time.
BYTES_AT_ONCE = 1 << 22
#: Items are searched in blocks of about so many bytes of text, each in a pass of its own over the documents.
ITEM_BYTES_AT_ONCE = 1 << 20
#: Cells of the largest table of documents by terms that a task holds.
CELLS = 1 << 23
FAN_OUT = 8


def term_blocks(text: bytes):
    """The terms of ``text`` in order, as lists of bounded size."""
    folded, start = text.translate(TERM_BYTES), 0
    while start < len(folded):
        end = folded.find(b" ", start + BYTES_AT_ONCE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def count_terms(documents: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and the places in ``vocabulary`` of the terms it holds with their counts."""

    def count(batches):
        for batch in batches:
            sizes, terms, times = [], [], []
            for value in batch.column("text").to_pylist():
                n, found = 0, []
                for block in term_blocks(value or b""):
                    n += len(block)
                    found.append(np.fromiter((t for t in map(vocabulary.get, block) if t is not None), np.int32))
                held, tf = np.unique(np.concatenate(found), return_counts=True) if found else ([], [])
                sizes.append(n)
                terms.append(held)
                times.append(tf)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))],
                ["key", "n", "terms", "times"],
            )

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(count, "key long, n long, terms array<int>, times array<long>")


class ItemTree:
    """Items in an order that keeps similar ones together, under levels of nodes with the largest value of each term."""

    def __init__(self, items: list[dict[int, int]], frequency: dict[int, int]):
        """``items`` map terms to weights; items that share their most frequent terms become neighbours."""
        self.order = sorted(range(len(items)), key=lambda q: sorted(items[q], key=lambda t: (-frequency.get(t, 0), t)))
        nodes = [items[q] for q in self.order]
        self.levels, self.spans = [], []
        span = 1
        while True:
            self.levels.append([
                (np.fromiter(node, np.int64, len(node)), np.fromiter(node.values(), np.int64, len(node))) for node in nodes
            ])
            self.spans.append(span)
            if len(nodes) <= 1:
                break
            parents = []
            for start in range(0, len(nodes), FAN_OUT):
                most: dict[int, int] = {}
                for node in nodes[start : start + FAN_OUT]:
                    for term, weight in node.items():
                        most[term] = max(weight, most.get(term, 0))
                parents.append(most)
            nodes, span = parents, span * FAN_OUT


class Best:
    """The ``k`` highest-scoring keys of each item so far; equal scores by ascending key, null first."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.weakest = np.zeros(items, np.int64)
        self.rows = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))] * items

    def add(self, item: int, scores: np.ndarray, known: np.ndarray, keys: np.ndarray) -> None:
        usable = (scores > 0) & (scores >= self.weakest[item])
        if not usable.any():
            return
        scores, known, keys = (
            np.concatenate([old, new[usable]]) for old, new in zip(self.rows[item], (scores, known, keys))
        )
        first = np.lexsort((keys, known, -scores))[: self.k]
        self.rows[item] = scores[first], known[first], keys[first]
        if len(first) == self.k:
            self.weakest[item] = scores[first[-1]]


def search_block(tree: ItemTree, best: Best, uses: np.ndarray, known: np.ndarray, keys: np.ndarray) -> None:
    """Score the documents of ``uses`` (one row each, one column per term) for all items, leaving out hopeless pairs of nodes."""
    # Documents with the same leading term, mostly of one language, become neighbours.
    order = np.argsort(uses.argmax(axis=1), kind="stable")
    known, keys = known[order], keys[order]
    levels = [uses[order]]
    while len(levels[-1]) > FAN_OUT:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN_OUT), axis=0))
    open_pairs = [(len(tree.levels) - 1, 0, len(levels) - 1, np.arange(len(levels[-1])))]
    while open_pairs:
        items, item, documents, nodes = open_pairs.pop()
        terms, weights = tree.levels[items][item]
        values = levels[documents][np.ix_(nodes, terms)]
        if items == documents == 0:
            best.add(item, values.astype(np.int64) @ weights, known[nodes], keys[nodes])
            continue
        # Whole numbers below 2 ** 53 are exact here; the margin covers larger sums.
        bound = (values.astype(np.float64) @ weights.astype(np.float64)) * (1 + 1e-9)
        span = tree.spans[items]
        nodes = nodes[(bound > 0) & (bound >= best.weakest[item * span : (item + 1) * span].min())]
        if not len(nodes):
            continue
        if documents:
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(levels[documents - 1])]
        below = range(item * FAN_OUT, min((item + 1) * FAN_OUT, len(tree.levels[items - 1]))) if items else [item]
        open_pairs += [(max(items - 1, 0), child, max(documents - 1, 0), nodes) for child in below]


def search_counts(counts: DataFrame, tree: ItemTree, terms: int, n_documents: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each item: ``item`` (its place), ``key``, ``score``."""

    def search(batches):
        best, rows_at_once = Best(len(tree.order), k), max(1, CELLS // max(terms, 1))
        for batch in batches:
            held = batch.filter(pa.array(np.diff(batch.column("terms").offsets.to_numpy()) > 0))
            for start in range(0, held.num_rows, rows_at_once):
                part = held.slice(start, rows_at_once)
                lists = part.column("terms")
                each = np.diff(lists.offsets.to_numpy())
                tf = part.column("times").flatten().to_numpy()
                length = 100 - 25 + (25 * part.column("n").to_numpy() * n_documents) // n_terms
                use = (1_000_000_000 * tf) // (1000 * tf + 12 * np.repeat(length, each))
                # Values stay below a million, which four-byte floats hold exactly.
                uses = np.zeros((part.num_rows, terms), np.float32)
                uses[np.repeat(np.arange(part.num_rows), each), lists.flatten().to_numpy()] = use
                keys = part.column("key")
                known = keys.is_valid().to_numpy(zero_copy_only=False)
                search_block(tree, best, uses, known, keys.fill_null(0).to_numpy())
        for place, (scores, known, keys) in enumerate(best.rows):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(scores), tree.order[place], np.int32)), pa.array(keys, mask=~known), pa.array(scores)],
                    ["item", "key", "score"],
                )

    return counts.mapInArrow(search, "item int, key long, score long")


def _best_for_texts(documents: DataFrame, key: str, text: str, texts: list[str], k: int) -> DataFrame:
    """The ``k`` best documents for each of ``texts``: ``item`` (its place in the list), ``key``, ``score``, ``rank``."""
    vocabulary: dict[bytes, int] = {}
    wanted: list[dict[int, int]] = []
    for value in texts:
        times: dict[int, int] = {}
        for block in term_blocks(value.encode()):
            for term in block:
                place = vocabulary.setdefault(term, len(vocabulary))
                times[place] = times.get(place, 0) + 1
        wanted.append(times)
    counts = stored(count_terms(documents, key, text, vocabulary), "term_counts")
    n_documents, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the items, whatever the number of documents.
    frequency = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for t, df in frequency.items()}
    weighted = [{t: n * rarity[t] for t, n in times.items() if rarity.get(t)} for times in wanted]
    found = search_counts(counts, ItemTree(weighted, frequency), len(vocabulary), n_documents, max(n_terms, 1), k)
    return top_k_per_group(found, ["item"], [F.col("score").desc(), F.col("key").asc_nulls_first()], k, "rank")


def ranked_search(
    documents: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, k: int = 20
) -> DataFrame:
    """For each item the ``k`` documents with the highest scores above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``key`` holds whole numbers; equal scores rank by ascending key, null
    first.  Repeated document rows are documents of their own.  Repeated items
    count once; an id with several texts has a ranking for each.  Texts that
    are null or have no term match nothing.  Other columns don't matter.
    """
    spark = documents.sparkSession
    asked = items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // ITEM_BYTES_AT_ONCE) or 1
    found = None
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        texts = [row.text for row in mine.select("text").distinct().collect()]
        best = _best_for_texts(documents, key, text, texts, k)
        named = spark.createDataFrame(list(enumerate(texts)), "item int, text string")
        part = mine.join(named, "text").join(best, "item").select("item_id", "rank", F.col("key").alias("doc_id"), "score")
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(read_texts(spark, root, "documents"), "doc_id", "text", read_texts(spark, root, "benchmark"), "item_id", "text")
