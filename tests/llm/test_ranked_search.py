"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchbook.llm import ranked_search
from pitchbook.llm.tables import read_texts
from tests.conftest import snapshot


def terms_of(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def ranked_plainly(documents, items, k=20):
    """(item id, rank, document id, score) of the ``k`` best documents of each item, by scoring all pairs."""
    counts = [(key, Counter(terms_of(text))) for key, text in documents]
    sizes = [sum(c.values()) for _, c in counts]
    n_documents, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    frequency = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for (key, c), size in zip(counts, sizes):
            score = 0
            for term in terms_of(text):
                if c[term]:
                    rarity = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency[term] + 1)))
                    length = 100 - 25 + 25 * size * n_documents // n_terms
                    score += rarity * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * length))
            if score > 0:
                scored.append((-score, key is not None, key or 0, key))
        found += [(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:k], 1)]
    return found


def compared(rows):
    by_item = defaultdict(list)
    for row in rows:
        by_item[row[0]].append(tuple(row[1:]))
    return {item: sorted(found) for item, found in by_item.items()}


def test_ranking_equals_scoring_all_pairs(spark):
    documents, items = (read_texts(spark, snapshot("sf0.01"), t) for t in ("documents", "benchmark"))
    found = ranked_search.ranked_search(documents, "doc_id", "text", items, "item_id", "text")
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    plain = ranked_plainly([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert compared(found.collect()) == compared(plain)


def test_nulls_repeats_ties_and_clashing_columns(spark):
    # Made-up texts: nulls, no terms, equal scores, repeated rows, a long one, letters beyond ASCII.
    texts = [None, "", " ,;!", "red car", "Red CAR", "red car", "blue car É é", "blue, red. car", "car " * 5000, "été ÉTÉ x1", "red"]
    rows = [(i if i != 5 else None, t) for i, t in enumerate(texts)] + [(3, "red car"), (1 << 60, "red car")]
    items = [(1, "red car"), (1, "red car"), (2, None), (3, "ÉTÉ été"), (4, "nowhere"), (None, "blue blue"), (5, "")]
    documents = spark.createDataFrame([(k, t, "a", 0) for k, t in rows], "doc_id long, text string, key string, n int")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, score int")
    found = ranked_search.ranked_search(documents, "doc_id", "text", asked, "item_id", "text", k=4)
    plain = ranked_plainly(rows, dict.fromkeys(items), k=4)
    assert {k: sorted(v, key=str) for k, v in compared(found.collect()).items()} == {
        k: sorted(v, key=str) for k, v in compared(plain).items()
    }


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.ranked_search(documents, "doc_id", "text", items, "item_id", "text").count() == 0
    assert ranked_search.ranked_search(items.toDF("doc_id", "text"), "doc_id", "text", items.limit(0), "item_id", "text").count() == 0


def test_hopeless_pairs_of_nodes_are_not_scored():
    # 64 documents for each of 8 separate groups of terms, in any order; the items ask for terms of one group each.
    draw = np.random.default_rng(1)
    groups = draw.permutation(np.repeat(np.arange(8), 64))
    uses = np.zeros((512, 80), np.float32)
    for row, group in zip(uses, groups):
        row[group * 10 : group * 10 + 10] = draw.integers(1, 50, 10)
        row[group * 10] = 60
    tree = ranked_search.ItemTree([{g * 10 + t: 7 for t in range(10)} for g in range(8)], {})
    best, scored = ranked_search.Best(8, 5), []
    add = best.add
    best.add = lambda item, scores, *rest: (scored.append(len(scores)), add(item, scores, *rest))
    ranked_search.search_block(tree, best, uses, np.ones(512, bool), np.arange(512))
    assert sum(scored) == 8 * 64
    for place, (scores, _, keys) in enumerate(best.rows):
        total = uses[:, tree.order[place] * 10 :][:, :10].sum(axis=1) * 7
        assert keys.tolist() == np.lexsort((np.arange(512), -total))[:5].tolist()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), min_size=6, max_size=6), min_size=1, max_size=90), st.integers(1, 5))
def test_tree_search_is_exact_for_any_values(values, k):
    uses, items = np.array(values, np.float32), [{0: 3, 1: 1}, {1: 2, 5: 9}, {}, {2: 1, 3: 1, 4: 1}] * 5
    tree, best = ranked_search.ItemTree(items, {1: 3}), ranked_search.Best(20, k)
    for start in range(0, len(uses), 30):
        part = uses[start : start + 30]
        ranked_search.search_block(tree, best, part, np.ones(len(part), bool), np.arange(start, start + len(part)))
    for place, (scores, _, keys) in enumerate(best.rows):
        total = [(-sum(w * int(row[t]) for t, w in items[tree.order[place]].items()), i) for i, row in enumerate(values)]
        assert list(zip(-scores, keys)) == sorted(t for t in total if t[0])[:k]
