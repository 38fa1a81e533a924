"""Operators over a whole corpus, against brute force over small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pitchbook.llm import decontamination, mixing, preferences, sharding, simhash
from pitchbook.llm.tables import read_texts
from pitchbook.sources.sinks import read_latest
from pitchbook.operators import components
from tests.conftest import snapshot

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)


def test_fingerprints_and_groups_match_brute_force(spark):
    draw = random.Random(1)
    base = " ".join(f"w{draw.randrange(400)}" for _ in range(600))
    near = [re.sub(r"w(\d+)", lambda m: m[0] if draw.random() > 0.004 else "new", base) for _ in range(25)]
    texts = [None, "", "A b", "a  B", "a b c", base, base.upper(), *near, *(f"x{i} y{i} z{i} u{i}" for i in range(40))]

    def plain(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    roots = list(range(len(texts)))
    for _ in texts:
        roots = [min(roots[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = simhash.near_duplicate_groups(documents(spark, texts), "doc_id", "text").orderBy("doc_id").collect()
    assert [r.fingerprint % (1 << 64) for r in got] == prints
    assert [r.component_id for r in got] == roots
    assert len(set(roots)) < len(set(prints)) < len(texts)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 6])
def test_near_fingerprints_miss_no_pair(spark, max_bits):
    draw = random.Random(max_bits)
    values = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(30):
        value = draw.getrandbits(64)
        values |= {value - (1 << 63)}
        for _ in range(4):
            value ^= 1 << draw.randrange(64)
            values |= {value - (1 << 63)}
    frame = spark.createDataFrame([(v,) for v in values], "f long")
    got = {tuple(r) for r in simhash.near_fingerprints(frame, "f", max_bits).collect()}
    assert got == {(a, b) for a in values for b in values if a > b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}


def test_components_of_a_long_chain_and_a_star(spark):
    ids = list(range(60))
    random.Random(3).shuffle(ids)
    links = [*zip(ids, ids[1:]), *((100, 100 + k) for k in range(1, 40)), (7, 7), (None, 5), (100, 101)]
    got = dict(components.components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect())
    assert got == {**{i: 0 for i in range(1, 60)}, **{100 + k: 100 for k in range(1, 40)}}


def test_benchmark_items_are_found_whole_and_slightly_changed(spark):
    draw = random.Random(2)
    words = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = [words(n) for n in (12, 30, 60, 60)] + [["too", "short"]]
    changed = items[2][:58] + ["other", "end"]
    texts = [
        None, "", " ".join(items[0]), " ".join(words(50) + items[1] + words(9)).upper() + "!", ", ".join(changed + words(3)),
        " ".join(items[3][:25]), " ".join(words(900)), "too short", " ".join(items[1] + items[1]), " ".join(items[0][1:]) ,
    ]
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(9, None)], "item_id long, text string")
    got = decontamination.benchmark_matches(documents(spark, texts), "doc_id", "text", benchmark, "item_id", "text")
    found = {(r.doc_id, r["item"], r.first_word): r.similarity for r in got.collect()}
    shingles = lambda ws: Counter(tuple(ws[i : i + 5]) for i in range(len(ws) - 4))
    a, b = shingles(items[2]), shingles(changed)
    assert found[(4, 2, 1)] == pytest.approx((a & b).total() / (a | b).total())
    assert set(found) == {(2, 0, 1), (3, 1, 51), (4, 2, 1), (8, 1, 1), (8, 1, 31), (9, 0, 0)}


def test_matches_agree_with_a_direct_search(spark):
    root = snapshot("sf0.01")
    plain = lambda t: " " + " ".join(re.findall(r"[^\W_]+", t.lower())) + " "
    items = {r.item_id: plain(r.text) for r in read_texts(spark, root, "benchmark").collect()}
    expected = {(r.doc_id, k) for r in read_texts(spark, root, "documents").collect() for k, i in items.items() if i in plain(r.text)}
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches_job(spark, root).collect()}
    assert expected and got == expected


def test_shards_are_even_and_places_gapless(spark):
    got = sharding.shard_documents_job(spark, snapshot("sf0.01")).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))


def test_shards_leave_other_columns_alone(spark):
    names = "id long, text string, virtual_slot string, _slot string, shard string, size string"
    rows = spark.createDataFrame([(k, None if k % 3 else "word " * k, "a", "b", "c", "d") for k in range(50)] + [(None,) * 6], names)
    got = sharding.balanced_shards(rows, "id", "text", shards=3)
    assert got.columns == ["id", "text", "virtual_slot", "_slot", "size", "shard"]
    assert got.drop("shard").exceptAll(rows.drop("shard")).count() == 0 and got.count() == 51
    assert {r.shard for r in got.collect()} == {0, 1, 2}


def test_adding_a_shard_moves_few_slots(spark, scratch_dir):
    totals = spark.range(500).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 37 + 1).alias("n_bytes"))
    before = dict(sharding.rebalance(totals, scratch_dir, 4, slots=512, first=True).collect())
    after = dict(sharding.rebalance(totals, scratch_dir, 5, slots=512).collect())
    assert set(before) == set(after) == set(range(512))
    assert dict(read_latest(spark, scratch_dir).collect()) == after
    loads = Counter()
    for slot, n in totals.collect():
        loads[after[slot]] += n
    assert max(loads.values()) - min(loads.values()) <= 37
    moved = sum(n for slot, n in totals.collect() if before[slot] != after[slot])
    assert moved < 0.3 * sum(loads.values())


def test_documents_stay_in_their_shards_when_the_table_grows(spark, scratch_dir):
    docs = read_texts(spark, snapshot("sf0.01"), "documents")
    for name, part in (("small", docs.where("doc_id % 10 > 0")), ("grown", docs)):
        part.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
    jobs = {
        "job": lambda root, path: sharding.shard_documents_job(spark, root, slot_map=path),
        "stage": lambda root, path: corpus_pipeline.in_shards(spark, read_texts(spark, root, "documents"), root, path),
    }
    for name, job in jobs.items():
        shards = lambda root: dict(job(f"{scratch_dir}/{root}", f"{scratch_dir}/map-{name}").select("doc_id", "shard").collect())
        before, after = shards("small"), shards("grown")
        assert len(after) > len(before) and set(after.values()) == set(range(8))
        assert sum(after[k] != shard for k, shard in before.items()) < 0.2 * len(before), name


def test_mix_reaches_the_target_weights(spark):
    rows = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"),
        F.when(F.col("id") % 20 == 0, "rare").when(F.col("id") % 20 == 1, F.lit(None)).otherwise("common").alias("source"),
        F.lit(1).alias("steps"),
    )
    weights = spark.createDataFrame([("rare", 3.0), ("common", 1.0)], "source string, weight double")
    mix = mixing.mix_sources(rows, "doc_id", "source", "text", weights)
    assert mix.columns == rows.columns
    n = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    assert n["rare"] == pytest.approx(30_000, rel=0.03) and n["common"] == pytest.approx(10_000, rel=0.05) and None not in n
    # The rare documents repeat 15 times on average, with the variance of a Poisson number.
    repeats = [r["count"] for r in mix.where("source = 'rare'").groupBy("doc_id").count().collect()]
    mean = sum(repeats) / len(repeats)
    assert sum((x - mean) ** 2 for x in repeats) / len(repeats) == pytest.approx(15, rel=0.15)
    assert mixing.mix_sources(rows.limit(0), "doc_id", "source", "text").count() == 0


@pytest.mark.parametrize("same_text", [True, False])
def test_rows_without_an_id_of_their_own_draw_for_themselves(spark, same_text):
    k = F.col("id")
    rows = spark.range(12_000).select(
        F.when(k % 3 == 0, F.lit(None)).when(k % 3 == 1, F.lit(7)).otherwise(k).alias("doc_id"),
        (F.lit("text") if same_text else F.format_string("text %05d", k)).alias("text"),
        F.when(k % 3 == 0, "nameless").when(k % 3 == 1, "repeated").otherwise("own").alias("source"),
    )
    mix = mixing.mix_sources(rows, "doc_id", "source", "text")
    n = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    assert n == {source: pytest.approx(4000, rel=0.06) for source in ("nameless", "repeated", "own")}
    if not same_text:
        # With a mean of one copy, e ** -1 of the rows are left out.
        assert mix.distinct().count() == pytest.approx(12_000 * 0.632, rel=0.03)


def test_large_means_are_drawn_in_parts(spark):
    rows = spark.range(3000).select(F.col("id"), F.lit(100.0).alias("mean"))
    n = mixing.copies(F.col("id"), mixing.poisson_steps(F.col("mean") / 7), F.lit(7), 1)
    mean, variance = rows.select(F.avg(n), F.var_pop(n)).first()
    assert mean == pytest.approx(100, rel=0.01) and variance == pytest.approx(100, rel=0.1)


def test_preference_pairs(spark):
    # The chat turns are made up for the test.
    turns = spark.createDataFrame([
        (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more"), (1, 3, "assistant", None),
        (2, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 2, "user", "other"),
        (3, 0, "user", "hi"), (None, 0, "user", "lost"),
    ], "c long, t long, r string, x string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 1), (3, 9), (None, 1)], "chosen long, rejected long")
    whole = preferences.conversation_turns(turns, "c", "t", "r", "x")
    got = {(r.chosen, r.rejected): r for r in preferences.preference_examples(whole, pairs).collect()}
    assert set(got) == {(1, 2), (1, 3), (1, 1)}
    assert [got[k].prompt_turns for k in ((1, 2), (1, 3), (1, 1))] == [2, 1, 4]
    r = got[(1, 3)]
    assert (r.prompt, r.rejected_completion, r.rejected_trained) == ("<|user|>\nhi<|end|>\n", "", [])
    assert [r.chosen_completion[s.start : s.end] for s in r.chosen_trained] == ["hello<|end|>\n", "<|end|>\n"]


def test_pipeline_stages_keep_columns_and_take_effect(spark):
    root = snapshot("sf0.01")
    docs, seen = read_texts(spark, root, "documents"), []
    extra = docs.withColumn("fingerprint", F.lit("own")).withColumn("rate", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, extra, root)
        assert out.columns[: len(extra.columns)] == extra.columns
        seen.append((name, out.count()))
        assert stage(spark, docs.limit(0), root).count() == 0
    assert [n for _, n in seen[:3]] == [1000, extra.count() - (1000 - seen[1][1]), 974]
    assert seen[1][1] < 1000 and seen[4][1] == 1000


def test_pipeline_on_rows_with_nulls(spark):
    odd = read_texts(spark, snapshot("odd"), "documents")
    nulls = odd.select(*[F.when(F.col("doc_id") % 7 != k, F.col(c)).alias(c) for k, c in enumerate(odd.columns)])
    for _, stage in corpus_pipeline.STAGES:
        nulls = stage(spark, nulls, snapshot("odd"))
    assert nulls.count() > 0


def test_copies_and_benchmark_items_go_whatever_their_ids(spark):
    root = snapshot("sf0.01")
    item = read_texts(spark, root, "benchmark").orderBy("item_id").first().text
    own = [" ".join(f"{w}{k}" for k in range(40)) for w in "abc"]
    # Ids are missing or repeated on purpose.
    rows = [(None, own[0])] * 3 + [(5, own[0])] * 3 + [(7, own[0])] + [(None, own[1])] * 3 + [(5, own[2])]
    table = lambda rows: spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.one_of_near_copies(spark, table(rows), root).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(5, own[0]), (None, own[1]), (5, own[2])])
    held = [(None, f"before {item} after"), (None, own[0]), (5, item), (5, own[1])]
    kept = corpus_pipeline.without_benchmark_items(spark, table(held), root).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, own[0]), (5, own[1])])


def test_shards_stay_even_when_ids_are_null_or_repeat(spark):
    # Made-up texts; a third of the ids are null and a third are 5.
    rows = spark.range(6000).selectExpr("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 5 ELSE id END AS id", "concat('some text ', id) AS text")
    sizes = [r[0] for r in sharding.balanced_shards(rows, "id", "text", shards=8).groupBy("shard").agg(F.sum(F.length("text"))).select(F.col("sum(length(text))")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)


def test_windows_meet_only_items_they_share_words_with(spark):
    # Made-up texts: 300 items of one length, each in one text, so plain pairs would be 90,000.
    draw = random.Random(5)
    items = [(k, " ".join(f"w{draw.randrange(10**6)}" for _ in range(20))) for k in range(300)]
    table = spark.createDataFrame(items, "item_id long, text string")
    known = table.select(F.col("item_id").alias("entry"), decontamination.shingle_hashes(F.col("text"), 5).alias("item_hashes"))
    windows = known.withColumnRenamed("item_hashes", "hashes")
    found = decontamination.similar_windows(windows, known, radius=23, similarity=0.8)
    assert sorted(r.entry for r in found.collect()) == list(range(300))
    assert decontamination.benchmark_matches(table, "item_id", "text", table, "item_id", "text").count() == 300
