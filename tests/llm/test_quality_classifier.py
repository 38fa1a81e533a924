"""The quality classifier: held-out quality, texts of any kind, bounded training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pitchbook.llm import quality_classifier as qc
from pitchbook.llm.tables import read_texts
from tests.conftest import snapshot


def test_held_out_documents_are_judged_right(spark):
    root = snapshot("sf0.1")
    scored = qc.document_scores_job(spark, root).join(read_texts(spark, root, "labels"), "doc_id").where("held_out")
    rows = scored.select("quality", "predicted", "score").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert len(bad) > 50
    assert (good.predicted == 1).mean() > 0.98
    assert (bad.predicted == 0).mean() > 0.95
    assert rows.score.between(0, 1).all()


def test_learns_from_parts_pairs_and_repeats(spark):
    # Made-up texts; the bad ones shout or repeat words that are never seen again.
    rows = [(f"word{i} then word{i + 1}, and so on", 1) for i in range(60)]
    rows += [(f"word{i}!! then!! so!!", 0) for i in range(30)] + [(f"odd{i} odd{i} odd{i} odd{i}", 0) for i in range(30)]
    weights = qc.train(spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, label int"), "text", "label")
    texts = ["new1 then new2, and more", "new3!! so!!", "new4 new4 new4 new4 new4", None, "", " \n"]
    asked = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "i int, text string, score double")
    scores = [r[0] for r in asked.orderBy("i").select(qc.quality_score(F.col("text"), weights)).collect()]
    assert scores[0] > 0.6 and scores[1] < 0.4 and scores[2] < 0.4
    assert len(set(scores[3:])) == 1 and 0 < scores[3] < 1


def test_without_examples_every_text_scores_half(spark):
    weights = qc.train(spark.createDataFrame([], "text string, label int"), "text", "label")
    assert not weights.any()
    assert spark.range(1).select(qc.quality_score(F.lit("some text"), weights)).first()[0] == 0.5


def test_long_texts_are_read_in_blocks_with_the_same_features(monkeypatch):
    text = "One two  two two, three!! \n four four " * 30
    whole = qc.Features().of(text)
    monkeypatch.setattr(qc, "CHARS_AT_ONCE", 17)
    for a, b in zip(whole, qc.Features().of(text)):
        assert np.allclose(a, b)


def test_sample_is_bounded_and_counts_an_id_once(spark):
    documents = spark.createDataFrame([(i % 50, f"text {i}", 1) for i in range(500)] + [(None, "x", 1)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(50)] * 2 + [(None, 1, 1), (3, None, 1)], "doc_id long, quality int, toxic int")
    free = labels.where("doc_id is not null").where(~qc.held_out(F.col("doc_id"))).select("doc_id").distinct().count()
    assert qc.training_sample(documents, labels, 1000).count() == free
    assert qc.training_sample(documents, labels, 7).count() == 7
