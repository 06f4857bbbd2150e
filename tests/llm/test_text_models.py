"""Held-out accuracy of the severity model, and the resampling draw."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wikiroute.llm import resampling, toxicity
from wikiroute.sources.tables import read_table


def test_severity_on_held_out_documents(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    model = toxicity.fit(docs.where("doc_id % 2 = 0"), labels)
    assert (np.diff(model.thresholds) > 0).all()
    found = toxicity.score(docs.where("doc_id % 2 = 1"), model).select("document.doc_id", "severity", F.col("toxic").alias("called"))
    table = found.join(labels, "doc_id").groupBy("toxic").agg(F.avg(F.col("called").cast("int")), F.avg("severity")).collect()
    share = {r[0]: r[1:] for r in table}
    assert share[1][0] > 0.8 and share[0][0] < 0.01
    assert share[1][1] > 1.4 and share[0][1] < 0.1


def test_severity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (None, "w " * 50_000, "y"), (1, None, "x")], "doc_id long, text string, toxic string")
    none = toxicity.fit(docs, spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int"))
    assert [r.toxic for r in toxicity.score(docs, none).collect()] == [False] * 4
    assert toxicity.score(docs.where("false"), none).collect() == []


def test_resampling_prefers_the_target(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    good = labels.where("quality = 1 and doc_id % 2 = 0").select(F.col("doc_id").alias("id"))
    found = resampling.resample(docs, good, 0.87).join(labels.where("doc_id % 2 = 1"), F.col("id") == F.col("doc_id"))
    share = {r[0]: r[1] for r in found.groupBy("quality").agg(F.avg(F.col("selected").cast("int"))).collect()}
    assert share[1] > 0.9 and share[0] < 0.5


def test_weights_equal_plain_ones(spark):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices("abcdefgh" if i % 4 else "abcxyz", k=rng.randint(0, 60))) for i in range(300)} | {300: "a b " * 40_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = resampling.resample(docs, spark.createDataFrame([(i,) for i in range(0, 300, 4)], "id long"), 0.3).collect()

    def ngrams(text):
        words = text.split()
        return words + list(zip(words, words[1:]))

    every, target = Counter(), Counter()
    for i, text in texts.items():
        every.update(ngrams(text))
        target.update(ngrams(text) if i % 4 == 0 and i < 300 else [])
    sizes = [sum(c.values()) + resampling.BUCKETS for c in (every, target)]
    for row in found:
        grams = ngrams(texts[row.id])
        weight = sum(math.log((target[g] + 1) / sizes[1] * sizes[0] / (every[g] + 1)) for g in grams)
        assert row.log_weight is None if not grams else math.isclose(row.log_weight, weight, rel_tol=1e-6, abs_tol=1e-6)
    # The draw takes the greatest sums of weight and noise.
    noise = {r.id: r.g for r in docs.select(F.col("doc_id").alias("id"), resampling._gumbel(F.xxhash64("doc_id", F.lit(0))).alias("g")).collect()}
    drawn = sorted((r for r in found if r.log_weight is not None), key=lambda r: -r.log_weight - noise[r.id])
    count = sum(r.selected for r in found)
    assert count == round(0.3 * len(drawn)) and all(r.selected for r in drawn[:count])


def test_draw_is_exact(spark):
    rows = [(i, "a b c" if i % 5 else None, None) for i in range(1000)] + [(None, "", None), (1, " \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target string")
    found = resampling.resample(docs, spark.createDataFrame([(1,)], "id long"), 0.25).collect()
    assert len(found) == 1002 and sum(r.selected for r in found) == 200
    # Texts without words are never drawn, even where all others are.
    every = resampling.resample(docs, spark.createDataFrame([(1,)], "id long"), 1.0).collect()
    assert sum(r.selected for r in every) == 800 and not any(r.selected for r in every if r.log_weight is None)
    assert resampling.resample(docs.where("false"), spark.createDataFrame([], "id long"), 0.5).collect() == []
    values = spark.createDataFrame([(float(v),) for v in [5, 1, 1, 9, 9, 9, -3, 0.5]], "v double")
    assert [resampling.kth_largest(values, "v", k) for k in range(1, 9)] == [9, 9, 9, 5, 1, 1, 0.5, -3]


def test_every_labelled_document_is_fitted_on(spark):
    # Made-up words, each in just as many toxic documents as it takes to count as typical.
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 40, F.format_string("bad%d", F.floor(F.col("id") / 4))).otherwise("fine").alias("text"))
    model = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") < 40).cast("int").alias("toxic")))
    assert len(model.feature) == 10


@pytest.mark.parametrize("id_type", ["long", "string", "int"])
def test_words_of_texts_without_a_label_are_left_out(spark, id_type):
    graded = spark.range(0, 20_000, 10).select(F.col("id").cast(id_type))
    texts = spark.range(20_000).select(F.col("id").cast("string" if id_type == "string" else "long"), F.lit("a word").alias("text"))
    found = toxicity.labelled_words(texts, graded)
    assert found.join(graded, "id").count() == 2_000
    # Ids of another type than the labels' are left to the join.
    assert found.count() == 20_000 if id_type == "int" else found.count() < 4_000
