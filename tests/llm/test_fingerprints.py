"""Fingerprints: equality, likeness, and the edits they locate."""

import random

from pyspark.sql import functions as F

from wikiroute.llm.fingerprints import edits, fingerprint, likeness


def made_up_text(rng: random.Random, lines: int) -> str:
    return "".join(" ".join("".join(rng.choices("abcdefghé", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 40))) + rng.choice(["\n", " \r\n"]) for _ in range(lines))


def test_equal_texts_alone_have_equal_fingerprints(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "  ", "a", "a ", "a\n", "a b", "b a", "x" * 40_000, "x" * 40_001, *[made_up_text(rng, n % 40) for n in range(200)]]
    rows = [(t, fp) for t in texts for fp in (1, 2)]
    found = spark.createDataFrame(rows, "text string, fingerprint int").repartition(5).select("text", fingerprint("text").alias("f")).collect()
    assert len({r.f for r in found}) == len({t or "" for t in texts})
    assert len({(r.text or "", r.f) for r in found}) == len({t or "" for t in texts})


def test_likeness_and_edits(spark):
    rng = random.Random(3)
    rows = []
    for k in range(100):
        old = made_up_text(rng, 40)
        at = rng.randrange(len(old))
        rows.append((k, old, old[:at] + "SOMETHING NEW" + old[at:], at))
    data = spark.createDataFrame(rows, "id int, old string, new string, at int").withColumn("f", fingerprint("old"))
    found = data.select("*", likeness("f", fingerprint("new")).alias("near"), likeness("f", fingerprint(F.reverse("old"))).alias("far"), edits("new", "f").alias("edits"), edits("old", "f").alias("none")).collect()
    for r in found:
        assert r.near > 0.9 and r.far < 0.1 and r.none == []
        assert r.edits[0].start <= r.at and r.at + len("SOMETHING NEW") <= r.edits[-1].start + r.edits[-1].length
        # All that lies outside the stretches was in the old text.
        assert sum(e.length for e in r.edits) < 600


def test_nulls_and_empty_table(spark):
    row = spark.createDataFrame([("one two", None, "")], "a string, b string, c string").select(
        likeness(fingerprint("a"), "b").alias("unknown"), likeness(fingerprint("a"), fingerprint("c")).alias("none"),
        likeness(fingerprint("b"), fingerprint("c")).alias("both_empty"), edits("a", "b").alias("all_new"), edits("b", fingerprint("a")).alias("gone"),
    ).first()
    assert (row.unknown, row.none, row.both_empty, row.gone) == (None, 0, 1, [])
    assert [tuple(e) for e in row.all_new] == [(0, 7)]
    assert spark.createDataFrame([], "text string").select(fingerprint("text"), edits("text", "text")).collect() == []
