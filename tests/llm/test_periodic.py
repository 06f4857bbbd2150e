"""Periodic runs against a version that tries every period."""

import random

from pyspark.sql import Row

from wikiroute.llm.periodic import periodic_runs


def plain_runs(words: list, least: int) -> list:
    period = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                period.setdefault((i, j + q), q)
            i = max(i + 1, j)
    return sorted((start, stop - start, q) for (start, stop), q in period.items())


def made_up_texts() -> dict:
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: " \n\t ", 3: "a", 4: "a " * 11, 5: "a " * 12, 6: "\x0bno\r\nno " * 3000, 7: "é" * 50_000}
    texts[8] = " ".join(str(bin(i).count("1") % 2) for i in range(700))
    for k in range(9, 250):
        words = rng.choices("abcdefghijklmnop"[: rng.choice([1, 2, 3, 16])], k=rng.randint(1, 120))
        if rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 40)
            words = words[:start] + (words[start: start + period] * 60)[: len(words)]
        texts[k] = rng.choice([" ", "\n", " \t"]).join(words)
    return texts


def test_equals_plain_version(spark):
    texts = made_up_texts()
    for least in (12, 2):
        docs = spark.createDataFrame([Row(runs=k, text=t, document=None) for k, t in texts.items()], "runs long, text string, document string")
        found = {r.document.runs: r for r in periodic_runs(docs, min_length=least).collect()}
        assert found.keys() == texts.keys()
        for k, text in texts.items():
            words = (text or "").split()
            if len(words) > 1000:
                assert found[k].runs == [Row(start=0, length=6000, period=1)] and found[k].collapsed == "no"
                continue
            runs = plain_runs(words, least)
            repeated = {i for start, length, q in runs for i in range(start + q, start + length)}
            assert sorted(map(tuple, found[k].runs)) == runs
            assert (found[k].n_words, found[k].collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in repeated))


def test_repeated_rows_and_empty_table(spark):
    twice = periodic_runs(spark.createDataFrame([(1, "a b " * 9)] * 2, "doc_id long, text string")).collect()
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].runs == [Row(start=0, length=18, period=2)]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
