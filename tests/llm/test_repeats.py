"""Recurring passages against a brute-force version, on small rows the tests build."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Row

from wikiroute.llm.repeats import remove_recurring_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts: dict, window: int) -> dict:
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    seen = Counter(tuple(w[i: i + window]) for w in words.values() for i in range(len(w) - window + 1))
    kept = {}
    for k, w in words.items():
        covered = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i: i + window])] > 1:
                covered.update(range(i, i + window))
        kept[k] = (len(w), len(covered), [x for i, x in enumerate(w) if i not in covered])
    return kept


def made_up_texts(seed: int) -> dict:
    rng = random.Random(seed)
    vocabulary = ["é" * rng.randint(1, 3) + "".join(rng.choices("abcdefgh", k=rng.randint(1, 20))) for _ in range(60)]
    passages = [rng.choices(vocabulary, k=rng.randint(5, 60)) for _ in range(8)]
    texts = {}
    for k in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.4 else rng.choices(vocabulary, k=rng.randint(0, 30)) for _ in range(rng.randint(0, 5))]
        texts[k] = rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)
    texts[200], texts[201], texts[202] = None, "", "a " * 300
    texts[203] = "one-very-long-word-" * 500
    return texts


@pytest.mark.parametrize("window", [4, 12, 35])
def test_equals_brute_force(spark, window):
    texts = made_up_texts(window)
    docs = spark.createDataFrame([Row(doc_id=k, text=t, shard="x", pack=None) for k, t in texts.items()], "doc_id long, text string, shard string, pack string")
    found = remove_recurring_passages(docs, window=window, shard_chars=5000).collect()
    assert len(found) == len(texts)
    expected = brute_force(texts, window)
    for row in found:
        n, removed, kept = expected[row.document.doc_id]
        assert (row.n_words, row.n_removed, WORD.findall(row.text or "")) == (n, removed, kept)
        if not removed:
            assert row.text == texts[row.document.doc_id]


def test_empty_table(spark):
    assert remove_recurring_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
