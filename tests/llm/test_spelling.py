"""Spelling variants against a version that compares all pairs of words."""

import random
import re
from collections import Counter

import pytest

from wikiroute.llm import spelling


def apart(a: str, b: str) -> bool:
    """Whether two words differ by one letter."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[start:] == b[start + 1:] or (len(a) == len(b) and a[start + 1:] == b[start + 1:]))


@pytest.mark.parametrize("shard", [4096, 24])
def test_equals_plain_version(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard)
    rng = random.Random(shard)
    stems = ["".join(rng.choices("abÀÿ", k=rng.randint(5, 9))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "a" * 300, "a" * 301, "ab" * 4]
    texts = [None, "", "123 ×÷ §"]
    for _ in range(3000):
        word = rng.choice(stems[: rng.randint(1, len(stems))])
        if rng.random() < 0.5:
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "b", "ÿ"]) + word[at + rng.randint(0, 1):]
        texts.append(word.replace("a", rng.choice("aA")) + rng.choice([" ", "-", "1", "日"]) + word)
    docs = spark.createDataFrame([(t, k, "x") for k, t in enumerate(texts)], "text string, word long, n string")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 2}
    near = {w: [x for x in n if apart(w, x)] for w in n}
    form = {w: min(x, key=lambda y: (-n[y], y)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = spelling.spelling_variants(docs, min_count=2, ratio=2).collect()
    assert sorted(found) == sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)
    assert any(root(w) != form[w] for w in form)


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    found = spelling.spelling_variants(spark.createDataFrame([(1, "letters")] * 5, schema)).collect()
    assert [tuple(r) for r in found] == [("letters", None, "letters", 5, 0, None)]
    assert spelling.spelling_variants(spark.createDataFrame([], schema)).collect() == []
