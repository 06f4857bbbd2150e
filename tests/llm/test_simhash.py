"""Fingerprints and their components against plain Python versions."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import Row

from wikiroute.llm.simhash import near_duplicates, plan_partitions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict, distance: int) -> dict:
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_equals_plain_version(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdÉFGH", k=rng.randint(1, 9))) for _ in range(400)]
    texts = {0: None, 1: "", 2: "one", 3: "ONE two", 4: " \n\t", 5: "x" * 3000, 6: "a b c d " * 300}
    for k in range(7, 180):
        if k > 40 and rng.random() < 0.7:
            words = texts[rng.randrange(7, 40)].split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.randint(1, 900))
        texts[k] = " ".join(words)
    docs = spark.createDataFrame([Row(doc_id=k, text=t, fingerprint="x", bucket=None) for k, t in texts.items()], "doc_id long, text string, fingerprint string, bucket string")
    found = {r.id: r for r in near_duplicates(docs).collect()}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {k: r.fingerprint % 2**64 for k, r in found.items()} == prints
    expected = plain_components(prints, 4)
    assert len(set(expected.values())) < len(expected) - 20
    assert {k: r.component for k, r in found.items()} == expected


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    twice = near_duplicates(spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (None, "q")], schema)).collect()
    assert sorted((r.id or -1, r.component) for r in twice if r.component) == [(-1, 5), (5, 5), (5, 5)] and len(twice) == 4
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_thresholds_cover_the_distance():
    rng = np.random.default_rng(0)
    bits = (rng.random((500, 64)) < 0.5).astype(float)
    for n in (500, 10**6, 10**9):
        for distance in (1, 4, 7):
            plan = plan_partitions(bits.T @ bits * n / 500, n, distance)
            assert sum(t + 1 for _, t in plan) == distance + 1
            used = [b for group, _ in plan for b in group]
            assert len(used) == len(set(used))
