"""The bucketed ordered scan against a brute-force ordering in plain Python."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wikiroute.operators.ordered import ordered_scan, value_bucket


def _rows(seed=5):
    rng = random.Random(seed)
    rows = []
    # One hot key with most rows, a few small keys, NULL keys and NULL times.
    for _ in range(600):
        rows.append(("hot", rng.choice([None] + list(range(0, 500, 7))), rng.randint(0, 3)))
    for k in ("a", "b", "", " a"):
        for _ in range(rng.randint(1, 12)):
            rows.append((k, rng.choice([None, rng.randint(0, 400)]), rng.randint(0, 3)))
    return rows


def _brute(rows):
    out = {}
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[0] is not None, x[0] if x[0] is not None else 0, x[1]))
        running = 0
        prev = None
        for pos, (t, v) in enumerate(items, 1):
            running += v
            out.setdefault((k, t, v), []).append((pos, prev, running))
            prev = v
    return out


def test_scan_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k STRING, t INT, v INT").repartition(7)
    scanned = ordered_scan(df, keys=["k"], order=["t", "v"], bucket=value_bucket(F.col("t"), 50),
                           carry=["v"], running=["v"], position="pos")
    got = {}
    for r in scanned.collect():
        got.setdefault((r.k, r.t, r.v), []).append((r.pos, r.prev_v, r.run_v))
    want = _brute(rows)
    assert {k: sorted(v, key=lambda x: x[0]) for k, v in got.items()} == {k: sorted(v, key=lambda x: x[0]) for k, v in want.items()}


def test_scan_does_not_depend_on_bucket_width(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "k STRING, t INT, v INT")
    results = []
    for width in (1, 13, 10_000):
        scanned = ordered_scan(df, ["k"], ["t", "v"], value_bucket(F.col("t"), width), carry=["v"], position="pos")
        results.append(sorted((r.k or "", r.pos, r.t if r.t is not None else -1, r.v, r.prev_v if r.prev_v is not None else -1)
                              for r in scanned.collect()))
    assert results[0] == results[1] == results[2]


def test_hot_key_is_spread_over_buckets(spark):
    df = spark.createDataFrame([("hot", t, 1) for t in range(2000)], "k STRING, t INT, v INT")
    bucketed = df.select(value_bucket(F.col("t"), 100).alias("b")).distinct().count()
    assert bucketed == 20


ROWS = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "", "hot"]), st.one_of(st.none(), st.integers(0, 300)), st.integers(0, 5)),
    min_size=1, max_size=80,
)


@settings(max_examples=6, deadline=None)
@given(ROWS, st.sampled_from([1, 7, 50, 1000]))
def test_scan_property_matches_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, "k STRING, t INT, v INT")
    scanned = ordered_scan(df, ["k"], ["t", "v"], value_bucket(F.col("t"), width), carry=["v"], running=["v"], position="pos")
    got = sorted((r.k, r.t if r.t is not None else -1, r.v, r.pos, r.prev_v if r.prev_v is not None else -1, r.run_v)
                 for r in scanned.collect())
    want = sorted((k, t if t is not None else -1, v, pos, prev if prev is not None else -1, run)
                  for (k, t, v), items in _brute(rows).items() for pos, prev, run in items)
    assert got == want
