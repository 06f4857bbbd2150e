"""Cache hit rates: segments replayed side by side give what one pass over each host's requests gives."""

import datetime as dt
import random

from wikiroute.operators.caching import edge_cache_hit_rates, segmented

SCHEMA = "log_file string, line_no long, timestamp timestamp, wiki_id string, article_id string"
START = dt.datetime(2024, 1, 1)


def made_up_views():
    rng = random.Random(5)
    rows = []
    for edge, articles in (("edge-01", 60), ("edge-02", 8)):
        for line in range(600):
            at = START + dt.timedelta(seconds=rng.randrange(3600))
            rows.append((f"logs/2024/01/01/00/{edge}-p{rng.randrange(3):03d}.log", line, at, rng.choice("ab"), str(int(rng.random() ** 2 * articles))))
    return rows + rows[::7]


def plain_hits(rows, edge, size):
    """Search the latest different articles before each request, by going back from it."""
    ordered = [r[3:] for r in sorted({(r[2], r[0], r[1], r[3], r[4]) for r in rows if edge in r[0]})]
    hits = 0
    for i, article in enumerate(ordered):
        latest = []
        for earlier in reversed(ordered[:i]):
            if earlier not in latest:
                latest.append(earlier)
            if len(latest) == size:
                break
        hits += article in latest
    return len(ordered), hits


def test_segments_continue_the_cache_of_those_before(spark):
    rows = made_up_views()
    views = spark.createDataFrame(rows, SCHEMA)
    expected = {(edge, size): plain_hits(rows, edge, size) for edge in ("edge-01", "edge-02") for size in (1, 5, 40)}
    for segment_requests in (50, 10_000):
        found = edge_cache_hit_rates(views, sizes=(1, 5, 40), segment_requests=segment_requests).collect()
        assert {(r.edge, r.cache_size): (r.requests, r.hits) for r in found} == expected
        assert all(r.hit_rate == r.hits / r.requests for r in found)


def test_long_histories_are_cut(spark):
    views = spark.createDataFrame(made_up_views(), SCHEMA).selectExpr("substring(log_file, 20, 7) as edge", "timestamp")
    sizes = [r["count"] for r in segmented(views, 50).groupBy("edge", "segment").count().collect()]
    assert len(sizes) > 10 and max(sizes) < 100


def test_nothing_requested(spark):
    assert edge_cache_hit_rates(spark.createDataFrame([], SCHEMA)).collect() == []
    other = spark.createDataFrame([("logs/other.log", 1, START, "a", "b")], SCHEMA)
    assert edge_cache_hit_rates(other).collect() == []
