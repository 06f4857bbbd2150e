"""Approximate and sampled queries checked against exact counts and their stated bounds."""

import pytest
from pyspark.sql import functions as F

from wikiroute.operators import traffic
from wikiroute.plans import log_queries as lq
from wikiroute.plans import traffic_queries as tq


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_users_per_wiki_within_ten_percent(spark, folder):
    exact = {r.wiki_id: r.n for r in lq.complete(spark, folder).groupBy("wiki_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {r.wiki_id: r.approx_users for r in tq.approx_distinct_users_per_wiki(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[w] - n) <= 0.1 * n for w, n in exact.items())


def test_daily_users_within_five_percent_and_views_exact(spark, folder):
    exact = {r.day: (r.users, r.views) for r in tq.daily_active_users(spark, folder).collect()}
    approx = {r.day: (r.approx_users, r.views) for r in tq.approx_daily_active_users(spark, folder).collect()}
    assert set(exact) == set(approx)
    for day, (users, views) in exact.items():
        assert approx[day][1] == views
        assert abs(approx[day][0] - users) <= 0.05 * users


def test_quantiles_meet_the_rank_bound(spark, folder):
    counts = [r.n for r in lq.complete(spark, folder).groupBy("user_id").agg(F.count("*").alias("n")).collect()]
    u = len(counts)
    rows = {r.q: r.views for r in tq.approx_user_view_quantiles(spark, folder).collect()}
    assert set(rows) == {0.5, 0.9, 0.99}
    for q, v in rows.items():
        assert v in counts
        assert sum(c <= v for c in counts) >= (q - 0.01) * u
        assert sum(c < v for c in counts) <= (q + 0.01) * u


def test_heavy_hitters_are_exactly_the_frequent_pairs(spark, folder):
    views = lq.complete(spark, folder)
    n = views.count()
    exact = {(r.wiki_id, r.article_id): r.c for r in views.groupBy("wiki_id", "article_id").agg(F.count("*").alias("c")).collect()}
    got = {(r.wiki_id, r.article_id): r.est_views for r in tq.heavy_hitter_articles(spark, folder).collect()}
    assert all(pair in got for pair, c in exact.items() if c > 0.001 * n)
    assert all(exact[pair] > 0.0005 * n and abs(est - exact[pair]) <= 0.0005 * n for pair, est in got.items())


def test_user_sample_is_whole_users_and_repeatable(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lines = lq.view_log(spark, folder)
    users = lq.log_user_extract(spark, folder).select("user_id").where("user_id IS NOT NULL").distinct()
    sample = traffic.user_sample(lines)
    chosen = lq.log_user_extract(spark, folder).join(sample.select("raw").distinct(), "raw").select("user_id").distinct()
    share = chosen.count() / users.count()
    assert users.count() >= 10_000 and 0.005 <= share <= 0.015
    # Every line of a chosen user is in the sample.
    all_lines = lines.select("raw", "log_file", "line_no", F.get(F.split("raw", r"\|", -1), 3).alias("u"))
    from_chosen = all_lines.join(chosen.withColumnRenamed("user_id", "u"), "u").count()
    assert from_chosen == sample.count()
    # The choice depends on the id alone: repartitioned and reduced input picks the same ids.
    again = traffic.user_sample(lines.repartition(13).where(F.col("line_no") % 2 == 0))
    ids = lambda df: {r[0] for r in df.select(F.get(F.split("raw", r"\|", -1), 3)).distinct().collect()}
    assert ids(again) <= ids(sample)
