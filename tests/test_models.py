"""Behavioural models: automated-traffic flags, segments, held-out accuracy, forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wikiroute.operators import models
from wikiroute.operators import events as ev
from wikiroute.plans import model_queries as mq
from wikiroute.plans.log_queries import complete, view_log


def test_crawler_is_flagged(spark, data_root):
    # Add a made-up crawler id holding a tenth of all lines, spread over the week.
    log = view_log(spark, f"{data_root}/sf0.01")
    n = log.count()
    crawler = (
        spark.range(n // 9)
        .select(F.format_string("crawl.example|en|<134>2024-05-0%dT%02d:%02d:00Z|zz-crawler|/wiki?a=%d&c=1",
                                (F.col("id") % 7 + 1).cast("int"), (F.col("id") % 24).cast("int"),
                                (F.col("id") % 60).cast("int"), F.col("id")).alias("raw"))
    )
    lines = log.select("raw").unionByName(crawler)
    flagged = {r.user_id: r for r in models.crawler_detection(ev.parse_events(lines)).collect()}
    assert "zz-crawler" in flagged
    assert flagged["zz-crawler"].share > 0.09
    assert len(flagged) < 50


def test_clusters_cover_every_timed_user(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = mq.user_activity_clusters(spark, folder)
    timed_users = ev.timed(ev.complete_events(ev.parse_events(view_log(spark, folder)))).select("user_id").distinct().count()
    assert out.count() == timed_users == out.select("user_id").distinct().count()
    assert out.select("cluster").distinct().count() > 1


def test_stay_model_beats_majority_on_held_out_users(spark, data_root):
    scored = mq.stay_on_wiki_model(spark, f"{data_root}/sf0.1").persist()
    test = scored.where("split = 'test'")
    rows = test.agg(
        F.count("*").alias("n"),
        F.avg((F.col("stays") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.avg(F.col("stays").cast("double")).alias("stay_rate"),
    ).first()
    majority = max(rows.stay_rate, 1 - rows.stay_rate)
    assert rows.n > 1000
    assert rows.accuracy > majority
    # The last view is not among the features: users with two views are no easier than others.
    visits = complete(spark, f"{data_root}/sf0.1").groupBy("user_id").agg(F.least(F.count("*"), F.lit(4)).alias("visits"))
    right = test.join(visits, "user_id").groupBy("visits").agg(F.avg((F.col("stays") == F.col("predicted")).cast("double")).alias("share"))
    share = {r.visits: r.share for r in right.collect()}
    assert set(share) == {2, 3, 4} and all(0.5 < s < 0.9 for s in share.values())


@pytest.mark.parametrize("days", [3, 7, 10])
def test_forecast_repeats_a_steady_daily_pattern(spark, days):
    # Made-up views: wiki "1" gets (hour + 1) views in every hour of all days.
    rows = []
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    for day in range(days):
        for hour in range(24):
            for k in range(hour + 1):
                t = start + dt.timedelta(days=day, hours=hour, minutes=k % 60)
                rows.append((f"u{k}", t, "a", "1"))
    views = spark.createDataFrame(rows, "user_id STRING, timestamp TIMESTAMP, article_id STRING, wiki_id STRING")
    got = {r.hour.hour: (r.hour.day, r.forecast_views) for r in models.hourly_views_forecast(views).collect()}
    assert len(got) == 24
    assert all(day == days + 1 and abs(v - (h + 1)) < 1e-9 for h, (day, v) in got.items())


def test_heaviest_user_of_the_log_is_flagged(spark, data_root):
    folder = f"{data_root}/sf0.01"
    top = mq.crawler_detection(spark, folder).orderBy(F.col("lines").desc()).first()
    from wikiroute.plans.log_queries import top_users_by_lines

    heaviest = top_users_by_lines(spark, folder).where("rank = 1").first()
    assert top.user_id == heaviest.user_id
    assert top.reason == "share" and top.share > 0.05


@pytest.mark.parametrize("name", ["user_activity_clusters", "stay_on_wiki_model"])
def test_scores_come_from_stored_features(spark, data_root, name):
    assert not any("view_log" in path for path in getattr(mq, name)(spark, f"{data_root}/sf0.001").inputFiles())
