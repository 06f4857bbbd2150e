"""Behavioural models over the log: automated-traffic flags, activity segments, a stay-on-wiki
classifier and an hourly views forecast.

Features are per-user or per-(wiki, hour) aggregates computed by Spark;
the learners are Spark MLlib estimators, which train on the distributed
feature table.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiroute.functions import logs
from wikiroute.operators import events as ev
from wikiroute.operators.profiles import view_order
from wikiroute.operators.ranking import top_k_per_group
from wikiroute.operators.sessions import user_sessions
from wikiroute.sources.tables import stored


def _utc_hour_of_day(ts: str) -> Column:
    return F.floor((F.unix_seconds(ts) % 86400) / 3600)


def user_line_features(events: DataFrame) -> DataFrame:
    """Per user id: lines, active hours and days, distinct articles, and night-time share of timed lines."""
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct(hour).alias("active_hours"),
            F.countDistinct(logs.utc_date("timestamp")).alias("active_days"),
            F.countDistinct(F.when(ev.is_complete(), F.struct("wiki_id", "article_id"))).alias("distinct_articles"),
            F.avg(F.when(_utc_hour_of_day("timestamp") < 6, 1.0).otherwise(0.0)).alias("night_share"),
        )
    )


def crawler_detection(events: DataFrame, z_threshold: float = 4.0, min_active_hours: int = 24, min_share: float = 0.01) -> DataFrame:
    """User ids whose traffic looks automated.

    A user is flagged when its line count is a robust outlier (more than
    ``z_threshold`` scaled median absolute deviations above the median, on
    a log scale) while it is active in at least ``min_active_hours``
    distinct hours, or when it alone holds ``min_share`` of all lines.  The
    median and deviation come from mergeable quantile summaries, so no step
    gathers the users in one place.
    """
    feats = user_line_features(events).withColumn("log_lines", F.log10("lines"))
    total = events.select(F.count(F.lit(1)).alias("n"))
    median = feats.agg(F.percentile_approx("log_lines", 0.5, 10_000).alias("m"))
    with_median = feats.withColumn("_median", median.scalar())
    mad = with_median.agg(F.percentile_approx(F.abs(F.col("log_lines") - F.col("_median")), 0.5, 10_000).alias("d"))
    scored = with_median.withColumn(
        "robust_z", (F.col("log_lines") - F.col("_median")) / F.greatest(F.lit(1.4826) * mad.scalar(), F.lit(1e-9))
    ).withColumn("share", F.col("lines") / total.scalar())
    outlier = (F.col("robust_z") > z_threshold) & (F.col("active_hours") >= min_active_hours)
    flagged = scored.where(outlier | (F.col("share") >= min_share))
    return flagged.select(
        "user_id", "lines", "share", "active_hours", "active_days", "distinct_articles",
        (F.col("lines") / F.greatest(F.col("active_hours"), F.lit(1))).alias("lines_per_active_hour"),
        "night_share", "robust_z",
        F.when(F.col("share") >= min_share, F.lit("share")).otherwise(F.lit("volume")).alias("reason"),
    )


def user_activity_features(timed_complete: DataFrame) -> DataFrame:
    """Per user: views, sessions, wikis, articles, views per session and mean time of day (as a unit vector)."""
    angle = F.lit(2 * math.pi / 86400) * (F.unix_seconds("timestamp") % 86400)
    per_user = timed_complete.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("wiki_id").alias("wikis"),
        F.countDistinct("wiki_id", "article_id").alias("articles"),
        F.avg(F.sin(angle)).alias("day_sin"),
        F.avg(F.cos(angle)).alias("day_cos"),
    )
    sessions = user_sessions(timed_complete).groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    return per_user.join(sessions, "user_id").withColumn("views_per_session", F.col("views") / F.col("sessions"))


ACTIVITY_FEATURES = ("log_views", "log_sessions", "wikis", "log_articles", "views_per_session", "day_sin", "day_cos")


def user_activity_clusters(timed_complete: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Segment users by activity with k-means on standardised features; one row per user with its segment."""
    feats = user_activity_features(timed_complete).select(
        "user_id", "views", "sessions", "wikis", "articles", "views_per_session", "day_sin", "day_cos",
        F.log1p("views").alias("log_views"), F.log1p("sessions").alias("log_sessions"), F.log1p("articles").alias("log_articles"),
    )
    # Every stage reads the features again, and k-means many times: the log is read for them once.
    feats = stored(feats, "activity_features")
    estimator = Pipeline(stages=[
        VectorAssembler(inputCols=list(ACTIVITY_FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40),
    ])
    model = estimator.fit(feats)
    return model.transform(feats).select(
        "user_id", F.col("cluster").cast("int").alias("cluster"),
        "views", "sessions", "wikis", "articles", "views_per_session", "day_sin", "day_cos",
    )


# Views of a returning user the classifier may look at.
EARLY_VIEWS = 3
# Share of users, chosen by a hash of the id, held out for evaluation.
HOLDOUT_SHARE = 0.2


def stay_features(complete: DataFrame, early: int = EARLY_VIEWS) -> DataFrame:
    """Per returning user: features of its first views, and the label (last wiki equals first).

    At most ``early`` views count, and never the last one, whose wiki is to be predicted.
    """
    order = view_order()
    per_user = complete.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.min(order).alias("_first"), F.max(order).alias("_last")
    ).where(F.col("visits") >= 2)
    firsts = top_k_per_group(
        complete.select("user_id", "timestamp", "article_id", "wiki_id"),
        ["user_id"],
        [F.col("timestamp").asc_nulls_first(), F.col("article_id").asc(), F.col("wiki_id").asc()],
        early,
        rank="_pos",
    )
    before_last = firsts.join(per_user.select("user_id", "visits"), "user_id").where(F.col("_pos") < F.col("visits"))
    early_feats = before_last.groupBy("user_id").agg(
        F.countDistinct("wiki_id").alias("early_wikis"),
        F.countDistinct("wiki_id", "article_id").alias("early_articles"),
        F.count(F.lit(1)).alias("early_views"),
        F.max(F.when(F.col("_pos") == 2, F.col("wiki_id"))).alias("second_wiki"),
        (F.max("timestamp").cast("long") - F.min("timestamp").cast("long")).alias("early_span"),
        F.count("timestamp").alias("early_timed"),
    )
    joined = per_user.join(early_feats, "user_id")
    return joined.select(
        "user_id",
        F.col("_first.wiki").alias("first_wiki"),
        (F.col("second_wiki") == F.col("_first.wiki")).cast("double").alias("second_same_wiki"),
        F.col("early_wikis").cast("double").alias("early_wikis"),
        F.col("early_articles").cast("double").alias("early_articles"),
        F.log1p(F.coalesce(F.col("early_span"), F.lit(0))).alias("log_early_span"),
        (F.col("early_timed") / F.col("early_views")).alias("early_timed_share"),
        F.coalesce(_utc_hour_of_day("_first.ts"), F.lit(-1)).cast("double").alias("first_hour"),
        (F.col("_first.wiki") == F.col("_last.wiki")).cast("double").alias("label"),
        F.when(F.pmod(F.xxhash64("user_id"), F.lit(1000)) < int(HOLDOUT_SHARE * 1000), "test").otherwise("train").alias("split"),
    )


def stay_on_wiki_model(complete: DataFrame) -> DataFrame:
    """Logistic regression predicting from early views whether a returning user ends on its first wiki.

    Trained on users outside the hash-chosen hold-out; returns every
    returning user with its split, label, predicted label and probability,
    so held-out accuracy can be read off the ``test`` rows.
    """
    data = stay_features(complete).withColumn("second_same_wiki", F.coalesce("second_same_wiki", F.lit(0.0)))
    # Fitting and scoring both read the features: the log is read for them once.
    data = stored(data, "stay_features")
    estimator = Pipeline(stages=[
        FeatureHasher(inputCols=["first_wiki"], outputCol="first_wiki_vec", numFeatures=1024),
        VectorAssembler(
            inputCols=["first_wiki_vec", "second_same_wiki", "early_wikis", "early_articles",
                       "log_early_span", "early_timed_share", "first_hour"],
            outputCol="features",
        ),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ])
    model = estimator.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "user_id", "split", F.col("label").cast("boolean").alias("stays"),
        F.col("prediction").cast("boolean").alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )


def hourly_views(timed_complete: DataFrame) -> DataFrame:
    """Views per wiki and UTC hour."""
    return timed_complete.groupBy("wiki_id", logs.utc_hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("views")
    )


def hourly_views_forecast(timed_complete: DataFrame) -> DataFrame:
    """Forecast each wiki's views for every hour of the UTC day after the log ends.

    The forecast for an hour of the day is the wiki's mean views at that
    hour over all days that the log covers (a seasonal average), with
    hours without views counting as zero.
    """
    hourly = hourly_views(timed_complete).withColumn("_s", F.unix_seconds("hour"))
    first_day, last_day = (F.floor(hourly.agg(end("_s")).scalar() / 86400) * 86400 for end in (F.min, F.max))
    per_slot = hourly.groupBy("wiki_id", F.floor((F.col("_s") % 86400) / 3600).cast("int").alias("hour_of_day")).agg(F.sum("views").alias("views"))
    per_slot = per_slot.select("wiki_id", "hour_of_day", (F.col("views") / ((last_day - first_day) / 86400 + 1)).alias("forecast_views"))
    slots = hourly.select("wiki_id").distinct().select("wiki_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    return slots.join(per_slot, ["wiki_id", "hour_of_day"], "left").select(
        "wiki_id",
        F.timestamp_seconds(last_day + 86400 + F.col("hour_of_day") * 3600).alias("hour"),
        F.coalesce("forecast_views", F.lit(0.0)).alias("forecast_views"),
    )
