"""Behavioural model queries: automated traffic, activity segments, stay-on-wiki prediction, forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikiroute.operators import models
from wikiroute.plans.log_queries import complete, events, timed_complete


def crawler_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids whose traffic looks automated, with the features behind the flag."""
    return models.crawler_detection(events(spark, tables_dir))


def user_activity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's activity segment from views, sessions, wikis, articles and time of day."""
    return models.user_activity_clusters(timed_complete(spark, tables_dir))


def stay_on_wiki_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and actual stay-on-wiki outcome of every returning user, with its train/test split."""
    return models.stay_on_wiki_model(complete(spark, tables_dir))


def hourly_views_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wiki's forecast views for every hour of the day after the log ends."""
    return models.hourly_views_forecast(timed_complete(spark, tables_dir))
