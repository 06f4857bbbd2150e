"""How a day's visit report comes to rest as its late lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiroute.functions import logs
from wikiroute.operators.profiles import view_order


def report_changes(arrived_views: DataFrame, min_visits: int = 2) -> DataFrame:
    """Per event day and arrival date: how many users enter the day's report, and how many of its rows turn wrong or right."""
    order = view_order()
    steps = arrived_views.groupBy("user_id", logs.utc_date("timestamp").alias("day"), "arrival_date").agg(
        F.count("*").alias("visits"), F.min(order).alias("first"), F.max(order).alias("last")
    )
    user = Window.partitionBy("user_id", "day").orderBy("arrival_date")
    same_wiki = F.col("first.wiki") == F.col("last.wiki")
    outcome = F.struct(same_wiki.alias("wiki"), (same_wiki & (F.col("first.article") == F.col("last.article"))).alias("article"))
    states = steps.select(
        "user_id", "day", "arrival_date", F.sum("visits").over(user).alias("visits"), F.min("first").over(user).alias("first"), F.max("last").over(user).alias("last")
    ).select("user_id", "day", "arrival_date", F.when(F.col("visits") >= min_visits, outcome).alias("outcome"))
    final = F.last("outcome").over(user.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    reported = F.col("outcome").isNotNull().cast("int")
    wrong = F.coalesce((F.col("outcome") != F.col("final")).cast("int"), F.lit(0))
    return (
        states.withColumn("final", final).where("final is not null")
        .select("user_id", "day", "arrival_date", reported.alias("reported"), wrong.alias("wrong"))
        .select("day", "arrival_date", *[(F.col(c) - F.coalesce(F.lag(c).over(user), F.lit(0))).alias(c) for c in ("reported", "wrong")])
        .groupBy("day", "arrival_date").agg(F.sum("reported").alias("reported"), F.sum("wrong").alias("wrong"))
    )


def daily_report_settling(arrived_views: DataFrame, arrival_dates: DataFrame, min_visits: int = 2) -> DataFrame:
    """For each event day and each arrival date from then on: users in the report so far, and users still missing or wrong.

    ``arrived_views`` are timed complete views with their ``arrival_date``,
    ``arrival_dates`` the dates (column ``arrival_date``) on which files came.
    A user's part in a day's report can change only on dates that bring lines
    of theirs.  These changes are counted, and summed along the dates, so no
    report is built twice.
    """
    changes = report_changes(arrived_views, min_visits)
    dates = arrival_dates.agg(F.collect_set("arrival_date")).scalar()
    grid = changes.select("day").distinct().select("day", F.explode(dates).alias("arrival_date"))
    day = Window.partitionBy("day").orderBy("arrival_date")
    every = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = grid.join(changes, ["day", "arrival_date"], "left").select(
        "day", "arrival_date", F.coalesce(F.sum("reported").over(day), F.lit(0)).alias("users"),
        F.sum("reported").over(every).alias("final"), F.coalesce(F.sum("wrong").over(day), F.lit(0)).alias("changed_users"),
    )
    return found.where("arrival_date >= day").select("day", "arrival_date", "users", (F.col("final") - F.col("users")).alias("missing_users"), "changed_users")
