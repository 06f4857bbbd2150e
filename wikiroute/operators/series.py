"""Per-user value series (``user``, ``value``, ``time``): counts, first and last values, deltas.

Rows of a user are ordered by ``time`` then ``value``, both ascending with
NULL first.  NULL users form one group and ``''`` another.  Per-user values
are computed with a partial-then-final aggregate and joined back to the
rows on the user (NULL-safe), instead of a window over the user: a window
would buffer all rows of the busiest user in one task, while the join is
split by adaptive execution when one user is skewed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiroute.operators.ordered import NULL_BUCKET, ordered_scan, value_bucket
from wikiroute.operators.profiles import instant

# Width of the time buckets (seconds) an ordered scan splits a user's rows into.
SERIES_BUCKET_SECONDS = 3600


def _series_order():
    # Struct order is field by field with NULL lowest: time, then value.
    return F.struct(F.col("time").alias("t"), F.col("value").alias("v"))


def _attach(series: DataFrame, per_user: DataFrame, user: str) -> DataFrame:
    right = per_user.withColumnRenamed(user, "_per_user")
    joined = series.join(right, series[user].eqNullSafe(right["_per_user"]), "left")
    return joined.drop("_per_user")


def user_event_count(series: DataFrame, user: str = "user") -> DataFrame:
    """Every row with ``user_rows``, the number of rows its user has (repeats and NULLs counted)."""
    counts = series.groupBy(user).agg(F.count(F.lit(1)).alias("user_rows"))
    return _attach(series.select(user, "value", "time"), counts, user).select(user, "value", "time", "user_rows")


def user_first_value(series: DataFrame, user: str = "user") -> DataFrame:
    """Every row with ``first_value``, the value of its user's earliest row (NULL kept, not skipped)."""
    firsts = series.groupBy(user).agg(F.min(_series_order()).alias("_o")).select(user, F.col("_o.v").alias("first_value"))
    return _attach(series.select(user, "value", "time"), firsts, user).select(user, "value", "time", "first_value")


def user_last_value(series: DataFrame, user: str = "user") -> DataFrame:
    """Every row with ``last_value``, the value of its user's latest row (NULL kept, not skipped)."""
    lasts = series.groupBy(user).agg(F.max(_series_order()).alias("_o")).select(user, F.col("_o.v").alias("last_value"))
    return _attach(series.select(user, "value", "time"), lasts, user).select(user, "value", "time", "last_value")


def series_user_summary(series: DataFrame, user: str = "user") -> DataFrame:
    """One row per user: row and value counts, value range and mean, first and last value and their change."""
    order = _series_order()
    agg = series.groupBy(user).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    return agg.select(
        user, "n_rows", "n_values", "min_value", "max_value", "avg_value",
        F.col("_first.v").alias("first_value"),
        F.col("_last.v").alias("last_value"),
        (F.col("_last.v") - F.col("_first.v")).alias("change"),
    )


def series_value_deltas(series: DataFrame, user: str = "user", bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Rows of non-NULL users with their 1-based ``position``, the previous value and the change from it.

    Rows without a time come first, ordered by value, so each of their
    values is a bucket of its own, below those of all times.
    """
    rows = series.where(F.col(user).isNotNull()).select(user, "time", "value")
    untimed = F.coalesce(F.lit(NULL_BUCKET // 2) + F.col("value"), F.lit(NULL_BUCKET))
    scanned = ordered_scan(
        rows,
        keys=[user],
        order=["time", "value"],
        bucket=F.when(F.col("time").isNull(), untimed).otherwise(value_bucket(F.col("time"), bucket_seconds)),
        carry=["value"],
        position="position",
    )
    return scanned.select(
        user, "position", "time", "value",
        F.col("prev_value").alias("prev_value"),
        (F.col("value") - F.col("prev_value")).alias("delta"),
    )


def series_at_views(timed_views: DataFrame, series: DataFrame, start: dt.datetime, user: str = "user", bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Every view with the value and time of its user's latest series row at that moment, NULL where there is none.

    Series times count seconds from ``start``.  Of rows at one time, the one
    of greatest value counts, and a NULL value is taken as it is.  A user's
    views and series rows meet per time bucket; what earlier buckets leave
    behind is one row for each bucket, so that a very active user's views are
    spread over many tasks.
    """
    second = F.unix_seconds("timestamp") - F.unix_seconds(instant(start))
    point = F.struct(F.col("time").alias("time"), F.col("value").alias("value"))
    views = timed_views.select("user_id", second.alias("second"), F.struct("timestamp", "article_id", "wiki_id").alias("view"))
    known = series.where(F.col(user).isNotNull() & F.col("time").isNotNull())
    points = known.select(F.col(user).alias("user_id"), F.col("time").cast("long").alias("second"), point.alias("point")).distinct()
    key = ["user_id", "bucket"]
    rows = views.unionByName(points, allowMissingColumns=True).withColumn("bucket", value_bucket(F.col("second"), bucket_seconds)).repartition(*key)

    # Series rows order by time and value, so the latest one is the greatest; at equal times they come before views.
    so_far = Window.partitionBy(*key).orderBy("second", F.col("view").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.withColumn("latest", F.max("point").over(so_far)).where("view is not null")
    before = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*key).agg(F.max("point").alias("last")).withColumn("carried", F.max("last").over(before)).where("carried is not null")
    latest = F.coalesce("latest", "carried")
    return inside.join(ends.select(*key, "carried"), key, "left").select(
        "user_id", "view.*", latest["value"].alias("series_value"), latest["time"].alias("series_time")
    )
