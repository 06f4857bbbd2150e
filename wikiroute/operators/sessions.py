"""Sessions of timed views, the transitions between consecutive views, and gaps between views.

A user's timed complete views are ordered by ``(timestamp, article_id,
wiki_id)``.  A session starts at the first view and at every view more than
``gap_seconds`` after the previous one; a gap of exactly ``gap_seconds``
stays in the session.

Views are grouped by user and time bucket, each bucket as long as the session
gap.  Two views in one bucket are never in different sessions, and a user has
at most one summary row per bucket, so a very active user's views are spread
over many tasks and only the short list of their buckets is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiroute.operators.ordered import time_bucket
from wikiroute.operators.profiles import view_order

SESSION_GAP_SECONDS = 30 * 60
# Length of the time buckets in which steps within sessions are found, in session gaps.
STEP_BUCKET_GAPS = 12


def view_buckets(timed_views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Views per user and time bucket, with the bucket's first and last view."""
    order = view_order()
    return timed_views.groupBy("user_id", time_bucket("timestamp", gap_seconds).alias("time_bucket")).agg(
        F.count(F.lit(1)).alias("views"), F.min(order).alias("first"), F.max(order).alias("last")
    )


def session_numbers(buckets: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add to each bucket the number of the session its views are in, ``session_no``."""
    along = Window.partitionBy("user_id").orderBy("time_bucket")
    pause = F.unix_seconds("first.ts") - F.unix_seconds(F.lag("last.ts").over(along))
    starts = F.when(pause <= gap_seconds, 0).otherwise(1)
    return buckets.withColumn("starts", starts).withColumn("session_no", F.sum("starts").over(along).cast("int")).drop("starts")


def sessions_of_buckets(buckets: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session, from the rows of :func:`view_buckets`."""
    found = session_numbers(buckets, gap_seconds).groupBy("user_id", "session_no").agg(
        F.sum("views").alias("views"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return found.select(
        "user_id", "session_no",
        F.col("first.ts").alias("session_start"), F.col("last.ts").alias("session_end"), "views",
        F.col("first.article").alias("first_article"), F.col("first.wiki").alias("first_wiki"),
        F.col("last.article").alias("last_article"), F.col("last.wiki").alias("last_wiki"),
    )


def user_sessions(timed_views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: start, end, views and the first and last article and wiki."""
    return sessions_of_buckets(view_buckets(timed_views, gap_seconds), gap_seconds)


def consecutive_views(timed_views: DataFrame, bucket_seconds: int = SESSION_GAP_SECONDS, longest_gap: int | None = None) -> DataFrame:
    """Each user's pairs of consecutive views, as structs ``previous`` and ``view`` in the view order.

    Pairs inside a time bucket come from the bucket's own ordering; pairs
    across buckets from each bucket's first and last view.  Both read the
    same shuffled rows.  With ``longest_gap`` seconds, shorter than a bucket,
    pairs further apart may be missing, and only views that near a bucket's
    bounds are looked at for pairs across buckets.
    """
    rows = timed_views.select(
        "user_id", view_order().alias("view"), time_bucket("timestamp", bucket_seconds).alias("time_bucket")
    ).repartition("user_id", "time_bucket")
    inside = Window.partitionBy("user_id", "time_bucket").orderBy("view")
    across = Window.partitionBy("user_id").orderBy("time_bucket")
    ends = rows.groupBy("user_id", "time_bucket").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    if longest_gap is not None:
        start = F.col("time_bucket") * bucket_seconds
        ends = ends.where((F.unix_seconds("first.ts") < start + longest_gap) | (F.unix_seconds("last.ts") >= start + bucket_seconds - longest_gap))
    within = rows.select("user_id", F.lag("view").over(inside).alias("previous"), "view")
    between = ends.select("user_id", F.lag("last").over(across).alias("previous"), F.col("first").alias("view"))
    return within.unionByName(between).where("previous is not null")


def _gap():
    return F.unix_seconds("view.ts") - F.unix_seconds("previous.ts")


def session_edge_report(sessions: DataFrame, min_views: int = 2) -> DataFrame:
    """For each session with at least ``min_views`` views: did it end on the wiki and article it began on?"""
    same_wiki = F.col("first_wiki") == F.col("last_wiki")
    same_article = same_wiki & (F.col("first_article") == F.col("last_article"))
    return sessions.where(F.col("views") >= min_views).select(
        "user_id", "session_no",
        F.coalesce(same_article, F.lit(False)).alias("is_same_article"),
        F.coalesce(same_wiki, F.lit(False)).alias("is_same_wiki"),
    )


def peak_open_sessions(sessions: DataFrame) -> DataFrame:
    """For each UTC hour with an open session, the most sessions open at one second, and the first such second.

    A session is open from its start to its end, both included.  It is cut
    at full hours, and every hour is swept by itself over the seconds at
    which its count changes: 3,600 rows at most, however many sessions.
    """
    start, end = F.unix_seconds("session_start"), F.unix_seconds("session_end")
    cut = sessions.select(start.alias("start"), end.alias("end"), F.explode(F.sequence(F.floor(start / 3600), F.floor(end / 3600))).alias("hour"))
    opened = F.struct(F.greatest("start", F.col("hour") * 3600).alias("at"), F.lit(1).alias("change"))
    closed = F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = cut.select("hour", F.inline(F.array(opened, closed))).where(F.col("at") < (F.col("hour") + 1) * 3600)
    seconds = changes.groupBy("hour", "at").agg(F.sum("change").alias("change"))
    count = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = seconds.select("hour", F.struct(count.alias("open"), (-F.col("at")).alias("before")).alias("moment")).groupBy("hour").agg(F.max("moment").alias("peak"))
    return peaks.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), F.col("peak.open").alias("peak_sessions"), F.timestamp_seconds(-F.col("peak.before")).alias("peak_at")
    )


def view_steps(timed_views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Consecutive pairs of views in one session: user, from and to (wiki, article)."""
    return consecutive_views(timed_views, STEP_BUCKET_GAPS * gap_seconds, gap_seconds).where(_gap() <= gap_seconds).select(
        "user_id",
        F.col("previous.wiki").alias("from_wiki"),
        F.col("previous.article").alias("from_article"),
        F.col("view.wiki").alias("to_wiki"),
        F.col("view.article").alias("to_article"),
    )


def article_transitions(steps: DataFrame) -> DataFrame:
    """Per (from, to) article pair: number of transitions and distinct users making them."""
    return steps.groupBy("from_wiki", "from_article", "to_wiki", "to_article").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("user_id").alias("users"),
    )


# Buckets of the time between consecutive views: label and lower bound in seconds.
GAP_BUCKETS = (("0s", 0), ("1-59s", 1), ("1-59m", 60), ("1-23h", 3600), ("1d+", 86400))


def view_gap_histogram(timed_views: DataFrame) -> DataFrame:
    """Number of gaps between a user's consecutive timed views, and users having one, per gap bucket.

    All five buckets appear, with zeros when empty.
    """
    gaps = consecutive_views(timed_views).select("user_id", _gap().alias("gap"))
    label = F.lit(GAP_BUCKETS[0][0])
    for name, lower in GAP_BUCKETS[1:]:
        label = F.when(F.col("gap") >= lower, F.lit(name)).otherwise(label)
    # At most five groups, so the counts are small enough to broadcast.
    counted = gaps.groupBy(label.alias("bucket")).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.countDistinct("user_id").alias("users"),
    )
    spark = timed_views.sparkSession
    names = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(GAP_BUCKETS)], "bucket STRING, _pos INT")
    return (
        names.join(F.broadcast(counted), on="bucket", how="left")
        .select(
            "bucket",
            F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
            F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )
