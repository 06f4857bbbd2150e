"""Per-user first and last views, the visit report, and merges with a stored per-user state.

A user's views are ordered by ``(timestamp NULLS FIRST, article_id,
wiki_id)``, strings by code point.  The earliest and latest views are the
``min`` and ``max`` of a struct in that field order: Spark compares structs
field by field with NULL lowest, which is exactly that order.  One
``groupBy`` computes both ends with constant state per user, and partial
aggregation before the shuffle keeps a user with a huge share of the rows
from landing whole on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = (
    "user_id", "visits",
    "first_ts", "first_article", "first_wiki",
    "last_ts", "last_article", "last_wiki",
)
STATE_COLUMNS = PROFILE_COLUMNS + ("updated_at",)
REPORT_COLUMNS = ("user_id", "is_same_article", "is_same_wiki")


def instant(moment: dt.datetime) -> Column:
    """Timestamp literal of an aware datetime; a naive one is taken as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


def view_order(ts: str = "timestamp", article: str = "article_id", wiki: str = "wiki_id") -> Column:
    """Struct whose natural order is the view order: time (NULL first), article, wiki."""
    return F.struct(F.col(ts).alias("ts"), F.col(article).alias("article"), F.col(wiki).alias("wiki"))


def _ends(first: str, last: str) -> list[Column]:
    return [
        F.col(f"{first}.ts").alias("first_ts"),
        F.col(f"{first}.article").alias("first_article"),
        F.col(f"{first}.wiki").alias("first_wiki"),
        F.col(f"{last}.ts").alias("last_ts"),
        F.col(f"{last}.article").alias("last_article"),
        F.col(f"{last}.wiki").alias("last_wiki"),
    ]


def profile_ends(complete: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Per key: ``visits`` (views, repeats counted) and the first and last view's time, article and wiki."""
    order = view_order()
    agg = complete.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visits"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    return agg.select(*keys, "visits", *_ends("_first", "_last"))


def edge_match_flags(profiles: DataFrame) -> DataFrame:
    """Adds ``is_same_wiki`` and ``is_same_article`` from the first and last ids.

    Same article requires same wiki as well.  Any comparison with a NULL id
    is false, never NULL.
    """
    same_wiki = F.coalesce(F.col("first_wiki") == F.col("last_wiki"), F.lit(False))
    same_article = F.coalesce(
        (F.col("first_article") == F.col("last_article")) & (F.col("first_wiki") == F.col("last_wiki")),
        F.lit(False),
    )
    return profiles.withColumn("is_same_wiki", same_wiki).withColumn("is_same_article", same_article)


def user_edge_events(complete: DataFrame) -> DataFrame:
    """One row per user: first and last view's article and wiki ids."""
    return profile_ends(complete).select("user_id", "first_article", "first_wiki", "last_article", "last_wiki")


def user_profiles(complete: DataFrame) -> DataFrame:
    """One row per user with a complete view: visits, end views and both flags, no minimum count."""
    return edge_match_flags(profile_ends(complete)).select(
        "user_id", "visits", "first_article", "first_wiki", "last_article", "last_wiki",
        "is_same_article", "is_same_wiki",
    )


def sorted_report(flags: DataFrame, user: str = "user_id") -> DataFrame:
    """The three report columns, sorted by user id (code point order) across partitions."""
    return flags.select(user, "is_same_article", "is_same_wiki").orderBy(user)


def returning_profiles(complete: DataFrame, min_visits: int = 2) -> DataFrame:
    """Profiles with flags of users with at least ``min_visits`` complete views."""
    return edge_match_flags(profile_ends(complete)).where(F.col("visits") >= min_visits)


def visit_report(complete: DataFrame, min_visits: int = 2) -> DataFrame:
    """For each user with at least ``min_visits`` complete views: did the last view match the first?

    ``is_same_wiki`` compares the wiki ids of the first and last views,
    ``is_same_article`` both ids.  Rows are sorted by user id.  The plan is
    one partial and one final aggregate, then a range-partitioned sort.
    """
    return sorted_report(returning_profiles(complete, min_visits))


def distinct_user_edges(complete: DataFrame) -> DataFrame:
    """Tag every view with its user's end views, then drop duplicate (user, first, last) rows.

    Gives the same rows as :func:`user_edge_events`, by way of a per-view
    table of end views.  The ends are aggregated per user and joined back
    (adaptive execution splits a skewed join partition), and the duplicate
    removal is a partial-then-final aggregate, so no task holds all views of
    one user.
    """
    order = view_order()
    ends = complete.groupBy("user_id").agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    tagged = complete.select("user_id").join(ends, "user_id").dropDuplicates(["user_id", "_first", "_last"])
    return tagged.select(
        "user_id",
        F.col("_first.article").alias("first_article"), F.col("_first.wiki").alias("first_wiki"),
        F.col("_last.article").alias("last_article"), F.col("_last.wiki").alias("last_wiki"),
    )


def merge_state(state: DataFrame, complete: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Upsert the log's complete views into a per-user state table, giving the new state.

    ``visits`` add up; the new first view is the earliest of the state's
    first view, the state's last view and the log's views, and the last view
    the latest of them, in the view order.  Users with a view in the log get
    ``updated_at = run_at``; the others keep their row unchanged.  The log is
    reduced to one row per user before the union, so the merge shuffles at
    most two rows per user and merging a log in parts gives the same state.
    """
    log_part = profile_ends(complete).select(
        "user_id", "visits",
        F.struct(F.col("first_ts").alias("ts"), F.col("first_article").alias("article"), F.col("first_wiki").alias("wiki")).alias("_first"),
        F.struct(F.col("last_ts").alias("ts"), F.col("last_article").alias("article"), F.col("last_wiki").alias("wiki")).alias("_last"),
        F.lit(None).cast("timestamp").alias("_kept_at"),
        F.lit(True).alias("_in_log"),
    )
    state_part = state.select(
        "user_id", "visits",
        F.struct(F.col("first_ts").alias("ts"), F.col("first_article").alias("article"), F.col("first_wiki").alias("wiki")).alias("_first"),
        F.struct(F.col("last_ts").alias("ts"), F.col("last_article").alias("article"), F.col("last_wiki").alias("wiki")).alias("_last"),
        F.col("updated_at").alias("_kept_at"),
        F.lit(False).alias("_in_log"),
    )
    both = state_part.unionByName(log_part)
    # Each end of either part is a candidate for both new ends; a user
    # absent from the log keeps its stored ends as they are.
    from_state = ~F.col("_in_log")
    in_log = F.max("_in_log")
    merged = both.groupBy("user_id").agg(
        F.sum("visits").alias("visits"),
        F.when(in_log, F.least(F.min("_first"), F.min("_last")))
        .otherwise(F.max(F.when(from_state, F.col("_first")))).alias("_first"),
        F.when(in_log, F.greatest(F.max("_first"), F.max("_last")))
        .otherwise(F.max(F.when(from_state, F.col("_last")))).alias("_last"),
        in_log.alias("_in_log"),
        F.max("_kept_at").alias("_kept_at"),
    )
    run_at_lit = instant(run_at)
    return merged.select(
        "user_id",
        F.col("visits").cast("bigint").alias("visits"),
        *_ends("_first", "_last"),
        F.when(F.col("_in_log"), run_at_lit).otherwise(F.col("_kept_at")).alias("updated_at"),
    )


def state_report(state: DataFrame, min_visits: int = 2) -> DataFrame:
    """Visit report over a per-user state table: users with at least ``min_visits`` visits, sorted."""
    return sorted_report(edge_match_flags(state.where(F.col("visits") >= min_visits)))


def state_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Change set between two states: inserted users, and users whose count or an end view changed.

    NULL compares equal to NULL.  Unchanged users give no row.
    """
    o = old.select(*[F.col(c).alias(f"old_{c}") for c in PROFILE_COLUMNS])
    joined = new.join(o, new["user_id"] == o["old_user_id"], "left")

    def same(c: str) -> Column:
        return F.col(c).eqNullSafe(F.col(f"old_{c}"))

    inserted = F.col("old_user_id").isNull()
    first_same = same("first_ts") & same("first_article") & same("first_wiki")
    last_same = same("last_ts") & same("last_article") & same("last_wiki")
    changed = inserted | ~first_same | ~last_same | ~same("visits")
    return joined.where(changed).select(
        "user_id",
        F.when(inserted, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        (inserted | ~first_same).alias("first_changed"),
        (inserted | ~last_same).alias("last_changed"),
        (F.col("visits") - F.coalesce(F.col("old_visits"), F.lit(0))).cast("bigint").alias("visits_added"),
    )


def lapsed_users(state: DataFrame, complete: DataFrame, as_of: dt.datetime) -> DataFrame:
    """State users with no complete view in the log, with whole days since their last view."""
    seen = complete.select("user_id").distinct()
    days = F.floor((F.unix_seconds(instant(as_of)) - F.unix_seconds("last_ts")) / 86400).cast("int")
    return state.join(seen, on="user_id", how="left_anti").select(
        "user_id", "visits", "last_ts", "updated_at", days.alias("days_since_last")
    )
