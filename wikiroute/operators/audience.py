"""Who reads which wiki: audiences shared by wikis, mergeable summaries of readers, and how soon readers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiroute.functions import logs
from wikiroute.sources.tables import stored

# Each summary takes 16 KB at most and estimates with a standard error of 0.8%.
SKETCH_BITS = 14


def wiki_audience_overlap(complete: DataFrame) -> DataFrame:
    """For each pair of wikis with a common reader: readers of both, of each, and common ones as a share of all readers of the two.

    Readers of the same set of wikis are counted together before the set is
    taken apart into pairs, so the pairs grow with the different sets, not
    with the readers.
    """
    sets = complete.groupBy("user_id").agg(F.array_sort(F.collect_set("wiki_id")).alias("wikis")).groupBy("wikis").agg(F.count("*").alias("n"))
    sizes = sets.select(F.explode("wikis").alias("wiki"), "n").groupBy("wiki").agg(F.sum("n").alias("users"))
    first = sets.where(F.size("wikis") > 1).select("wikis", "n", F.posexplode("wikis").alias("place", "wiki_a"))
    pairs = first.select("wiki_a", "n", F.explode(F.slice("wikis", F.col("place") + 2, F.size("wikis"))).alias("wiki_b"))
    shared = pairs.groupBy("wiki_a", "wiki_b").agg(F.sum("n").alias("shared_users"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("wiki").alias(f"wiki_{side}"), F.col("users").alias(f"users_{side}")), f"wiki_{side}")
    either = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return shared.select("wiki_a", "wiki_b", "shared_users", "users_a", "users_b", (F.col("shared_users") / either).alias("overlap"))


def reader_sketches(timed_views: DataFrame) -> DataFrame:
    """One summary of the readers of each wiki and UTC day (a HyperLogLog sketch), from which distinct readers can be estimated."""
    # Hashed first: a sketch takes no notice of an empty string.
    reader = F.xxhash64("user_id")
    return timed_views.groupBy("wiki_id", logs.utc_date("timestamp").alias("day")).agg(F.hll_sketch_agg(reader, F.lit(SKETCH_BITS)).alias("readers"))


def merged_sketches(*sketches: DataFrame) -> DataFrame:
    """The summaries of several parts of a log as those of the whole; a view in two parts counts once."""
    every = sketches[0]
    for more in sketches[1:]:
        every = every.unionByName(more)
    return every.groupBy("wiki_id", "day").agg(F.hll_union_agg("readers").alias("readers"))


def readers_by_range(sketches: DataFrame) -> DataFrame:
    """Estimated distinct readers of each wiki from any day with a summary to any later one, both included."""
    starts = sketches.select("wiki_id", F.col("day").alias("first_day"))
    ranges = starts.join(sketches.withColumnRenamed("day", "last_day"), "wiki_id").where("first_day <= last_day")
    so_far = F.hll_union_agg("readers").over(Window.partitionBy("wiki_id", "first_day").orderBy("last_day"))
    return ranges.select("wiki_id", "first_day", "last_day", F.hll_sketch_estimate(so_far).cast("double").alias("approx_users"))


def reader_return_curve(sessions: DataFrame, log_end: DataFrame) -> DataFrame:
    """The share of sessions whose reader is back within so many hours, per wiki of the session's last view.

    Where no later session is known, the reader stayed away at least until
    the log ends, and the session counts among those at risk up to then (the
    Kaplan-Meier estimate).  ``log_end`` has one value: the time of the log's
    last view.
    """
    following = F.lead("session_start").over(Window.partitionBy("user_id").orderBy("session_no"))
    waits = sessions.select(F.col("last_wiki").alias("wiki_id"), "session_end", following.alias("back"))
    until = F.coalesce("back", log_end.scalar())
    hours = F.floor((F.unix_seconds(until) - F.unix_seconds("session_end")) / 3600).cast("int")
    counts = waits.groupBy("wiki_id", hours.alias("hour")).agg(F.count("*").alias("sessions"), F.count("back").alias("returned"))
    later = Window.partitionBy("wiki_id").orderBy(F.desc("hour"))
    known = counts.withColumn("at_risk", F.sum("sessions").over(later)).where("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("wiki_id").orderBy("hour"))
    return known.select("wiki_id", "hour", "at_risk", "returned", (1 - away).alias("return_share"))


def public_view_counts(timed_views: DataFrame, min_readers: int = 10) -> DataFrame:
    """Daily views and readers per article, such that no row describes fewer than ``min_readers`` readers.

    Articles with fewer share one row of their wiki and day, whose
    ``article_id`` is NULL.  Where all of these have too few readers
    together, the least read of the other articles joins them; where there is
    none, the wiki and day are left out.  The readers and counts on the way
    are tables in the session's shared folder.
    """
    group = ["wiki_id", "day"]
    article = [*group, "article_id"]
    readers = timed_views.groupBy("wiki_id", logs.utc_date("timestamp").alias("day"), "article_id", "user_id").agg(F.count("*").alias("views"))
    # Both totals are kept with the readers, so that the two sides of the join need the same readers, who are counted once.
    articles = readers.groupBy(*article).agg(F.sum("views").alias("article_views"), F.count("*").alias("article_users"))
    readers = stored(readers.join(articles, article), "article_readers")

    few = F.col("article_users") < min_readers
    total = {name: F.max(F.when(~few, F.col(f"article_{name}"))) for name in ("views", "users")}
    counts = readers.groupBy(*group, F.when(~few, F.col("article_id")).alias("article_id")).agg(
        F.coalesce(total["views"], F.sum("views")).alias("views"),
        F.coalesce(total["users"], F.countDistinct(F.when(few, F.col("user_id")))).alias("users"),
    )
    counts = stored(counts, "article_counts")
    own, rest = counts.where("article_id is not null"), counts.where("article_id is null")

    # One row for a wiki and day at most, whose readers alone are counted again.
    short = rest.where(F.col("users") < min_readers).select(*group)
    least = own.join(short, group, "left_semi").groupBy(*group).agg(F.min(F.struct("users", "article_id")).alias("least"))
    moved = stored(least.select(*group, F.col("least.article_id").alias("moved")), "moved_articles")
    hidden = readers.join(moved, group).where(few | (F.col("article_id") == F.col("moved")))
    joined = hidden.groupBy(*group).agg(F.lit(None).cast("string").alias("article_id"), F.sum("views").alias("views"), F.countDistinct("user_id").alias("users"))
    shared = rest.unionByName(joined).where(F.col("users") >= min_readers)
    return own.join(moved.withColumnRenamed("moved", "article_id"), article, "left_anti").unionByName(shared)
