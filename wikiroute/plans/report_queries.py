"""The visit report and the per-user profiles and summaries around it.

The visit report answers, for each user with at least two complete views:
were the first and the last view on the same wiki, and on the same article?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroute.operators import events as ev
from wikiroute.operators import profiles as pr
from wikiroute.operators import traffic
from wikiroute.plans.log_queries import PARSED_LOG_CTE, complete, events, timed_complete, view_log
from wikiroute.sources.tables import WIKIS, read_table

# DuckDB: per-user end views of complete views in the view order, as more
# common table expressions after PARSED_LOG_CTE.
PROFILES_CTE = """,
ranked AS (
  SELECT user_id, article_id, wiki_id, "timestamp",
         count(*) OVER (PARTITION BY user_id) AS visits,
         row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" ASC NULLS FIRST, article_id, wiki_id) AS up,
         row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC NULLS LAST, article_id DESC, wiki_id DESC) AS down
  FROM complete),
profiles AS (
  SELECT f.user_id, f.visits,
         f."timestamp" AS first_ts, f.article_id AS first_article, f.wiki_id AS first_wiki,
         l."timestamp" AS last_ts, l.article_id AS last_article, l.wiki_id AS last_wiki,
         coalesce(f.wiki_id = l.wiki_id, false) AS is_same_wiki,
         coalesce(f.article_id = l.article_id AND f.wiki_id = l.wiki_id, false) AS is_same_article
  FROM ranked f JOIN ranked l ON f.user_id = l.user_id AND f.up = 1 AND l.down = 1)
"""


def visit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with two or more complete views: did they end on the wiki and article they started on?"""
    return pr.visit_report(complete(spark, tables_dir))


VISIT_REPORT_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + "SELECT user_id, is_same_article, is_same_wiki FROM profiles WHERE visits >= 2 ORDER BY user_id"
)


def user_edge_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's earliest and latest complete view as article and wiki ids."""
    return pr.user_edge_events(complete(spark, tables_dir))


USER_EDGE_EVENTS_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + "SELECT user_id, first_article, first_wiki, last_article, last_wiki FROM profiles"
)


def distinct_user_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same end views by the window-and-deduplicate route."""
    return pr.distinct_user_edges(complete(spark, tables_dir))


DISTINCT_USER_EDGES_SQL = USER_EDGE_EVENTS_SQL


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: complete views, end views and both flags, with no minimum count."""
    return pr.user_profiles(complete(spark, tables_dir))


USER_PROFILES_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + """SELECT user_id, visits, first_article, first_wiki, last_article, last_wiki,
       is_same_article, is_same_wiki FROM profiles"""
)


def edge_match_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: end views and the two match flags derived from them."""
    profiles = pr.edge_match_flags(pr.profile_ends(complete(spark, tables_dir)))
    return profiles.select("user_id", "first_article", "first_wiki", "last_article", "last_wiki",
                           "is_same_article", "is_same_wiki")


EDGE_MATCH_FLAGS_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + """SELECT user_id, first_article, first_wiki, last_article, last_wiki,
       is_same_article, is_same_wiki FROM profiles"""
)


def sorted_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users' flags in report form, sorted by user id, before the two-view minimum."""
    return pr.sorted_report(pr.edge_match_flags(pr.profile_ends(complete(spark, tables_dir))))


SORTED_REPORT_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + "SELECT user_id, is_same_article, is_same_wiki FROM profiles ORDER BY user_id"
)


def exactly_once_visit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit report with re-delivered copies of a line counted once.

    A line is known by its file and number.  Copies are found among the
    parsed views, so only short fields are shuffled.
    """
    views = ev.complete_events(ev.parse_events(view_log(spark, tables_dir), keep=("log_file", "line_no")))
    return pr.visit_report(views.distinct())


EXACTLY_ONCE_VISIT_REPORT_SQL = (
    "WITH" + PARSED_LOG_CTE.replace(
        "FROM view_log", "FROM (SELECT DISTINCT raw, log_file, line_no FROM view_log)"
    ) + PROFILES_CTE
    + "SELECT user_id, is_same_article, is_same_wiki FROM profiles WHERE visits >= 2 ORDER BY user_id"
)


def report_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report users per outcome (same article, same wiki only, different wiki) and their share."""
    return outcome_summary(pr.returning_profiles(complete(spark, tables_dir)))


OUTCOMES = ("same_article", "same_wiki_only", "different_wiki")


def outcome_summary(report: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.col("is_same_article"), F.lit(OUTCOMES[0]))
        .when(F.col("is_same_wiki"), F.lit(OUTCOMES[1]))
        .otherwise(F.lit(OUTCOMES[2]))
    )
    counts = report.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("users"))
    total = report.select(F.count(F.lit(1)).alias("n"))
    spark = report.sparkSession
    names = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome STRING, _pos INT")
    # Three outcome rows at most: the counts are broadcast.
    joined = names.join(F.broadcast(counts), "outcome", "left")
    users = F.coalesce("users", F.lit(0)).cast("bigint")
    share = F.when(total.scalar() > 0, users / total.scalar())
    return joined.select("outcome", users.alias("users"), share.alias("share"), "_pos").orderBy("_pos").drop("_pos")


REPORT_OUTCOME_SUMMARY_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + """, rep AS (SELECT * FROM profiles WHERE visits >= 2),
names(outcome, pos) AS (VALUES ('same_article', 0), ('same_wiki_only', 1), ('different_wiki', 2)),
counted AS (
  SELECT CASE WHEN is_same_article THEN 'same_article' WHEN is_same_wiki THEN 'same_wiki_only'
              ELSE 'different_wiki' END AS outcome, count(*) AS users
  FROM rep GROUP BY 1)
SELECT n.outcome, coalesce(c.users, 0) AS users,
       CASE WHEN (SELECT count(*) FROM rep) > 0 THEN coalesce(c.users, 0) / (SELECT count(*) FROM rep) END AS share
FROM names n LEFT JOIN counted c USING (outcome) ORDER BY n.pos"""
)


def report_by_first_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wiki where report users started: users, and those ending on the same wiki and article."""
    rep = pr.returning_profiles(complete(spark, tables_dir))
    return rep.groupBy(F.col("first_wiki")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("is_same_wiki"), 1)).alias("same_wiki"),
        F.count(F.when(F.col("is_same_article"), 1)).alias("same_article"),
    )


REPORT_BY_FIRST_WIKI_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + """SELECT first_wiki, count(*) AS users, count(*) FILTER (WHERE is_same_wiki) AS same_wiki,
       count(*) FILTER (WHERE is_same_article) AS same_article
FROM profiles WHERE visits >= 2 GROUP BY first_wiki"""
)


def report_wiki_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit report with the catalog name and language of each user's first and last wiki."""
    rep = pr.returning_profiles(complete(spark, tables_dir))
    wikis = read_table(spark, tables_dir, WIKIS).select("wiki_id", "name", "lang")
    first = wikis.select(F.col("wiki_id").alias("first_wiki"), F.col("name").alias("first_name"), F.col("lang").alias("first_lang"))
    last = wikis.select(F.col("wiki_id").alias("last_wiki"), F.col("name").alias("last_name"), F.col("lang").alias("last_lang"))
    named = rep.join(first, "first_wiki", "left").join(last, "last_wiki", "left")
    return named.select(
        "user_id", "is_same_article", "is_same_wiki",
        "first_wiki", "first_name", "first_lang", "last_wiki", "last_name", "last_lang",
    ).orderBy("user_id")


REPORT_WIKI_NAMES_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + """SELECT p.user_id, p.is_same_article, p.is_same_wiki,
       p.first_wiki, f.name AS first_name, f.lang AS first_lang,
       p.last_wiki, l.name AS last_name, l.lang AS last_lang
FROM profiles p LEFT JOIN wikis f ON p.first_wiki = f.wiki_id LEFT JOIN wikis l ON p.last_wiki = l.wiki_id
WHERE p.visits >= 2 ORDER BY p.user_id"""
)


def wiki_switch_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report users per (first wiki, last wiki) pair."""
    rep = pr.returning_profiles(complete(spark, tables_dir))
    return rep.groupBy("first_wiki", "last_wiki").agg(F.count(F.lit(1)).alias("users"))


WIKI_SWITCH_MATRIX_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + "SELECT first_wiki, last_wiki, count(*) AS users FROM profiles WHERE visits >= 2 GROUP BY first_wiki, last_wiki"
)


def single_view_users_by_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with exactly one complete view, by the wiki of that view."""
    return traffic.single_view_users_by_wiki(complete(spark, tables_dir))


SINGLE_VIEW_USERS_BY_WIKI_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT wiki_id, count(*) AS users FROM (
  SELECT user_id, min(wiki_id) AS wiki_id FROM complete GROUP BY user_id HAVING count(*) = 1)
GROUP BY wiki_id"""
)


def visit_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users for each number of complete views."""
    return traffic.visit_count_histogram(complete(spark, tables_dir))


VISIT_COUNT_HISTOGRAM_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT visits, count(*) AS users FROM (
  SELECT user_id, count(*) AS visits FROM complete GROUP BY user_id) GROUP BY visits"""
)


def visit_report_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit report of each UTC day, over timed complete views."""
    from wikiroute.functions import logs

    dated = timed_complete(spark, tables_dir).withColumn("day", logs.utc_date("timestamp"))
    flags = pr.edge_match_flags(pr.profile_ends(dated, keys=("day", "user_id")))
    return flags.where(F.col("visits") >= 2).select("day", "user_id", "is_same_article", "is_same_wiki")


VISIT_REPORT_DAILY_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, dated AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM timed_complete),
ranked AS (
  SELECT day, user_id, article_id, wiki_id,
         count(*) OVER (PARTITION BY day, user_id) AS visits,
         row_number() OVER (PARTITION BY day, user_id ORDER BY "timestamp", article_id, wiki_id) AS up,
         row_number() OVER (PARTITION BY day, user_id ORDER BY "timestamp" DESC, article_id DESC, wiki_id DESC) AS down
  FROM dated)
SELECT f.day, f.user_id,
       coalesce(f.article_id = l.article_id AND f.wiki_id = l.wiki_id, false) AS is_same_article,
       coalesce(f.wiki_id = l.wiki_id, false) AS is_same_wiki
FROM ranked f JOIN ranked l ON f.day = l.day AND f.user_id = l.user_id AND f.up = 1 AND l.down = 1
WHERE f.visits >= 2"""
)


def user_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For report users: timed views and seconds between the earliest and latest of them."""
    return traffic.user_dwell_times(complete(spark, tables_dir))


USER_DWELL_TIMES_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT user_id, count("timestamp") AS timed_views,
       CAST(epoch(max("timestamp")) - epoch(min("timestamp")) AS BIGINT) AS span_seconds
FROM complete GROUP BY user_id HAVING count(*) >= 2"""
)


def user_visit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user id: lines, complete and untimed views, distinct articles and wikis, first and last time seen."""
    return traffic.user_visit_summary(events(spark, tables_dir))


USER_VISIT_SUMMARY_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT user_id, count(*) AS lines,
       count(*) FILTER (WHERE article_id IS NOT NULL AND wiki_id IS NOT NULL) AS complete_views,
       count(*) FILTER (WHERE article_id IS NOT NULL AND wiki_id IS NOT NULL AND "timestamp" IS NULL) AS untimed_views,
       count(DISTINCT CASE WHEN article_id IS NOT NULL AND wiki_id IS NOT NULL THEN [wiki_id, article_id] END) AS articles,
       count(DISTINCT CASE WHEN article_id IS NOT NULL AND wiki_id IS NOT NULL THEN wiki_id END) AS wikis,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM events WHERE user_id IS NOT NULL GROUP BY user_id"""
)


def returning_user_wiki_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wiki where report users started: users, those whose every complete view stayed on it, and their share."""
    users = complete(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.min(pr.view_order()).alias("first"), F.min("wiki_id").alias("least"), F.max("wiki_id").alias("greatest")
    )
    loyal = F.count(F.when(F.col("least") == F.col("greatest"), 1))
    return users.where("visits >= 2").groupBy(F.col("first.wiki").alias("wiki_id")).agg(
        F.count(F.lit(1)).alias("users"), loyal.alias("loyal_users"), (loyal / F.count(F.lit(1))).alias("loyal_share")
    )


RETURNING_USER_WIKI_LOYALTY_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + """, wikis_seen AS (SELECT user_id, count(DISTINCT wiki_id) AS n FROM complete GROUP BY user_id)
SELECT first_wiki AS wiki_id, count(*) AS users, count(*) FILTER (WHERE n = 1) AS loyal_users,
       count(*) FILTER (WHERE n = 1) / count(*) AS loyal_share
FROM profiles JOIN wikis_seen USING (user_id) WHERE visits >= 2 GROUP BY first_wiki"""
)


def report_by_last_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each wiki where returning users ended: how many, and how many had started on it and on the same article."""
    rep = pr.returning_profiles(complete(spark, tables_dir))
    return rep.groupBy(F.col("last_wiki")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("is_same_wiki"), 1)).alias("same_wiki"),
        F.count(F.when(F.col("is_same_article"), 1)).alias("same_article"),
    )


REPORT_BY_LAST_WIKI_SQL = (
    "WITH" + PARSED_LOG_CTE + PROFILES_CTE
    + """SELECT last_wiki, count(*) AS users, count(*) FILTER (WHERE is_same_wiki) AS same_wiki,
       count(*) FILTER (WHERE is_same_article) AS same_article
FROM profiles WHERE visits >= 2 GROUP BY last_wiki"""
)
