"""Traffic queries over complete views: daily and per-wiki counts, rankings, cohorts, rollups and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikiroute.operators import caching, traffic
from wikiroute.operators import events as ev
from wikiroute.plans.log_queries import PARSED_LOG_CTE, complete, timed_complete, view_log
from wikiroute.sources.tables import WIKIS, read_table


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct users per UTC day."""
    return traffic.daily_active_users(timed_complete(spark, tables_dir))


DAILY_ACTIVE_USERS_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS views, count(DISTINCT user_id) AS users
FROM timed_complete GROUP BY 1"""
)


def wiki_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, distinct users and distinct articles per wiki and UTC day."""
    return traffic.wiki_daily_views(timed_complete(spark, tables_dir))


WIKI_DAILY_VIEWS_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT wiki_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS views,
       count(DISTINCT user_id) AS users, count(DISTINCT article_id) AS articles
FROM timed_complete GROUP BY 1, 2"""
)


def top_articles_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed articles of each wiki."""
    return traffic.top_articles_per_wiki(complete(spark, tables_dir), k=10)


TOP_ARTICLES_PER_WIKI_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, per_article AS (
  SELECT wiki_id, article_id, count(*) AS views, count(DISTINCT user_id) AS users FROM complete GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY wiki_id ORDER BY views DESC, article_id) AS INTEGER) AS rank FROM per_article)
SELECT wiki_id, article_id, views, users, rank FROM ranked WHERE rank <= 10"""
)


def top_readers_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five users with the most views on each wiki."""
    return traffic.top_readers_per_wiki(complete(spark, tables_dir), k=5)


TOP_READERS_PER_WIKI_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, per_user AS (SELECT wiki_id, user_id, count(*) AS views FROM complete GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY wiki_id ORDER BY views DESC, user_id) AS INTEGER) AS rank FROM per_user)
SELECT wiki_id, user_id, views, rank FROM ranked WHERE rank <= 5"""
)


def article_revisit_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: readers, readers who came back to it, and their share."""
    return traffic.article_revisit_users(complete(spark, tables_dir))


ARTICLE_REVISIT_USERS_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, per_reader AS (SELECT wiki_id, article_id, user_id, count(*) AS n FROM complete GROUP BY 1, 2, 3)
SELECT wiki_id, article_id, count(*) AS readers, count(*) FILTER (WHERE n >= 2) AS revisitors,
       count(*) FILTER (WHERE n >= 2) / count(*) AS revisit_share
FROM per_reader GROUP BY 1, 2"""
)


def cross_wiki_article_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article ids that occur on more than one wiki."""
    return traffic.cross_wiki_article_ids(complete(spark, tables_dir))


CROSS_WIKI_ARTICLE_IDS_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT article_id, count(DISTINCT wiki_id) AS wikis, count(*) AS views
FROM complete GROUP BY article_id HAVING count(DISTINCT wiki_id) >= 2"""
)


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and views over the trailing seven days, for every day."""
    return traffic.rolling_active_users(timed_complete(spark, tables_dir), days=7)


ROLLING_ACTIVE_USERS_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, dated AS (SELECT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM timed_complete),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM dated)
SELECT c.day,
       (SELECT count(DISTINCT user_id) FROM dated d WHERE d.day BETWEEN c.day - 6 AND c.day) AS users,
       (SELECT count(*) FROM dated d WHERE d.day BETWEEN c.day - 6 AND c.day) AS views
FROM cal c"""
)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are seen again each following day."""
    return traffic.cohort_retention(timed_complete(spark, tables_dir))


COHORT_RETENTION_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, ud AS (SELECT DISTINCT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM timed_complete),
co AS (SELECT user_id, min(day) AS cohort_day FROM ud GROUP BY user_id)
SELECT co.cohort_day, CAST(ud.day - co.cohort_day AS INTEGER) AS day_offset, count(*) AS users
FROM ud JOIN co USING (user_id) GROUP BY 1, 2"""
)


def wiki_lang_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and users per catalog language and wiki, with language subtotals and a grand total."""
    return traffic.wiki_lang_rollup(complete(spark, tables_dir), read_table(spark, tables_dir, WIKIS))


WIKI_LANG_ROLLUP_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, labelled AS (
  SELECT c.user_id, c.wiki_id, coalesce(w.lang, 'unknown') AS lang
  FROM complete c LEFT JOIN wikis w ON c.wiki_id = w.wiki_id)
SELECT CASE grouping(lang, wiki_id) WHEN 0 THEN 'wiki' WHEN 1 THEN 'lang' ELSE 'all' END AS level,
       lang, wiki_id, count(*) AS views, count(DISTINCT user_id) AS users
FROM labelled GROUP BY ROLLUP (lang, wiki_id)"""
)


def heavy_hitter_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles drawing more than 0.1% of all complete views, with their counts."""
    return traffic.heavy_hitter_articles(complete(spark, tables_dir), share=0.001)


HEAVY_HITTER_ARTICLES_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT wiki_id, article_id, CAST(count(*) AS DOUBLE) AS est_views
FROM complete GROUP BY wiki_id, article_id
HAVING count(*) > 0.001 * (SELECT count(*) FROM complete)"""
)


def approx_distinct_users_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per wiki."""
    return traffic.approx_distinct_users_per_wiki(complete(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day, with exact views."""
    return traffic.approx_daily_active_users(timed_complete(spark, tables_dir))


def approx_user_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of complete views per user."""
    return traffic.approx_user_view_quantiles(complete(spark, tables_dir))


def edge_cache_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edge host and cache size: the share of requests that a cache of the latest articles would have answered."""
    views = ev.parse_events(view_log(spark, tables_dir), keep=("log_file", "line_no"))
    return caching.edge_cache_hit_rates(ev.timed(ev.complete_events(views)))


# DuckDB: a request is a hit if fewer different articles than the cache holds were requested since its article's last request.
# Each of them is counted at its first request since then.
EDGE_CACHE_HIT_RATES_SQL = (
    "WITH" + PARSED_LOG_CTE
    + r""", requests AS (
  SELECT DISTINCT regexp_extract(log_file, 'edge-\d+') AS edge, log_file, line_no, "timestamp", wiki_id, article_id FROM timed_complete),
numbered AS (SELECT *, row_number() OVER (PARTITION BY edge ORDER BY "timestamp", log_file, line_no) AS i FROM requests),
placed AS (SELECT edge, i, coalesce(lag(i) OVER (PARTITION BY edge, wiki_id, article_id ORDER BY i), 0) AS previous FROM numbered),
repeated AS (
  SELECT a.edge, a.i, count(b.i) AS others
  FROM placed a LEFT JOIN placed b ON b.edge = a.edge AND b.i > a.previous AND b.i < a.i AND b.previous <= a.previous
  WHERE a.previous > 0 GROUP BY 1, 2)
SELECT edge, cache_size, count(*) AS requests, count(*) FILTER (others < cache_size) AS hits, hits / requests AS hit_rate
FROM placed LEFT JOIN repeated USING (edge, i) CROSS JOIN (VALUES (100), (1000), (10000)) sizes(cache_size)
WHERE edge <> '' GROUP BY 1, 2"""
)
