"""Queries over the raw log table: structuring lines into fields and events, and line-level checks.

Each query is a function of ``(spark, tables_dir)`` that reads the tables it
needs from ``tables_dir`` and returns a DataFrame.  The SQL constants state
the same results in DuckDB's dialect over tables registered under their
names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikiroute.operators import events as ev
from wikiroute.operators import traffic
from wikiroute.sources.tables import VIEW_LOG, WIKIS, read_table

# Parameter whose value request_param_lookup extracts.
LOOKUP_KEY = "ref"


def view_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VIEW_LOG)


def events(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Every log line parsed into user, time, article and wiki."""
    return ev.parse_events(view_log(spark, tables_dir), keep=keep)


def complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete views of the log: both ids present."""
    return ev.complete_events(events(spark, tables_dir))


def timed_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete views of the log with a valid time."""
    return ev.timed(complete(spark, tables_dir))


# DuckDB: the log parsed into events, as common table expressions.  Fields
# are 1-based in DuckDB lists; an index past the end gives NULL.
PARSED_LOG_CTE = r"""
tok AS (
  SELECT raw, log_file, line_no, string_split(raw, '|') AS t FROM view_log
),
parsed AS (
  SELECT raw, log_file, line_no, t,
         t[4] AS user_id,
         timezone('UTC', try_strptime(
           regexp_extract(t[3], '^<134>(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})Z', 1),
           '%Y-%m-%dT%H:%M:%S')) AS "timestamp",
         string_split_regex(t[5], '[?&]') AS parameters
  FROM tok
),
events AS (
  SELECT raw, log_file, line_no, t, parameters, user_id, "timestamp",
         split_part(substr(list_filter(parameters, lambda x: starts_with(x, 'a='))[1], 3), '=', 1) AS article_id,
         split_part(substr(list_filter(parameters, lambda x: starts_with(x, 'c='))[1], 3), '=', 1) AS wiki_id
  FROM parsed
),
complete AS (
  SELECT * FROM events WHERE article_id IS NOT NULL AND wiki_id IS NOT NULL
),
timed_complete AS (
  SELECT * FROM complete WHERE "timestamp" IS NOT NULL
)
"""


def log_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its pipe-separated fields."""
    return ev.log_tokens(view_log(spark, tables_dir))


LOG_TOKENIZE_SQL = "WITH" + PARSED_LOG_CTE + "SELECT raw, t AS tokens FROM tok"


def request_param_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its request split into path and parameter pieces."""
    return ev.request_param_split(view_log(spark, tables_dir))


REQUEST_PARAM_SPLIT_SQL = "WITH" + PARSED_LOG_CTE + "SELECT raw, parameters FROM parsed"


def log_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its UTC event time, NULL when missing or invalid."""
    return ev.log_event_time(view_log(spark, tables_dir))


LOG_EVENT_TIME_SQL = "WITH" + PARSED_LOG_CTE + 'SELECT raw, "timestamp" AS event_time FROM parsed'


def log_user_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its user id."""
    return ev.log_user_extract(view_log(spark, tables_dir))


LOG_USER_EXTRACT_SQL = "WITH" + PARSED_LOG_CTE + "SELECT raw, user_id FROM parsed"


def request_param_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with the value of its ``ref`` request parameter."""
    return ev.request_param_lookup(view_log(spark, tables_dir), LOOKUP_KEY)


REQUEST_PARAM_LOOKUP_SQL = (
    "WITH" + PARSED_LOG_CTE
    + "SELECT raw, split_part(substr(list_filter(parameters, lambda x: starts_with(x, 'ref='))[1], 5), '=', 1) AS value FROM parsed"
)


def log_to_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as a typed view: user, time, article and wiki."""
    return events(spark, tables_dir)


LOG_TO_EVENTS_SQL = "WITH" + PARSED_LOG_CTE + 'SELECT user_id, "timestamp", article_id, wiki_id FROM events'


def complete_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views with both an article id and a wiki id."""
    return complete(spark, tables_dir)


COMPLETE_EVENTS_SQL = "WITH" + PARSED_LOG_CTE + 'SELECT user_id, "timestamp", article_id, wiki_id FROM complete'


def repeat_visitor_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete views of users with at least two complete views."""
    return ev.repeat_visitor_events(complete(spark, tables_dir), min_events=2)


REPEAT_VISITOR_EVENTS_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT user_id, "timestamp", article_id, wiki_id FROM complete
WHERE user_id IN (SELECT user_id FROM complete GROUP BY user_id HAVING count(*) >= 2)"""
)


def redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landing file and line number."""
    return ev.redelivery_dedup(view_log(spark, tables_dir)).select("raw", "log_file", "line_no")


REDELIVERY_DEDUP_SQL = "SELECT DISTINCT raw, log_file, line_no FROM view_log"


def log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot give a complete, timed view, with the first reason."""
    return ev.log_quarantine(view_log(spark, tables_dir))


LOG_QUARANTINE_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, checked AS (
  SELECT raw, log_file, line_no,
         CASE WHEN len(t) < 5 THEN 'fields'
              WHEN "timestamp" IS NULL THEN 'time'
              WHEN article_id IS NULL THEN 'article'
              WHEN wiki_id IS NULL THEN 'wiki' END AS reason
  FROM events)
SELECT * FROM checked WHERE reason IS NOT NULL"""
)


def file_ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, distinct lines, quarantined rows, event-time range."""
    return traffic.file_ingest_stats(view_log(spark, tables_dir))


FILE_INGEST_STATS_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT log_file, count(*) AS n_rows, count(DISTINCT line_no) AS distinct_lines,
       count(*) FILTER (WHERE len(t) < 5 OR "timestamp" IS NULL OR article_id IS NULL OR wiki_id IS NULL) AS bad_rows,
       min("timestamp") AS min_event_time, max("timestamp") AS max_event_time
FROM events GROUP BY log_file"""
)


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines by how many hours after their event hour their landing file arrived."""
    return traffic.late_line_report(view_log(spark, tables_dir))


LATE_LINE_REPORT_SQL = (
    "WITH" + PARSED_LOG_CTE
    + r""", lagged AS (
  SELECT log_file,
         CAST(floor(epoch(timezone('UTC', try_strptime(regexp_extract(log_file, '^logs/(\d{4}/\d{2}/\d{2}/\d{2})/', 1), '%Y/%m/%d/%H'))) / 3600)
              - floor(epoch("timestamp") / 3600) AS INTEGER) AS lag_hours
  FROM events WHERE "timestamp" IS NOT NULL)
SELECT lag_hours, count(*) AS lines, count(DISTINCT log_file) AS files
FROM lagged WHERE lag_hours >= 1 GROUP BY lag_hours"""
)


def param_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request parameter key: lines carrying it, occurrences, distinct values."""
    return traffic.param_key_inventory(view_log(spark, tables_dir))


PARAM_KEY_INVENTORY_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, numbered AS (SELECT row_number() OVER () AS rid, parameters FROM parsed WHERE parameters IS NOT NULL),
pieces AS (
  SELECT rid, unnest(parameters[2:]) AS piece FROM numbered
),
kv AS (
  SELECT rid, split_part(piece, '=', 1) AS k,
         CASE WHEN strpos(piece, '=') > 0 THEN split_part(piece, '=', 2) END AS v
  FROM pieces)
SELECT k AS param_key, count(DISTINCT rid) AS lines, count(*) AS occurrences, count(DISTINCT v) AS distinct_values
FROM kv GROUP BY k"""
)


def site_catalog_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose wiki is unknown or whose site or language disagrees with the catalog."""
    return traffic.site_catalog_mismatch(view_log(spark, tables_dir), read_table(spark, tables_dir, WIKIS))


SITE_CATALOG_MISMATCH_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, checked AS (
  SELECT e.wiki_id,
         CASE WHEN w.wiki_id IS NULL THEN 'unknown_wiki'
              WHEN e.t[1] IS DISTINCT FROM w.site THEN 'site'
              WHEN w.lang IS NOT NULL AND e.t[2] IS DISTINCT FROM w.lang THEN 'lang' END AS problem
  FROM events e LEFT JOIN wikis w ON e.wiki_id = w.wiki_id
  WHERE e.wiki_id IS NOT NULL)
SELECT wiki_id, problem, count(*) AS lines FROM checked WHERE problem IS NOT NULL GROUP BY wiki_id, problem"""
)


def top_users_by_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty user ids with the most lines and their share of all lines."""
    return traffic.top_users_by_lines(view_log(spark, tables_dir), k=20)


TOP_USERS_BY_LINES_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, per_user AS (SELECT user_id, count(*) AS lines FROM parsed WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, user_id) AS INTEGER) AS rank, user_id, lines,
       lines / (SELECT count(*) FROM view_log) AS share
FROM per_user ORDER BY lines DESC, user_id LIMIT 20"""
)


def user_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of a repeatable one-percent sample of users."""
    return traffic.user_sample(view_log(spark, tables_dir), rate=0.01)
