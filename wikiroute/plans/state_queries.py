"""The per-user state table: merging a new log into it, its change set, lapsed users, and reports over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wikiroute.operators import profiles as pr
from wikiroute.plans.log_queries import PARSED_LOG_CTE, complete
from wikiroute.sources.managed import VersionedTable
from wikiroute.sources.tables import PROFILE_STATE, read_table, run_dir

# When the merge runs: the end of the log's week.
RUN_AT = dt.datetime(2024, 5, 8, tzinfo=dt.timezone.utc)


def profile_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROFILE_STATE)


def profile_state_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the log's complete views into the state table, publish it as a new version, and return that.

    The views are merged into the version last published in ``state_dir``, or
    else into the table of ``tables_dir``.  Readers see the version before
    until the new one is whole.
    """
    table = VersionedTable(spark, state_dir or run_dir(spark, "profile_state"))
    state = table.read() or profile_state(spark, tables_dir)
    table.write({"data": pr.merge_state(state, complete(spark, tables_dir), RUN_AT)})
    return table.read()


# DuckDB: the merged state.  For users with views in the log every
# candidate end view (the state's first and last, the log's views) competes
# for both new ends; other users keep their stored row.
MERGED_STATE_CTE = """,
cand AS (
  SELECT user_id, first_ts AS ts, first_article AS article, first_wiki AS wiki FROM profile_state
  UNION ALL SELECT user_id, last_ts, last_article, last_wiki FROM profile_state
  UNION ALL SELECT user_id, "timestamp", article_id, wiki_id FROM complete),
ranked_c AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, article, wiki) AS up,
            row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, article DESC, wiki DESC) AS down
  FROM cand),
log_visits AS (SELECT user_id, count(*) AS n FROM complete GROUP BY user_id),
merged AS (
  SELECT f.user_id,
         coalesce(s.visits, 0) + coalesce(v.n, 0) AS visits,
         CASE WHEN v.n IS NULL THEN s.first_ts ELSE f.ts END AS first_ts,
         CASE WHEN v.n IS NULL THEN s.first_article ELSE f.article END AS first_article,
         CASE WHEN v.n IS NULL THEN s.first_wiki ELSE f.wiki END AS first_wiki,
         CASE WHEN v.n IS NULL THEN s.last_ts ELSE l.ts END AS last_ts,
         CASE WHEN v.n IS NULL THEN s.last_article ELSE l.article END AS last_article,
         CASE WHEN v.n IS NULL THEN s.last_wiki ELSE l.wiki END AS last_wiki,
         CASE WHEN v.n IS NOT NULL THEN TIMESTAMPTZ '2024-05-08 00:00:00+00' ELSE s.updated_at END AS updated_at
  FROM ranked_c f JOIN ranked_c l ON f.user_id = l.user_id AND f.up = 1 AND l.down = 1
  LEFT JOIN profile_state s ON s.user_id = f.user_id
  LEFT JOIN log_visits v ON v.user_id = f.user_id)
"""

PROFILE_STATE_MERGE_SQL = "WITH" + PARSED_LOG_CTE + MERGED_STATE_CTE + "SELECT * FROM merged"


def merged_visit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit report over each user's whole history: the state merged with the log."""
    return pr.state_report(pr.merge_state(profile_state(spark, tables_dir), complete(spark, tables_dir), RUN_AT))


MERGED_VISIT_REPORT_SQL = (
    "WITH" + PARSED_LOG_CTE + MERGED_STATE_CTE
    + """SELECT user_id,
       coalesce(first_article = last_article AND first_wiki = last_wiki, false) AS is_same_article,
       coalesce(first_wiki = last_wiki, false) AS is_same_wiki
FROM merged WHERE visits >= 2 ORDER BY user_id"""
)


def state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users the merge inserts, and users whose count or an end view it changes."""
    old = profile_state(spark, tables_dir)
    return pr.state_changes(old, pr.merge_state(old, complete(spark, tables_dir), RUN_AT))


STATE_CHANGES_SQL = (
    "WITH" + PARSED_LOG_CTE + MERGED_STATE_CTE
    + """, cmp AS (
  SELECT m.user_id, s.user_id IS NULL AS inserted,
         m.visits - coalesce(s.visits, 0) AS visits_added,
         m.first_ts IS DISTINCT FROM s.first_ts OR m.first_article IS DISTINCT FROM s.first_article
           OR m.first_wiki IS DISTINCT FROM s.first_wiki AS first_changed,
         m.last_ts IS DISTINCT FROM s.last_ts OR m.last_article IS DISTINCT FROM s.last_article
           OR m.last_wiki IS DISTINCT FROM s.last_wiki AS last_changed,
         m.visits IS DISTINCT FROM s.visits AS visits_changed
  FROM merged m LEFT JOIN profile_state s ON m.user_id = s.user_id)
SELECT user_id, CASE WHEN inserted THEN 'insert' ELSE 'update' END AS change,
       inserted OR first_changed AS first_changed, inserted OR last_changed AS last_changed, visits_added
FROM cmp WHERE inserted OR first_changed OR last_changed OR visits_changed"""
)


def lapsed_state_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State users with no complete view in the log, and whole days since their last view."""
    return pr.lapsed_users(profile_state(spark, tables_dir), complete(spark, tables_dir), RUN_AT)


LAPSED_STATE_USERS_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT user_id, visits, last_ts, updated_at,
       CAST(floor((epoch(TIMESTAMPTZ '2024-05-08 00:00:00+00') - epoch(last_ts)) / 86400) AS INTEGER) AS days_since_last
FROM profile_state s WHERE NOT EXISTS (SELECT 1 FROM complete c WHERE c.user_id = s.user_id)"""
)
