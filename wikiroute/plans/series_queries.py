"""Queries over the per-user value series, and its CSV round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wikiroute.operators import series as sr
from wikiroute.plans.log_queries import PARSED_LOG_CTE, timed_complete
from wikiroute.sources.csv import read_csv_folder, write_csv_folder
from wikiroute.sources.tables import USER_SERIES, read_table, run_dir

# What the times of the series count from: the start of the log's week.
SERIES_START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def user_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USER_SERIES)


def user_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series row with the number of rows its user has."""
    return sr.user_event_count(user_series(spark, tables_dir))


USER_EVENT_COUNT_SQL = """SELECT "user", value, "time", count(*) OVER (PARTITION BY "user") AS user_rows FROM user_series"""


def user_first_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series row with the value of its user's earliest row."""
    return sr.user_first_value(user_series(spark, tables_dir))


USER_FIRST_VALUE_SQL = """SELECT "user", value, "time",
  first(value) OVER (PARTITION BY "user" ORDER BY "time" ASC NULLS FIRST, value ASC NULLS FIRST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_value
FROM user_series"""


def user_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series row with the value of its user's latest row."""
    return sr.user_last_value(user_series(spark, tables_dir))


USER_LAST_VALUE_SQL = """SELECT "user", value, "time",
  last(value) OVER (PARTITION BY "user" ORDER BY "time" ASC NULLS FIRST, value ASC NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_value
FROM user_series"""


def series_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: row and value counts, value range and mean, first and last value and their change."""
    return sr.series_user_summary(user_series(spark, tables_dir))


SERIES_USER_SUMMARY_SQL = """WITH ends AS (
  SELECT DISTINCT "user",
    first(value) OVER w AS first_value, last(value) OVER w AS last_value
  FROM user_series
  WINDOW w AS (PARTITION BY "user" ORDER BY "time" ASC NULLS FIRST, value ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
agg AS (
  SELECT "user", count(*) AS n_rows, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
         avg(value) AS avg_value
  FROM user_series GROUP BY "user")
SELECT a."user", n_rows, n_values, min_value, max_value, avg_value, first_value, last_value,
       last_value - first_value AS change
FROM agg a JOIN ends e ON a."user" IS NOT DISTINCT FROM e."user\""""


def series_value_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series row with its position, the previous value and the change from it."""
    return sr.series_value_deltas(user_series(spark, tables_dir))


SERIES_VALUE_DELTAS_SQL = """SELECT "user",
  row_number() OVER w AS position, "time", value,
  lag(value) OVER w AS prev_value, value - lag(value) OVER w AS delta
FROM user_series WHERE "user" IS NOT NULL
WINDOW w AS (PARTITION BY "user" ORDER BY "time" ASC NULLS FIRST, value ASC NULLS FIRST)"""


def csv_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None, partitions: int = 50) -> DataFrame:
    """Write the series as headed CSV (at most ``partitions`` files) into a folder and read it back.

    The folder defaults to a new one under the shared folder of the
    session.
    """
    folder = out_dir or run_dir(spark, "csv_sink")
    write_csv_folder(user_series(spark, tables_dir).select("user", "value", "time"), folder, partitions)
    return read_csv_folder(spark, folder)


CSV_SINK_SQL = """SELECT "user", value, "time" FROM user_series"""


def series_at_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed complete view with the latest value of its user's series at that moment."""
    return sr.series_at_views(timed_complete(spark, tables_dir), user_series(spark, tables_dir), SERIES_START)


SERIES_AT_VIEWS_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, points AS (SELECT "user", "time", max(value) AS value FROM user_series WHERE "time" IS NOT NULL GROUP BY 1, 2),
views AS (SELECT *, epoch("timestamp") - epoch(TIMESTAMPTZ '2024-05-01 00:00:00+00') AS second FROM timed_complete)
SELECT user_id, "timestamp", article_id, wiki_id, p.value AS series_value, p."time" AS series_time
FROM views v ASOF LEFT JOIN points p ON v.user_id = p."user" AND v.second >= p."time\""""
)
