"""Jobs that write tables: the typed events table, the compacted log, and the quarantine.

Each job takes the output location as an argument; the ``(spark,
tables_dir)`` forms write under a new folder of the session's shared folder
and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroute.functions import logs
from wikiroute.operators import events as ev
from wikiroute.plans.log_queries import PARSED_LOG_CTE, view_log
from wikiroute.sources.managed import write_partitioned
from wikiroute.sources.tables import run_dir

EVENTS_TABLE_COLUMNS = ("log_file", "line_no", "user_id", "timestamp", "article_id", "wiki_id", "event_date")
# Stated on reading: the type of a partition column is otherwise guessed from the folders' names.
EVENTS_TABLE_SCHEMA = (
    "log_file STRING, line_no BIGINT, user_id STRING, timestamp TIMESTAMP, article_id STRING, wiki_id STRING, event_date DATE"
)

COMPACTED_LOG_SCHEMA = "raw STRING, log_file STRING, line_no BIGINT, arrival_date DATE"


def typed_events(lines: DataFrame) -> DataFrame:
    """One typed event row per log line, with its landing file, line number and UTC event date."""
    parsed = ev.parse_events(lines, keep=("log_file", "line_no"))
    return ev.with_event_date(parsed).select(*EVENTS_TABLE_COLUMNS)


def write_events_table(lines: DataFrame, path: str) -> None:
    """Write the typed events of ``lines`` partitioned by event date, replacing only the dates present."""
    write_partitioned(typed_events(lines), path, "event_date", cluster_by=("log_file", "line_no"))


def read_events_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENTS_TABLE_SCHEMA).parquet(path).select(*EVENTS_TABLE_COLUMNS)


def events_table_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed log as an events table partitioned by event date; return it read back."""
    folder = out_dir or run_dir(spark, "events_table")
    write_events_table(view_log(spark, tables_dir), folder)
    return read_events_table(spark, folder)


EVENTS_TABLE_WRITE_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """SELECT log_file, line_no, user_id, "timestamp", article_id, wiki_id,
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM events"""
)


def compacted(lines: DataFrame) -> DataFrame:
    """Log rows with their arrival date, the date in the landing file's path."""
    return lines.select("raw", "log_file", "line_no", logs.arrival_date("log_file").alias("arrival_date"))


def compact_log(lines: DataFrame, path: str) -> None:
    """Rewrite landing-file rows into a parquet table partitioned by arrival date.

    Each arrival date present is replaced as a whole, so compacting the
    same files again gives the same table.  A busy date is spread over many
    tasks, and each file is written in file and line order.
    """
    write_partitioned(compacted(lines), path, "arrival_date", cluster_by=("log_file", "line_no"))


def read_compacted_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMPACTED_LOG_SCHEMA).parquet(path)


def log_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the log into a table partitioned by arrival date; return it read back."""
    folder = out_dir or run_dir(spark, "log_compaction")
    compact_log(view_log(spark, tables_dir), folder)
    return read_compacted_log(spark, folder)


LOG_COMPACTION_SQL = r"""SELECT raw, log_file, line_no,
  CAST(try_strptime(regexp_extract(log_file, '^logs/(\d{4}/\d{2}/\d{2})/', 1), '%Y/%m/%d') AS DATE) AS arrival_date
FROM view_log"""


def split_quarantine(lines: DataFrame, quarantine_path: str, events_path: str) -> None:
    """Write failing lines with their reason to one table and passing lines as typed events to another."""
    checked = ev.parse_checked(lines)
    bad = checked.where(F.col("reason").isNotNull()).select("raw", "log_file", "line_no", "reason")
    bad.write.mode("overwrite").parquet(quarantine_path)
    good = ev.with_event_date(checked.where(F.col("reason").isNull())).select(*EVENTS_TABLE_COLUMNS)
    write_partitioned(good, events_path, "event_date", cluster_by=("log_file", "line_no"))


def log_quarantine_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the log into a quarantine table and an events table; return the quarantine read back."""
    folder = out_dir or run_dir(spark, "log_quarantine")
    split_quarantine(view_log(spark, tables_dir), f"{folder}/quarantine", f"{folder}/events")
    return spark.read.parquet(f"{folder}/quarantine").select("raw", "log_file", "line_no", "reason")
