"""Scheduled batch job: ingest only landing files not yet processed, update per-user state, republish the report.

Everything a run produces is one version of a
:class:`~wikiroute.sources.managed.VersionedTable`: the new per-user state,
the list of landing files processed so far and the republished report.
The version becomes visible only when all three are written, so:

* a file's rows are merged into the state exactly once: a file is listed
  as processed in the same version that holds its effect;
* a run that fails midway leaves an unpublished version that is ignored,
  and simply running again redoes the same files;
* after all files are processed, in any grouping into runs, the report
  equals the visit report over all rows, since the state merge is
  associative (see :func:`~wikiroute.operators.profiles.merge_state`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroute.operators import events as ev
from wikiroute.operators import profiles as pr
from wikiroute.plans.log_queries import view_log
from wikiroute.plans.table_jobs import compact_log, read_compacted_log
from wikiroute.sources.managed import VersionedTable
from wikiroute.sources.tables import run_dir

STATE_SCHEMA = (
    "user_id STRING, visits BIGINT, first_ts TIMESTAMP, first_article STRING, first_wiki STRING, "
    "last_ts TIMESTAMP, last_article STRING, last_wiki STRING, updated_at TIMESTAMP"
)
FILES_SCHEMA = "log_file STRING"


def rows_of_files(log: DataFrame, files: DataFrame) -> DataFrame:
    """The log's rows of ``files``, read from the partitions of those files' arrival dates alone."""
    dates = [r.arrival_date for r in files.select("arrival_date").distinct().collect()]
    arrived = F.col("arrival_date").isin([d for d in dates if d])
    if None in dates:
        arrived |= F.col("arrival_date").isNull()
    return log.where(arrived).join(files.select("log_file"), "log_file", "left_semi")


class IncrementalVisitReport:
    """The job's state, kept in versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def processed_files(self) -> DataFrame:
        return self.table.read("files", FILES_SCHEMA)

    def state(self) -> DataFrame:
        return self.table.read("state", STATE_SCHEMA)

    def report(self) -> DataFrame:
        """The published report: users with two or more complete views, sorted by user id."""
        if self.table.current_version() is None:
            return self.spark.createDataFrame([], "user_id STRING, is_same_article BOOLEAN, is_same_wiki BOOLEAN")
        return self.table.read("report").orderBy("user_id")

    def fresh_files(self, log: DataFrame) -> DataFrame:
        """Landing files of the compacted log not yet processed, with their arrival dates; reads no lines."""
        return log.select("log_file", "arrival_date").distinct().join(self.processed_files(), "log_file", "left_anti")

    def run(self, log: DataFrame, run_at: dt.datetime | None = None) -> int | None:
        """Process the landing files of the compacted log (see ``compact_log``) not yet processed.

        Returns the new version number, or None when there was nothing new.
        """
        run_at = run_at or dt.datetime.now(dt.timezone.utc)
        done = self.processed_files()
        fresh_files = self.fresh_files(log).checkpoint()
        if fresh_files.isEmpty():
            return None
        rows = rows_of_files(log, fresh_files)
        complete = ev.complete_events(ev.parse_events(rows))
        new_state = pr.merge_state(self.state(), complete, run_at).checkpoint()
        report = pr.edge_match_flags(new_state.where(F.col("visits") >= 2)).select(
            "user_id", "is_same_article", "is_same_wiki"
        )
        return self.table.write({
            "state": new_state,
            "files": done.unionByName(fresh_files.select("log_file")),
            "report": report,
        })


def incremental_visit_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Compact the log, run the job over it (a second run finds nothing new) and return the report."""
    root = root or run_dir(spark, "incremental_visit_report")
    compact_log(view_log(spark, tables_dir), f"{root}/log")
    log = read_compacted_log(spark, f"{root}/log")
    job = IncrementalVisitReport(spark, f"{root}/report")
    job.run(log)
    job.run(log)
    return job.report()
