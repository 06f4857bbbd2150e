"""Jobs that protect readers: erasing users on request, publishing the log under pseudonyms, and counts that hide small groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroute.functions import logs
from wikiroute.operators import privacy
from wikiroute.plans.log_queries import view_log
from wikiroute.sources.managed import VersionedTable
from wikiroute.sources.tables import PROFILE_STATE, USER_SERIES, VIEW_LOG, read_table, run_dir


def user_columns() -> dict:
    """Each table that holds rows about users, with the expression that gives a row's user id."""
    return {
        VIEW_LOG: logs.user_id(logs.tokenize("raw")),
        USER_SERIES: F.col("user"),
        PROFILE_STATE: F.col("user_id"),
    }


class UserTables:
    """The tables that hold rows about users, published together as versions under ``root``.

    Readers see the version before until all tables of the new one are
    whole, so no table is ever without a user whom another still has, and a
    run that fails loses nobody's rows: it can simply be run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = VersionedTable(spark, root)

    def publish(self, tables: dict[str, DataFrame]) -> int:
        return self.versions.write({name: tables[name] for name in user_columns()})

    def read(self, name: str) -> DataFrame:
        return self.versions.read(name)

    def erase(self, erased: DataFrame) -> int | None:
        """Publish the tables without the users in ``erased`` (column ``user_id``); gives the new version's number.

        Where no table holds a row about them, nothing is written and the
        result is None.  Versions from before the erasure still hold the rows:
        delete the folders that :meth:`superseded` names once nobody reads them.
        """
        users = user_columns()
        if all(privacy.held_rows(self.read(name), user, erased).isEmpty() for name, user in users.items()):
            return None
        return self.versions.write({name: privacy.without_users(self.read(name), user, erased) for name, user in users.items()})

    def superseded(self) -> list[str]:
        """Folders of all versions but the current one, half-written ones included."""
        return self.versions.superseded()


def user_erasure(spark: SparkSession, tables_dir: str, erased: DataFrame, root: str | None = None) -> DataFrame:
    """Erase the users in ``erased`` from the log, the series and the state table, and return the log that is left."""
    tables = UserTables(spark, root or run_dir(spark, "user_tables"))
    tables.publish({name: read_table(spark, tables_dir, name) for name in user_columns()})
    tables.erase(erased)
    return tables.read(VIEW_LOG).select("raw", "log_file", "line_no")


def pseudonymized_log(spark: SparkSession, tables_dir: str, key: bytes, out_dir: str | None = None) -> DataFrame:
    """Write the log with every user id replaced by its pseudonym under ``key``, and return it read back."""
    folder = out_dir or run_dir(spark, "pseudonymized_log")
    lines = view_log(spark, tables_dir).select("raw", "log_file", "line_no")
    privacy.pseudonymized_lines(lines, key).write.mode("errorifexists").parquet(folder)
    return spark.read.schema(lines.schema).parquet(folder)
