"""Headed CSV folders with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schema of a user value series written as CSV.
SERIES_SCHEMA = "user STRING, value INT, time INT"

# Stand-in the CSV parser puts for an unquoted empty field.  Spark turns it
# into NULL, while a quoted empty field stays ''; with the default ('') both
# would become NULL.
_UNQUOTED_EMPTY = "\u0000"


def read_csv_folder(spark: SparkSession, path: str, schema: str = SERIES_SCHEMA) -> DataFrame:
    """Read a folder of headed, comma-separated files with ``schema``, never inferring it.

    An unquoted empty field reads as NULL and a quoted empty field as ``''``,
    so the two stay distinct.  Header lines of every file are skipped.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", ",")
        .option("mode", "FAILFAST")
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .csv(path)
    )


def write_csv_folder(data: DataFrame, path: str, partitions: int = 50) -> None:
    """Write ``data`` as headed CSV into ``path``, replacing what it held.

    At most ``partitions`` files are written.  The input is shuffled into
    them rather than coalesced, so the work before the write keeps its full
    parallelism.
    ``''`` is written as a quoted empty field and NULL as nothing, so a
    read with :func:`read_csv_folder` returns the same rows.
    """
    (
        data.repartition(partitions)
        .write.mode("overwrite")
        .option("header", "true")
        .option("sep", ",")
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
