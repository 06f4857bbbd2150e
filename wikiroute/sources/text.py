"""Plain-text log files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_log(spark: SparkSession, path: str, column: str = "raw") -> DataFrame:
    """Read every file under ``path`` as one row per line in column ``column``.

    Lines split at LF, CR LF and lone CR; the line ending is dropped and
    everything else is kept byte for byte, empty lines included.  There is
    no header or comment handling.  Compressed files (``.gz`` and so on)
    are decompressed by Spark's codecs.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("wholetext", "false")
        .text(path)
        .withColumnRenamed("value", column)
    )


def write_text_lines(lines: DataFrame, path: str, column: str = "raw", files: int | None = None) -> None:
    """Write one column as LF-terminated text lines under ``path``, replacing it."""
    out = lines.select(column)
    if files is not None:
        out = out.repartition(files)
    out.write.mode("overwrite").option("lineSep", "\n").text(path)
