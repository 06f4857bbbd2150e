"""Command-line batch job: log text files in, visit report CSV out.

Run locally::

    python -m wikiroute.plans.log_to_csv -i logs/ -o report/ --local

or on a cluster through ``spark-submit``, which supplies the session
settings, with the package shipped to the executors::

    spark-submit --master yarn --py-files wikiroute.zip wikiroute/plans/log_to_csv.py -i hdfs:///logs -o hdfs:///report

The report has the header ``user_id,is_same_article,is_same_wiki``, rows
sorted by user id across the output files taken in name order, and at most
``--partitions`` (default 50) part files; the output folder is replaced.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from wikiroute.operators import events as ev
from wikiroute.operators import profiles as pr
from wikiroute.sources.text import read_text_log

REPORT_SCHEMA = "user_id STRING, is_same_article BOOLEAN, is_same_wiki BOOLEAN"
# Stand-in for an unquoted empty field when reading a report back; a quoted
# empty field stays the empty user id.
_UNQUOTED_EMPTY = "\u0000"

log = logging.getLogger(__name__)


def write_sorted_csv(data: DataFrame, path: str, sort_column: str, partitions: int = 50) -> None:
    """Write ``data`` as headed CSV sorted by ``sort_column`` across at most ``partitions`` files.

    Range partitioning puts lower keys in lower-numbered partitions, and
    part files are named by partition number, so reading the files in name
    order gives the rows in key order.  Leading and trailing spaces are
    written as they are, and ``''`` as a quoted empty field.
    """
    (
        data.repartitionByRange(partitions, sort_column)
        .sortWithinPartitions(sort_column)
        .write.mode("overwrite")
        .option("header", "true")
        .option("sep", ",")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report folder back with its schema."""
    return (
        spark.read.schema(REPORT_SCHEMA)
        .option("header", "true")
        .option("nullValue", _UNQUOTED_EMPTY)
        .csv(path)
    )


def run(spark: SparkSession, input_path: str, output_path: str, partitions: int = 50) -> None:
    """Read every line of every file under ``input_path``, build the visit report, write it to ``output_path``."""
    log.info("reading %s", input_path)
    lines = read_text_log(spark, input_path)
    report = pr.returning_profiles(ev.complete_events(ev.parse_events(lines))).select(
        "user_id", "is_same_article", "is_same_wiki"
    )
    log.info("writing %s", output_path)
    write_sorted_csv(report, output_path, "user_id", partitions)


def log_to_csv_report(spark: SparkSession, input_path: str, output_path: str, partitions: int = 50) -> DataFrame:
    """Run the job and return the written report read back."""
    run(spark, input_path, output_path, partitions)
    return read_report_csv(spark, output_path)


def parse_arguments(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Build the visit report from log text files and write it as CSV.")
    parser.add_argument("-i", "--input", required=True, help="folder (or glob) of log text files")
    parser.add_argument("-o", "--output", required=True, help="output folder; replaced")
    parser.add_argument("-p", "--partitions", type=int, default=50, help="most output files")
    parser.add_argument("-l", "--local", action="store_true", help="run on a local Spark using all cores")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_arguments(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(message)s")
    builder = SparkSession.builder.appName("visit-report")
    if args.local:
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    try:
        run(spark, args.input, args.output, args.partitions)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
