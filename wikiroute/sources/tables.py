"""Parquet tables of a data folder, and the shared folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The tables this library reads.
VIEW_LOG = "view_log"
USER_SERIES = "user_series"
PROFILE_STATE = "profile_state"
WIKIS = "wikis"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session
    without it gets a fresh folder of its own (a single machine shares its
    disk); a cluster session without it is an error, since a machine-local
    folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="wikiroute-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/wikiroute/{job}/{uuid.uuid4().hex}"


def stored(data: DataFrame, job: str) -> DataFrame:
    """``data`` written to a new folder of ``job`` and read back.

    For jobs that go on from their own results many times: unlike a
    checkpoint, a table does not carry the size estimates of all that led to
    it, which joins multiply from round to round.  What was shuffled on the
    way is no longer needed; Spark deletes it once the driver has collected
    its garbage, which a driver with little to do would put off.
    """
    folder = run_dir(data.sparkSession, job)
    data.write.parquet(folder)
    data.sparkSession.sparkContext._jvm.System.gc()
    return data.sparkSession.read.schema(data.schema).parquet(folder)


class Latest:
    """The newest of a job's results, each computed from the one before, which is deleted when the next is complete."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self._folder = run_dir(spark, job)
        self._number = 0

    def _path(self):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{self._number}")

    def write(self, data: DataFrame) -> DataFrame:
        """``data`` written and read back; it may read the result before."""
        before = self._path() if self._number else None
        self._number += 1
        data.write.parquet(self._path().toString())
        if before:
            before.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(before, True)
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(data.schema).parquet(self._path().toString())
