"""Tables a job owns: partitioned tables replaced per partition, and versioned tables replaced atomically.

Both work on any Hadoop-compatible file system the session can reach, so
the same code runs on a laptop folder or on shared cluster storage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def write_partitioned(
    data: DataFrame,
    path: str,
    partition_column: str,
    cluster_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Write ``data`` partitioned by ``partition_column``, replacing only the partitions it holds.

    Partitions absent from ``data`` are kept, so writing the same input
    twice leaves the same table.  NULL partition values get a partition of
    their own.  Rows are dealt out by the partition column, and adaptive
    execution splits a value that holds a large share of them over many
    tasks and joins small ones; each file is sorted by ``cluster_by``.
    """
    (
        data.hint("rebalance", partition_column)
        .sortWithinPartitions(partition_column, *cluster_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .format(fmt)
        .save(path)
    )


class VersionedTable:
    """A table whose every write is a new version, published by a marker file.

    A version is a folder ``v=<n>`` under ``root`` holding one or more named
    parts.  Writing all parts and only then the marker makes a version
    visible at once: readers see the previous version until the marker
    exists, and a write that dies midway leaves a folder without a marker
    that is never read.  The next write takes a new number, so a failed run
    can simply be run again.  Older versions stay, as a history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[tuple[int, bool]]:
        fs, hroot, jvm = _fs(self.spark, self.root)
        if not fs.exists(hroot):
            return []
        found = []
        for status in fs.listStatus(hroot):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_VERSION_PREFIX):
                number = int(name[len(_VERSION_PREFIX):])
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), _COMMIT_MARKER)
                found.append((number, bool(fs.exists(marker))))
        return sorted(found)

    def _folder(self, version: int) -> str:
        return f"{self.root}/{_VERSION_PREFIX}{version:08d}"

    def current_version(self) -> int | None:
        """Number of the newest published version, or None if there is none."""
        published = [n for n, done in self._versions() if done]
        return published[-1] if published else None

    def superseded(self) -> list[str]:
        """Folders of all versions but the current one."""
        current = self.current_version()
        return [self._folder(n) for n, _ in self._versions() if n != current]

    def read(self, part: str = "data", schema: str | None = None) -> DataFrame | None:
        """Part ``part`` of the newest published version; None before the first write.

        With ``schema``, an empty DataFrame of that schema stands in for a
        table not yet written.
        """
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], schema) if schema else None
        return self.spark.read.parquet(f"{self._folder(version)}/{part}")

    def write(self, parts: dict[str, DataFrame]) -> int:
        """Write ``parts`` as a new version and publish it; returns its number."""
        existing = self._versions()
        version = (existing[-1][0] + 1) if existing else 1
        folder = self._folder(version)
        for name, frame in parts.items():
            frame.write.mode("errorifexists").parquet(f"{folder}/{name}")
        fs, _, jvm = _fs(self.spark, folder)
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{_COMMIT_MARKER}"), False).close()
        return version


class BatchSnapshots:
    """Snapshots of a table written by a streaming ``foreachBatch`` sink, one per micro-batch.

    Snapshot ``n`` is written from batch ``n`` and published by a marker
    file.  A batch replayed after a failure rewrites its own snapshot with
    the same content, so the sink is exactly once; readers take the newest
    published snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = VersionedTable(spark, root)

    def read(self, part: str = "data", before: int | None = None, schema: str | None = None) -> DataFrame | None:
        """Newest published snapshot, or the newest one older than batch ``before``."""
        versions = [n for n, done in self._versions._versions() if done and (before is None or n < before)]
        if not versions:
            return self.spark.createDataFrame([], schema) if schema else None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self._versions._folder(versions[-1])}/{part}")

    def write(self, batch_id: int, parts: dict[str, DataFrame], partition_by: Sequence[str] = ()) -> None:
        """Write and publish the snapshot of batch ``batch_id``, replacing a half-written one."""
        folder = self._versions._folder(batch_id)
        fs, _, jvm = _fs(self.spark, folder)
        marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/{_COMMIT_MARKER}")
        if fs.exists(marker):
            return
        for name, frame in parts.items():
            frame.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/{name}")
        fs.create(marker, True).close()


class ChangelogTable:
    """A keyed table kept up to date by a streaming sink: per-batch changes plus periodic snapshots.

    Batch ``n`` writes only the rows it changes, to ``changes/batch=n`` (a
    replayed batch rewrites its own folder, and a marker publishes it), so a
    micro-batch costs in proportion to its changes, not to the table.
    Every ``compact_every`` batches the newest snapshot and the changes
    after it are folded into a new snapshot.  Reading folds the newest
    snapshot with the published changes after it, keeping each key's row
    from the latest batch that wrote the key.

    With ``partition_by``, some of the keys, files are kept apart by their
    values: a filter on them after :meth:`read` leaves the other files unread.

    With ``merge``, an aggregate function for each column that is no key, a
    batch adds to a key's row instead of replacing it: the rows that batches
    wrote for a key are merged by these functions.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], compact_every: int = 20,
        partition_by: Sequence[str] = (), merge: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self.partition_by = list(partition_by)
        self.merge = merge
        self._snapshots = BatchSnapshots(spark, f"{self.root}/snapshots")

    def _change_folder(self, batch_id: int) -> str:
        return f"{self.root}/changes/batch={batch_id:08d}"

    def _published_changes(self, after: int, upto: int | None = None) -> list[tuple[int, str]]:
        fs, hroot, jvm = _fs(self.spark, f"{self.root}/changes")
        if not fs.exists(hroot):
            return []
        found = []
        for status in fs.listStatus(hroot):
            name = status.getPath().getName()
            if not name.startswith("batch="):
                continue
            n = int(name[len("batch="):])
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), _COMMIT_MARKER)
            if n > after and (upto is None or n <= upto) and fs.exists(marker):
                found.append((n, status.getPath().toString()))
        return sorted(found)

    def _fold(self, schema: str, upto: int | None = None) -> DataFrame:
        versions = [n for n, done in self._snapshots._versions._versions() if done and (upto is None or n <= upto)]
        base_batch = versions[-1] if versions else -1
        parts = []
        if versions:
            parts.append(self._snapshots.read("data", before=base_batch + 1, schema=schema).withColumn("_batch", F.lit(base_batch)))
        for n, path in self._published_changes(base_batch, upto):
            parts.append(self.spark.read.schema(schema).parquet(path).withColumn("_batch", F.lit(n)))
        if not parts:
            return self.spark.createDataFrame([], schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        if self.merge:
            return rows.groupBy(*self.keys).agg(*[merged(c).alias(c) for c, merged in self.merge.items()])
        cols = [c for c in rows.columns if c not in (*self.keys, "_batch")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), "_batch").alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in cols])

    def changes(self, batch_id: int, schema: str) -> DataFrame:
        """The rows that batch ``batch_id`` wrote."""
        return self.spark.read.schema(schema).parquet(self._change_folder(batch_id))

    def write(self, batch_id: int, changes: DataFrame) -> None:
        """Publish the changed rows of batch ``batch_id``; compact on every ``compact_every``-th batch."""
        folder = self._change_folder(batch_id)
        fs, _, jvm = _fs(self.spark, folder)
        marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/{_COMMIT_MARKER}")
        if not fs.exists(marker):
            changes.write.mode("overwrite").partitionBy(*self.partition_by).parquet(folder)
            fs.create(marker, True).close()
        if batch_id > 0 and batch_id % self.compact_every == 0:
            schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in changes.schema.fields)
            table = self._fold(schema, upto=batch_id)
            if self.partition_by:
                table = table.hint("rebalance", *self.partition_by)
            self._snapshots.write(batch_id, {"data": table}, self.partition_by)

    def read(self, schema: str) -> DataFrame:
        """The current table: each key's row from the latest batch that changed it, or merged from all batches."""
        return self._fold(schema)
