"""Comparing the members of buckets pair by pair, and joining linked pairs into components.

Buckets may be of any size.  Large ones are cut into chunks whose pairs are
compared by different tasks, and a task puts out no more links than it has
members: a spanning forest of those it found.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiroute.llm.arrays import ranges
from wikiroute.sources.tables import run_dir

CHUNK = 4096
PAIRS = 1 << 21


def written(data: DataFrame, name: str) -> DataFrame:
    """``data`` as a table in the cluster's shared folder, so that it is computed once and outlives lost executors."""
    folder = f"{run_dir(data.sparkSession, name)}/{uuid.uuid4().hex}"
    data.write.option("compression", "zstd").parquet(folder)
    return data.sparkSession.read.schema(data.schema).parquet(folder)


def dealt(members: DataFrame, spread: str, chunk: int = CHUNK) -> DataFrame:
    """Deal the rows of ``bucket`` out so that every two of them meet in one task, in groups of two chunks at most.

    Adds ``low``, ``high`` and ``own``: a group is one (bucket, low, high),
    and ``own`` is the row's chunk.  Rows are spread over chunks by the
    column ``spread``.  Partitions come sorted by group.
    """
    large = members.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > chunk)
    chunks = F.coalesce(F.ceil(F.col("size") / chunk), F.lit(1))
    return (
        members.join(large, "bucket", "left")
        .withColumn("own", F.pmod(F.xxhash64(spread), chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .drop("size", "other")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    )


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into tables that end where a group ends, each with its groups' offsets."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        edges = _edges(table)
        if len(edges) > 2:
            yield table.slice(0, edges[-2]).combine_chunks(), edges[:-1]
            table = table.slice(edges[-2])
        rest = table
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), _edges(rest)


def _edges(table: pa.Table) -> np.ndarray:
    change = np.zeros(max(0, table.num_rows - 1), dtype=bool)
    for name in ("bucket", "low", "high"):
        values = table[name].to_numpy()
        change |= values[1:] != values[:-1]
    return np.r_[0, np.flatnonzero(change) + 1, table.num_rows]


def pairs(table: pa.Table, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two rows that a group is there to compare, as index arrays of bounded length.

    Rows of one chunk meet in the group (low = high = own) only.
    """
    own, crossing = table["own"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()
    partners = np.repeat(edges[1:], np.diff(edges)) - np.arange(table.num_rows) - 1
    total = np.cumsum(partners)
    start = 0
    while start < table.num_rows:
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS, side="right")))
        first = np.arange(start, stop)
        a = np.repeat(first, partners[start:stop])
        b = ranges(first + 1, partners[start:stop])
        if len(a):
            apart = ~crossing[a] | (own[a] != own[b])
            yield (a, b) if apart.all() else (a[apart], b[apart])
        start = stop


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, least node of its component) that connect the same nodes as the links ``a[i] - b[i]``."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    parent = np.arange(len(nodes))
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        if (low == high).all():
            inner = np.flatnonzero(parent != np.arange(len(nodes)))
            return nodes[inner], nodes[parent[inner]]
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest(batch["a"].to_numpy(), batch["b"].to_numpy())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The connected components of the links ``a - b`` (long values): one row (``node``, ``component``) per linked node.

    ``component`` is the least node of the component.  Each round links all
    larger neighbours of a node to its least neighbour, then the smaller
    ones likewise, until every component is a star; the number of rounds
    grows with the logarithm of the number of nodes.
    """
    def directed(data: DataFrame) -> DataFrame:
        return data.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(data: DataFrame) -> tuple:
        return tuple(data.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = written(directed(links.select("a", "b").mapInArrow(_forests, "a long, b long")), "links")
    seen = state(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = directed(both.join(least, "a").where("b > a").select("b", F.col("least").alias("a")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a")
        links = written(directed(joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")), "links")
        before, seen = seen, state(links)
        if seen == before:
            break
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
