"""Near-duplicate vectors within a label, by cross-polytope hashing.

A hash is the nearest vertex of the cross-polytope (the largest component
and its sign) after a fast pseudo-random rotation.  Each vector also visits
the buckets of its next nearest vertices.  The number of tables follows from
the wanted recall, and every pair that meets is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from wikiroute.llm.arrays import mixed
from wikiroute.llm.groups import components, dealt, forest, whole_groups, written
from wikiroute.llm.vectors import matrix, rotated, usable, width
from wikiroute.sources.tables import read_table

PROBES = 3
# Chance to miss a pair exactly at the threshold.
MISS = 1e-5
# Vectors that a bucket holds on average, when they are spread evenly.
BUCKET = 512
BLOCK = 512


def vertices(rows: np.ndarray, table: int, functions: int) -> np.ndarray:
    """The ``PROBES`` nearest cross-polytope vertices of each row, for each hash function of a table: (row, function, probe)."""
    out = []
    for k in range(functions):
        turned = rotated(rows, 1 + table * functions + k)
        best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, : min(PROBES, rows.shape[1])]
        out.append(2 * best + (np.take_along_axis(turned, best, 1) > 0))
    return np.stack(out, axis=1).astype(np.int16)


def visits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the home bucket of each row of ``a`` is among those that the row of ``b`` visits."""
    return (a[:, :, :1] == b).any(2).all(1)


def plan_tables(dims: int, functions: int, least: float) -> int:
    """Tables needed to miss a pair of cosine ``least`` with a chance of at most ``MISS``, from simulated pairs."""
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 20_000, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    x, y = vertices(a, 0, functions), vertices(least * a + np.sqrt(max(0.0, 1 - least * least)) * b, 0, functions)
    chance = min(1 - 1e-4, float((visits(x, y) | visits(y, x)).mean()))
    return max(1, ceil(log(MISS) / log(1 - chance))) if chance else 1


def _directions(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _members(dims: int, tables: int, functions: int, kind: type):
    """Each vector in its own bucket and those it visits, in every table, with all its hashes.

    Vectors travel as they came, in components of ``kind``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], dims)
            unit = _directions(rows)
            hashes = np.stack([vertices(unit, t, functions) for t in range(tables)], axis=1)
            carried = [batch["node"], batch["copies"], pa.array([x.tobytes() for x in rows.astype(kind)], pa.binary()), pa.array([x.tobytes() for x in hashes], pa.binary())]
            label = mixed(batch["label"].to_numpy().astype(np.int64).view(np.uint64))
            for t in range(tables):
                for choice in product(range(hashes.shape[3]), repeat=functions):
                    bucket = mixed(label + np.uint64(t))
                    for k, probe in enumerate(choice):
                        bucket = mixed(bucket ^ hashes[:, t, k, probe].astype(np.uint64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket.view(np.int64)), pa.array(np.full(len(rows), t)), pa.array(np.full(len(rows), not any(choice))), *carried],
                        ["bucket", "table", "home", "node", "copies", "vector", "hashes"],
                    )

    return run


def _links(dims: int, tables: int, functions: int, kind: type, least: float):
    """Verified links of each bucket: spanning forests (a, b), and the copies linked to each vector (a, links).

    A pair can meet in several buckets.  It counts in the first table where
    it meets, and there in the home bucket of the smaller node if the other
    one visits that, else in the home bucket of the larger.
    """

    def counted(node, table, home, hashes, a, b):
        first = np.ones(len(a), bool)
        x, y = hashes[a], hashes[b]
        for t in range(tables):
            later = table[a] > t
            first[later] &= ~(visits(x[later, t], y[later, t]) | visits(y[later, t], x[later, t]))
        here = np.arange(len(a)), table[a]
        both, smaller = home[a] & home[b], np.where(home[a], node[a] < node[b], node[b] < node[a])
        back = np.where(home[a], visits(y[here], x[here]), visits(x[here], y[here]))
        return first & (both | smaller | ~back)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, edges in whole_groups(batches):
            node, copies, table, own = (group[c].to_numpy() for c in ("node", "copies", "table", "own"))
            home, crossing = group["home"].to_numpy(), group["low"].to_numpy() != group["high"].to_numpy()
            unit = _directions(np.frombuffer(b"".join(group["vector"].to_pylist()), kind).reshape(-1, dims).astype(np.float64))
            hashes = np.frombuffer(b"".join(group["hashes"].to_pylist()), np.int16).reshape(len(node), tables, functions, -1)
            links = np.zeros(len(node), np.int64)
            for start, stop in zip(edges[:-1], edges[1:]):
                for top in range(start, stop, BLOCK):
                    a, b = np.nonzero(unit[top: min(top + BLOCK, stop)] @ unit[top:stop].T >= least)
                    a, b = a + top, b + top
                    real = (a < b) & (home[a] | home[b]) & (~crossing[a] | (own[a] != own[b]))
                    a, b = a[real], b[real]
                    if len(a):
                        x, y = forest(node[a], node[b])
                        yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.nulls(len(x), pa.int64())], ["a", "b", "links"])
                        once = counted(node, table, home, hashes, a, b)
                        np.add.at(links, a[once], copies[b[once]])
                        np.add.at(links, b[once], copies[a[once]])
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.nulls(int(some.sum()), pa.int64()), pa.array(links[some])], ["a", "b", "links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", least: float = 0.98) -> DataFrame:
    """Group vectors of one label whose cosine is at least ``least``, directly or through others.

    Returns ``id``, ``n_links`` (other rows linked directly), ``component``
    (the least id that can be reached, the row's own included), one row for
    each input row.  Rows whose label is null, or whose vector is null, zero
    or holds null or non-finite components, link with nothing.  Shorter
    vectors count as filled up with zeros.  Equal vectors of a label are
    compared once and link with one another; repeated rows are such copies.
    Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector"))
    takes_part = usable("vector") & F.col("label").isNotNull()
    rows = written(rows.select("id", "label", "vector", F.when(takes_part, F.xxhash64("label", "vector")).alias("node")), "vectors")
    distinct = written(rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.first("label").alias("label"), F.first("vector").alias("vector")), "distinct_vectors")
    dims, n = width(distinct, "vector"), distinct.count()
    functions = max(1, round(log(max(1, n) / BUCKET) / log(2 * dims))) if dims > 1 else 1
    tables = plan_tables(dims, functions, least)
    kind = np.float32 if distinct.schema["vector"].dataType.elementType == FloatType() else np.float64
    members = distinct.select("node", "copies", "label", "vector").mapInArrow(
        _members(dims, tables, functions, kind), "bucket long, table long, home boolean, node long, copies long, vector binary, hashes binary"
    )
    links = written(dealt(members, "node").mapInArrow(_links(dims, tables, functions, kind, least), "a long, b long, links long"), "vector_links")
    linked = links.where("links is not null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = distinct.select("node", "copies", "least").join(linked, "node", "left").join(components(links.where("links is null").select("a", "b")), "node", "left")
    known = known.withColumn("root", F.coalesce("component", "node")).drop("component")
    known = known.join(known.groupBy("root").agg(F.min("least").alias("component")), "root")
    return rows.select("id", "node").join(known, "node", "left").select(
        "id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its direct links at cosine 0.98, the least id of its group, and whether it is that one."""
    found = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))
