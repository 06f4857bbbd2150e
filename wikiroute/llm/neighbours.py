"""Nearest neighbours of a query set by several Hilbert orderings of projected vectors.

Each ordering sees the vectors under another rotation and shift, so two near
vectors that one curve separates lie close on another.  Spark range-partitions
the rows by curve position; each query takes the rows in a window around it,
and the windows' best give a distance within which all true neighbours lie.
In spaces with many equally important dimensions a window of any fair size
misses some, so a second pass holds the query set against blocks of the rows,
leaving out blocks that lie beyond that distance, and makes the answer exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiroute.llm.curves import hilbert_keys
from wikiroute.llm.groups import written
from wikiroute.llm.vectors import matrix, rotated, usable, width
from wikiroute.sources.tables import read_table

CURVES = 4
CURVE_DIMS, CURVE_BITS = 7, 9
WINDOW = 64
BLOCK = 4096
QUERY_BLOCK = 4096
# Rows that one task holds against a part of the queries, about.
SHARE = 1 << 20


def _keys(rows: np.ndarray, curve: int, scale: float) -> np.ndarray:
    """Positions on one curve: some dimensions of a rotation, shifted, on a grid over three standard deviations."""
    some = rotated(rows, 100 + curve)[:, :CURVE_DIMS] / (3 * scale) + np.random.default_rng(curve).uniform(-0.25, 0.25)
    return hilbert_keys(np.clip((some + 1.25) / 2.5 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS)


def _on_curves(dims: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], dims)
            for curve in range(CURVES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), curve)), pa.array(_keys(rows, curve, scale)), batch["id"], batch["asks"], batch["vector"]],
                    ["curve", "key", "id", "asks", "vector"],
                )

    return run


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a - b).sum(axis=-1))


def _found(query: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest of each query among the given candidates, ties to the smaller id."""
    order = np.lexsort([ids, distance, query])
    query, ids, distance = query[order], ids[order], distance[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return pa.RecordBatch.from_arrays([pa.array(x[rank < k]) for x in (query, ids, distance)], ["query", "id", "distance"])


def _curve_windows(dims: int, k: int):
    """Each query against the rows up to ``WINDOW`` places away on its curve, within the partition."""

    def search(table: pa.Table, start: int, stop: int) -> Iterator[pa.RecordBatch]:
        ids, curve = table["id"].to_numpy(), table["curve"].to_numpy()
        at = start + np.flatnonzero(table["asks"].to_numpy()[start:stop])
        if not len(at):
            return
        rows = matrix(table["vector"].combine_chunks(), dims)
        for part in np.array_split(at, 1 + len(at) // 1024):
            near = part[:, None] + np.arange(-WINDOW, WINDOW + 1)
            real = (near >= 0) & (near < len(ids))
            near = np.clip(near, 0, len(ids) - 1)
            real &= (curve[near] == curve[part][:, None]) & (ids[near] != ids[part][:, None])
            distance = _distances(rows[part][:, None], rows[near])
            yield _found(np.broadcast_to(ids[part][:, None], near.shape)[real], ids[near][real], distance[real], k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            ready = held.num_rows - WINDOW
            if ready > done:
                yield from search(held, done, ready)
                cut = max(0, ready - WINDOW)
                held, done = held.slice(cut), ready - cut
        if held is not None:
            yield from search(held, done, held.num_rows)

    return run


def _blocks(dims: int):
    """Rows in curve order as blocks of ids and vectors, with the centre and radius of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                rows = matrix(part["vector"], dims)
                centre = rows.mean(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["id"].to_numpy().tobytes()]), pa.array([rows.tobytes()]), pa.array([centre.tobytes()]), pa.array([float(_distances(rows, centre).max())])],
                    ["ids", "rows", "centre", "radius"],
                )

    return run


def _against_blocks(dims: int, k: int):
    """All rows of each block within the distance that the curves found for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch[c][row] for c in batch.schema.names}
                ids, rows = np.frombuffer(one["ids"].as_py(), np.int64), np.frombuffer(one["rows"].as_py(), np.float64).reshape(-1, dims)
                query, vector, _, bound = one["queries"].values.flatten()[:4]
                query, vector, bound = query.to_numpy(), matrix(vector, dims), bound.to_numpy() * (1 + 1e-12)
                reached = _distances(vector, np.frombuffer(one["centre"].as_py(), np.float64)) - one["radius"].as_py() <= bound * (1 + 1e-9) + 1e-9
                query, vector, bound = query[reached], vector[reached], bound[reached]
                for start in range(0, len(query), 512):
                    q, v, most = query[start: start + 512], vector[start: start + 512], bound[start: start + 512]
                    size = np.square(v).sum(1)[:, None] + np.square(rows).sum(1)
                    a, b = np.nonzero(size - 2 * v @ rows.T <= np.square(most)[:, None] + 1e-9 * size)
                    for some in np.array_split(np.arange(len(a)), 1 + len(a) // 65536):
                        distance = _distances(v[a[some]], rows[b[some]])
                        real = (distance <= most[a[some]]) & (q[a[some]] != ids[b[some]])
                        yield _found(q[a[some]][real], ids[b[some]][real], distance[real], k)

    return run


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "id")
    return found.groupBy("query", "id").agg(F.min("distance").alias("distance")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, asks: Column, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 10, exact: bool = True) -> DataFrame:
    """The ``k`` rows nearest to each row for which ``asks`` holds, by Euclidean distance.

    Returns ``query``, ``rank`` (from 1), ``id`` and ``distance``; ties go to
    the smaller id, and a query with fewer than ``k`` other rows gets all of
    them.  Rows with a null id, or whose vector is null, zero or holds null
    or non-finite components, take no part.  Shorter vectors count as filled
    up with zeros.  Rows are known by their id: of rows that share one,
    the one with the least vector counts.  With ``exact`` off, the answer
    is the best of the curve windows alone.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(usable("vector") & F.col("id").isNotNull()).groupBy("id").agg(F.max("asks").alias("asks"), F.min("vector").alias("vector"))
    rows = written(rows, "searched_vectors")
    dims = width(rows, "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    scale = float(np.sqrt((rows.agg(F.avg(square)).first()[0] or 1.0) / dims))
    placed = written(rows.mapInArrow(_on_curves(dims, scale), "curve long, key long, id long, asks boolean, vector array<double>"), "curve_positions")
    ordered = placed.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
    near = written(ordered.mapInArrow(_curve_windows(dims, k), "query long, id long, distance double"), "curve_neighbours")
    if not exact:
        return _nearest(near, k).select("query", "rank", "id", "distance")

    # The distance of the k-th neighbour found so far; without k of them, no bound.
    bound = _nearest(near, k).groupBy("query").agg(F.when(F.count("*") == k, F.max("distance")).alias("bound"))
    queries = rows.where("asks").join(bound, F.col("id") == F.col("query"), "left")
    count = rows.where("asks").count()
    queries = queries.select(F.pmod(F.xxhash64("id"), F.lit(1 + count // QUERY_BLOCK)).alias("part"), F.struct("id", "vector", "asks", F.coalesce("bound", F.lit(float("inf"))).alias("bound")).alias("q"))
    # Each part of the queries is copied to so many tasks that none of them gets more than its share of the rows.
    last_share = F.lit(rows.count() // SHARE).cast("long")
    queries = queries.groupBy("part").agg(F.collect_list("q").alias("queries")).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), last_share)))
    blocks = placed.where("curve = 0").select("id", "key", "vector").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    blocks = blocks.mapInArrow(_blocks(dims), "ids binary, rows binary, centre binary, radius double")
    blocks = blocks.withColumn("share", F.pmod(F.xxhash64("ids"), last_share + 1)).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count // QUERY_BLOCK).cast("long"))))
    checked = blocks.join(queries, ["part", "share"]).drop("part", "share").mapInArrow(_against_blocks(dims, k), near.schema)
    return _nearest(near.unionByName(checked), k).select("query", "rank", "id", "distance")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    found = nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
