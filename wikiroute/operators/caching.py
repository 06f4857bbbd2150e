"""How many of each edge host's requests a cache of the articles requested last would have answered.

The content of such a cache depends only on the articles requested last, so
a host's history can be cut into segments that are replayed side by side:
each starts with a cache filled from the last requests of the segments
before it.
"""

from __future__ import annotations

from collections import Counter, OrderedDict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiroute.operators.ordered import time_bucket
from wikiroute.sources.tables import stored

CACHE_SIZES = (100, 1_000, 10_000)
# Far above the largest cache, so that filling caches costs little beside the replay.
SEGMENT_REQUESTS = 1_000_000
ORDER = ["timestamp", "log_file", "line_no"]
ARTICLE = ["wiki_id", "article_id"]


class ArticleCache(OrderedDict):
    """The ``size`` different articles requested last, latest at the end."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def request(self, article: tuple[str, str]) -> bool:
        """Whether ``article`` was in the cache, where it is the latest from now on."""
        hit = article in self
        self[article] = None
        self.move_to_end(article)
        if len(self) > self.size:
            self.popitem(last=False)
        return hit


def _contents(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The cache of each host as each segment but the first finds it, oldest article first.

    Takes the last requests of each segment's articles, in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = segment = cache = None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("edge", "segment", *ARTICLE))):
                if row[0] != edge:
                    cache = ArticleCache(size)
                elif row[1] != segment:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([edge] * len(cache)), pa.array([row[1]] * len(cache), pa.int64()), pa.array(range(len(cache)), pa.int64()), *map(pa.array, zip(*cache))],
                        ["edge", "segment", "place", *ARTICLE],
                    )
                edge, segment = row[:2]
                cache.request(row[2:])

    return run


def _replayed(sizes: Sequence[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Requests and hits per host and cache size; rows with a ``place`` only fill the caches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, caches = None, []
        for batch in batches:
            requests, hits = Counter(), Counter()
            for edge, segment, place, *article in zip(*(batch[c].to_pylist() for c in ("edge", "segment", "place", *ARTICLE))):
                if (edge, segment) != current:
                    current, caches = (edge, segment), [ArticleCache(size) for size in sizes]
                article = tuple(article)
                requests[edge] += place is None
                for cache in caches:
                    if cache.request(article) and place is None:
                        hits[edge, cache.size] += 1
            rows = [(edge, size, n, hits[edge, size]) for edge, n in requests.items() if n for size in sizes]
            if rows:
                kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["edge", "cache_size", "requests", "hits"])

    return run


def segmented(requests: DataFrame, segment_requests: int) -> DataFrame:
    """``requests`` with the ``segment`` of their host's history: whole minutes, about ``segment_requests`` in each."""
    rows = requests.withColumn("minute", time_bucket("timestamp", 60))
    before = Window.partitionBy("edge").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("edge", "minute").agg(F.count("*").alias("n"))
    segment = F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / segment_requests)
    return rows.join(minutes.select("edge", "minute", segment.alias("segment")), ["edge", "minute"]).drop("minute")


def edge_cache_hit_rates(timed_views: DataFrame, sizes: Sequence[int] = CACHE_SIZES, segment_requests: int = SEGMENT_REQUESTS) -> DataFrame:
    """Per edge host and cache size: its requests, and how many found their article in the cache.

    ``timed_views`` holds ``log_file``, ``line_no``, ``timestamp``,
    ``wiki_id`` and ``article_id``.  Copies of one line of one file are one
    request.  Each host, named in the file's path, has one cache for each size, empty at
    first; lines of files that name no host are left out.  What a task
    holds is bounded by the cache sizes, however busy the host.
    """
    edge = F.nullif(F.regexp_extract("log_file", r"edge-\d+", 0), F.lit(""))
    requests = timed_views.select(edge.alias("edge"), *ORDER, *ARTICLE).where("edge is not null").distinct()
    requests = stored(segmented(stored(requests, "edge_requests"), segment_requests), "edge_segments")

    newest = Window.partitionBy("edge", "segment").orderBy(F.desc("used"))
    used = requests.groupBy("edge", "segment", *ARTICLE).agg(F.max(F.struct(*ORDER)).alias("used"))
    last = used.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= max(sizes))
    found = last.repartition("edge").sortWithinPartitions("edge", "segment", "used").select("edge", "segment", *ARTICLE)
    contents = found.mapInArrow(_contents(max(sizes)), "edge string, segment long, place long, wiki_id string, article_id string")

    steps = requests.unionByName(contents, allowMissingColumns=True).repartition("edge", "segment")
    steps = steps.sortWithinPartitions("edge", "segment", F.asc_nulls_last("place"), *ORDER)
    counts = steps.select("edge", "segment", "place", *ARTICLE).mapInArrow(_replayed(sizes), "edge string, cache_size int, requests long, hits long")
    totals = counts.groupBy("edge", "cache_size").agg(F.sum("requests").alias("requests"), F.sum("hits").alias("hits"))
    return totals.withColumn("hit_rate", F.col("hits") / F.col("requests"))
