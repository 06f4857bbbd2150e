"""Choosing documents that read like a target text, by importance resampling.

Two generative models, one of the target text and one of all documents, give
hashed word n-grams their probabilities.  A document's weight is the ratio of
its probabilities under both.  Adding Gumbel noise to the log weights and
taking the largest draws documents without replacement, in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroute.llm.arrays import Words, mixed, slices
from wikiroute.llm.groups import written
from wikiroute.sources.tables import read_table

BUCKETS = 10_000
# Labelled documents that stand for the target text, at most.
TARGET_ROWS = 20_000
BINS = 1024

# Letters and digits are one class and all other marks another, so that marks are words of their own.
_MARKS = np.array([0 if b in (0x20, *range(0x09, 0x0E)) else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], dtype=np.uint8)


def ngrams(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words and pairs of neighbouring words of each text as (row, bucket) pairs."""
    words = Words.of(text, _MARKS)
    row, hashes = np.repeat(np.arange(len(text)), np.diff(words.first)), words.hashes()
    inside = row[1:] == row[:-1]
    pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])[inside]
    return np.r_[row, row[1:][inside]], (np.r_[hashes, pairs] % np.uint64(BUCKETS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS))
    for batch in batches:
        for part, text in slices(batch, batch["text"]):
            row, bucket = ngrams(text)
            target = part["target"].to_numpy(zero_copy_only=False).astype(float)
            total += np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket, target[row], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *[pa.array(x.astype(np.int64)) for x in total]], ["bucket", "all_texts", "target"])


def log_ratios(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """For each n-gram bucket, the log of its probability in the target text over that in all documents."""
    flagged = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(target_ids.select("id", F.lit(True).alias("target"))), "id", "left")
    counts = flagged.select("text", F.coalesce("target", F.lit(False)).alias("target")).mapInArrow(_counts, "bucket long, all_texts long, target long")
    found = np.ones((2, BUCKETS))
    for bucket, every, target in counts.groupBy("bucket").agg(F.sum("all_texts"), F.sum("target")).collect():
        found[:, bucket] += every, target
    share = found / found.sum(1, keepdims=True)
    return np.log(share[1] / share[0])


def kth_largest(data: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column, exactly, by counting ever finer bins."""
    low, high = data.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        step = (high - low) / BINS
        inside = data.where(F.col(column).between(low, high))
        bins = inside.groupBy(F.least(F.floor((F.col(column) - low) / step), F.lit(BINS - 1)).alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r.bin):
            if k <= row.n:
                if (row.low, row.high) == (low, high):
                    return high
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def resample(docs: DataFrame, target_ids: DataFrame, share: float, id_column: str = "doc_id", text_column: str = "text", seed: int = 0) -> DataFrame:
    """Draw a share of the documents, in proportion to how much they read like those in ``target_ids``.

    ``target_ids`` (column ``id``) must be small enough to send to every task.
    Returns ``id``, ``log_weight`` and ``selected`` for each row.  The draw
    depends on ids and ``seed`` alone and can be repeated.  The share is one
    of all texts with words; a text without any, null ones included, reads
    like nothing: its weight is null and it is never selected.  Texts of any
    length are weighed whole.  Repeated rows share their fate, and rows that
    tie at the cut are all selected.
    """
    ratios = log_ratios(docs, target_ids, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text in slices(batch, batch["text"]):
                row, bucket = ngrams(text)
                weight = np.bincount(row, ratios[bucket], minlength=len(text)).astype(float)
                wordless = np.bincount(row, minlength=len(text)) == 0
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(weight, mask=wordless)], ["id", "log_weight"])

    weights = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, "id long, log_weight double")
    weights = written(weights.withColumn("drawn", F.col("log_weight") + _gumbel(F.xxhash64("id", F.lit(seed)))), "importance_weights")
    count = round(share * weights.where("drawn is not null").count())
    cut = kth_largest(weights, "drawn", count) if count else None
    return weights.select("id", "log_weight", F.coalesce(F.col("drawn") >= F.lit(cut), F.lit(False)).alias("selected"))


def _gumbel(hashed: Column) -> Column:
    """Standard Gumbel noise from 52 bits of a hash."""
    uniform = (F.shiftrightunsigned(hashed, 12).cast("double") + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log weight against text labelled good, and whether it is drawn.

    As large a share is drawn as is good among the labelled documents.
    """
    labels = read_table(spark, tables_dir, "labels").where("quality is not null and doc_id is not null")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    good = labels.where("quality = 1").select(F.col("doc_id").alias("id")).distinct().orderBy(F.xxhash64("id")).limit(TARGET_ROWS)
    found = resample(read_table(spark, tables_dir, "documents"), good, share)
    return found.select(F.col("id").alias("doc_id"), "log_weight", "selected")
