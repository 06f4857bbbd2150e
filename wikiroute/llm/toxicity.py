"""Severity of toxic text by cumulative-link ordinal regression on sparse word features.

The model has one weight for each feature and a threshold between each two
grades: the chance of a grade above k is the logistic function of the text's
score less threshold k.  All thresholds share the weights, so every graded
text teaches all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wikiroute.llm.arrays import Words, slices
from wikiroute.llm.groups import written
from wikiroute.sources.tables import read_table

FEATURE_BITS = 20
GRADES = 4

# The most bits kept to tell which documents have a label: 8 MB.
MOST_SLOTS = 1 << 26

# Runs of letters and digits; all bytes beyond ASCII belong to letters.
_LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)], dtype=np.uint8)


def features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of each text, in any case of ASCII letters, as (row, feature) pairs."""
    words = Words.of(text, _LETTERS)
    lowered = words.data.copy()
    lowered[(lowered >= ord("A")) & (lowered <= ord("Z"))] += 32
    words.data = lowered
    return np.repeat(np.arange(len(text)), np.diff(words.first)), (words.hashes() >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass
class SeverityModel:
    """Feature weights (``feature`` sorted) and the thresholds between grades."""

    feature: np.ndarray
    weight: np.ndarray
    thresholds: np.ndarray

    def chances(self, text: pa.Array) -> np.ndarray:
        """For each text, the chances of a severity above grade 0, above grade 1 and so on."""
        row, feature = features(text)
        if len(self.feature):
            at = np.minimum(np.searchsorted(self.feature, feature), len(self.feature) - 1)
            held = self.feature[at] == feature
            pairs = np.unique(row[held] * len(self.feature) + at[held])
            score = np.bincount(pairs // len(self.feature), self.weight[pairs % len(self.feature)], minlength=len(text))
        else:
            score = np.zeros(len(text))
        return _logistic(score[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, times: np.ndarray, steps: int = 1500, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds with the greatest likelihood of the grades, by gradient steps with momentum; row i counts ``times[i]`` times."""
    levels = np.arange(GRADES - 1)
    weight, first, gaps = np.zeros(x.shape[1]), 1.0, np.zeros(GRADES - 2)
    speed = [np.zeros_like(weight), 0.0, np.zeros_like(gaps)]
    above = (grade[:, None] > levels).astype(float)
    share = times[:, None] / times.sum()
    for _ in range(steps):
        # Thresholds ascend: each gap is the exponential of a free value.
        thresholds = first + np.r_[0, np.cumsum(np.exp(gaps))]
        error = (_logistic((x @ weight)[:, None] - thresholds) - above) * share
        down = -error.sum(0)
        slope = [x.T @ error.sum(1) + ridge * weight / times.sum(), down.sum(), np.cumsum(down[:0:-1])[::-1] * np.exp(gaps)]
        speed = [0.9 * s + g for s, g in zip(speed, slope)]
        weight, first, gaps = weight - 2 * speed[0], first - 2 * speed[1], gaps - 0.5 * speed[2]
    return weight, first + np.r_[0, np.cumsum(np.exp(gaps))]


def _slots(ids: DataFrame) -> np.ndarray:
    """One bit for each value of a hash of ``id``, set where a row has it.

    There are at least 16 bits for each row, but no more than ``MOST_SLOTS``
    in all; their number is a power of two.
    """
    slots = min(MOST_SLOTS, 1 << max(15, (16 * ids.count()).bit_length()))
    at = F.pmod(F.xxhash64("id"), F.lit(slots)) + 1
    found = ids.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    held = np.zeros((slots >> 15, 1 << 12), np.uint8)
    for row in found.collect():
        held[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return held.ravel()


def labelled_words(texts: DataFrame, graded: DataFrame) -> DataFrame:
    """The distinct hashed words, ``features``, of each text whose ``id`` is in ``graded``, and of a few others.

    Most texts without a label are told by a hash of their id, so that their
    words need not be sent to a join with the labels.  The more labels there
    are beyond a sixteenth of ``MOST_SLOTS``, the more others stay.
    """
    # Equal ids of different types have different hashes: then all texts stay.
    alike = texts.schema["id"].dataType == graded.schema["id"].dataType
    slots = texts.sparkSession.sparkContext.broadcast(_slots(graded.select("id")) if alike else np.full(1, 255, np.uint8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = slots.value
        for batch in batches:
            at = batch["hash"].to_numpy() & 8 * len(held) - 1
            batch = batch.filter(pa.array(held[at >> 3] >> (at & 7) & 1 == 1))
            for part, text in slices(batch, batch["text"]):
                row, feature = features(text)
                pairs = np.unique(row << FEATURE_BITS | feature)
                edges = np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(text) + 1)).astype(np.int32)
                own = pa.ListArray.from_arrays(pa.array(edges), pa.array((pairs & (1 << FEATURE_BITS) - 1).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["id"], own], ["id", "features"])

    result = T.StructType([texts.schema["id"], T.StructField("features", T.ArrayType(T.IntegerType()))])
    return texts.withColumn("hash", F.xxhash64("id")).mapInArrow(run, result)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> SeverityModel:
    """Fit the model on all labelled documents.

    The labels tell toxic documents from others.  Toxic ones are graded by
    how many different words typical of toxic documents they hold: the
    thirds with few, more and most of them are grades 1, 2 and 3.  Typical
    words are those in far more toxic documents than chance allows; only
    they are features.  Without toxic labels, every text is grade 0.
    """
    graded = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    graded = graded.groupBy(F.col(id_column).alias("id")).agg((F.max(label_column) > 0).alias("toxic"))

    # Joined by their words' numbers, which are much shorter than the texts.
    worded = labelled_words(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), graded)
    found = written(worded.join(graded, "id").select("toxic", "features"), "labelled_words")
    total, toxic = found.agg(F.count("*"), F.count_if("toxic")).first()
    if toxic in (0, total):
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.full(GRADES - 1, -30.0 if toxic else 30.0))
    held = found.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.count_if("toxic").alias("bad"), F.count("*").alias("all"))
    expected = F.col("all") * (toxic / total)
    often = (F.col("bad") >= max(4, 0.005 * toxic)) & (F.col("bad") > 0.8 * F.col("all"))
    typical = np.array(sorted(r.feature for r in held.where(often & (F.col("bad") - expected > 6 * F.sqrt(expected))).select("feature").collect()), np.int64)
    # Texts with the same typical words teach the same: each such set comes once, with its number of texts.
    own = F.array_intersect("features", F.array(*map(F.lit, typical.tolist())).cast("array<int>"))
    sets = found.groupBy("toxic", own.alias("own")).count().orderBy("toxic", "own").toArrow()
    x = np.zeros((len(sets), len(typical)))
    for i, s in enumerate(sets["own"].to_pylist()):
        x[i, np.searchsorted(typical, s)] = 1
    bad, times, size = sets["toxic"].to_numpy().astype(bool), sets["count"].to_numpy(), x.sum(1).astype(int)
    up_to = np.cumsum(np.bincount(size[bad], times[bad]))
    cuts = np.searchsorted(up_to, [(toxic - 1) // 3, 2 * (toxic - 1) // 3], side="right")
    grade = np.where(bad, 1 + (size[:, None] > cuts).sum(1), 0)
    return SeverityModel(typical, *fit_ordinal(x, grade, times))


def score(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """Grade documents: ``document`` (a struct of all columns), ``severity`` (the expected grade), ``grade`` (the likeliest) and ``toxic``.

    ``toxic`` holds where a grade above 0 is likelier than not.  Null and
    empty texts are scored as texts without words.  Every row gets one row.
    """
    result = T.StructType([
        T.StructField("document", docs.schema), T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType()), T.StructField("toxic", T.BooleanType())
    ])
    names = to_arrow_schema(result).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text in slices(batch, batch["text"]):
                above = model.chances(text)
                each = -np.diff(np.c_[np.ones(len(above)), above, np.zeros(len(above))], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part["document"], pa.array(above.sum(1)), pa.array(each.argmax(1).astype(np.int32)), pa.array(above[:, 0] > 0.5)], names=names
                )

    return docs.select(F.struct(*docs.columns).alias("document"), F.col(text_column).alias("text")).mapInArrow(run, result)


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: expected severity, likeliest grade, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return score(docs, model).select("document.doc_id", "severity", "grade", "toxic")
