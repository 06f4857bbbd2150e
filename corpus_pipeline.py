"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns
documents again, with the same columns; the last returns the pieces of the
packed sequences.  ``run`` writes every stage's result to the cluster's
shared folder, so that a later failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroute.llm import packing, personal_data, repeats, simhash, toxicity
from wikiroute.llm.groups import written
from wikiroute.sources.tables import read_table

SHINGLE_WORDS, DISTANCE = 4, 4
PASSAGE_WORDS = 35


def _with_text(found: DataFrame, columns: list[str], text) -> DataFrame:
    """The documents of the struct ``document`` with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the severity model does not call toxic."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).where("not toxic").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of least id of each group of near duplicates.

    Of rows that share an id, one stays.  Documents without an id cannot be
    named as copies, and stay.
    """
    found = written(simhash.near_duplicates(docs, shingle=SHINGLE_WORDS, distance=DISTANCE), "near_duplicates")
    copies = found.where("component <> id").select(F.col("id").alias("doc_id")).distinct()
    repeated = found.where("id is not null").groupBy(F.col("id").alias("doc_id")).count().where("count > 1").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that recur; those that lose all their words stay, with an empty text."""
    return _with_text(repeats.remove_recurring_passages(docs, window=PASSAGE_WORDS), docs.columns, F.col("text"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    text = F.col("document.text")
    clean = found.select("document", F.when(text.isNotNull(), personal_data.redacted(text, F.col("found"))).alias("clean"))
    return _with_text(clean, docs.columns, F.col("clean"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of packed sequences, with their token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs.select("doc_id", "text"), path, end=2).select("document.doc_id", "start", "length", "ids", "document_length", "sequence", "offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
