"""Packing of tokenized documents into full training sequences, like documents together.

Each document gets a place on a Hilbert curve: its hashed words are projected
to a few dimensions, and near points have near places.  Spark range-sorts the
documents by place, and every partition cuts its stretch of the curve into
sequences.  Documents are cut where a sequence is full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wikiroute.llm.arrays import Words, slices
from wikiroute.llm.curves import hilbert_keys
from wikiroute.llm.groups import written
from wikiroute.llm.word_tokens import encode_words
from wikiroute.sources.tables import read_table

DIMS, GRID_BITS = 6, 10
SPREAD = 8.0


def curve_places(text: pa.Array) -> np.ndarray:
    """The place of each text on the curve: sums of random signs of its words, one for each dimension."""
    words = Words.of(text)
    count, hashes = np.diff(words.first), words.hashes()
    points = np.zeros((len(count), DIMS))
    full = np.flatnonzero(count)
    for i in range(DIMS if len(full) else 0):
        signs = (hashes >> np.uint64(7 * i) & np.uint64(1)).astype(np.int8) * 2 - 1
        points[full, i] = np.add.reduceat(signs, words.first[:-1][full], dtype=np.int64) / np.sqrt(count[full])
    grid = (np.clip(points / SPREAD, -1, 1 - 1e-9) + 1) * (1 << (GRID_BITS - 1))
    return hilbert_keys(grid.astype(np.int64), GRID_BITS)


def _tokenized(definition: str, end: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text in slices(batch, batch["text"]):
                ids, offsets = encode_words(text, definition)
                ids = np.insert(ids, offsets[1:], end).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                small = ids.astype("<u2") if ids.max() < 1 << 16 else ids
                width = small.dtype.itemsize
                column = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer((offsets * width).astype("<i4")), pa.py_buffer(small)])
                yield pa.RecordBatch.from_arrays(
                    [part["document"], pa.array(curve_places(text)), pa.array(np.full(len(text), width, np.int32)), column], names=schema.names
                )

    return run


def _sequences(length: int, schema: pa.Schema):
    """Cut the documents of a partition, in order, into sequences; the rest at the end into powers of two."""

    def cut(documents: pa.Array, start: np.ndarray, total: np.ndarray, ids: np.ndarray, offsets: np.ndarray, sizes: list[int], number: int) -> pa.RecordBatch:
        edges = np.r_[0, np.cumsum(sizes)]
        at = np.union1d(offsets[offsets < edges[-1]], edges)
        stop, at = at[1:], at[:-1]
        row, sequence = np.searchsorted(offsets, at, side="right") - 1, np.searchsorted(edges, at, side="right") - 1
        pieces = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((4 * np.r_[at, stop[-1:]]).astype("<i4")), pa.py_buffer(ids)])
        columns = [documents.take(pa.array(row)), pa.array(start[row] + at - offsets[row]), pa.array(stop - at), pieces, pa.array(total[row]), pa.array(number + sequence), pa.array(at - edges[sequence])]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        documents = start = total = ids = offsets = None
        for batch in batches:
            for part, column in slices(batch, batch["ids"]):
                parts = [np.frombuffer(x, f"<u{w}").astype("<u4") for x, w in zip(column.to_pylist(), part["width"].to_pylist())]
                size = np.array([len(x) for x in parts])
                new = np.concatenate(parts)
                if documents is None:
                    documents, start, total, ids, offsets = part["document"], np.zeros(len(size), np.int64), size, new, np.r_[0, np.cumsum(size)]
                else:
                    documents = pa.concat_arrays([documents, part["document"]])
                    start, total, ids, offsets = np.r_[start, np.zeros(len(size), np.int64)], np.r_[total, size], np.r_[ids, new], np.r_[offsets, offsets[-1] + np.cumsum(size)]
                full = len(ids) // length
                if full:
                    yield cut(documents, start, total, ids, offsets[:-1], [length] * full, number)
                    number += full
                    # What is left begins inside the document that was cut last.
                    done = full * length
                    row = int(np.searchsorted(offsets, done, side="right")) - 1
                    start = start[row:].copy()
                    if len(start):
                        start[0] += done - offsets[row]
                    documents, total, ids, offsets = documents.slice(row), total[row:], ids[done:], np.maximum(offsets[row:] - done, 0)
        if ids is not None and len(ids):
            powers = [1 << b for b in range(length.bit_length(), -1, -1) if len(ids) >> b & 1]
            yield cut(documents, start, total, ids, offsets[:-1], powers, number)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, end: int, text_column: str = "text", length: int = 4096) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``length`` ids, neighbours on the curve together.

    ``tokenizer_path`` is a definition file of the ``tokenizers`` library for
    a tokenizer that drops white space; each document ends with the id
    ``end``.  Returns one row for each piece of a document: ``document`` (a
    struct of its other columns), ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit values),
    ``document_length``, ``sequence`` and ``offset`` in it.  Every id is in
    one piece and no sequence has gaps.  All sequences are full, but for the
    last ids of a partition: these fill shorter ones whose lengths are powers
    of two, so that nothing is padded.

    A null or empty text is the id ``end`` alone.  Long texts span sequences.
    Repeated rows are packed like any others; extra columns may have any name.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    others = [c for c in docs.columns if c != text_column]
    source = docs.select(F.struct(*others).alias("document"), F.col(text_column).alias("text"))
    document = T.StructField("document", source.schema["document"].dataType)
    tokens = T.StructType([document, T.StructField("place", T.LongType()), T.StructField("width", T.IntegerType()), T.StructField("ids", T.BinaryType())])
    pieces = T.StructType([document, *[T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in ("start", "length", "ids", "document_length", "sequence", "offset")]])
    # Range partitioning reads its input twice; the documents are tokenized once.
    tokenized = written(source.mapInArrow(_tokenized(definition, end, to_arrow_schema(tokens)), tokens), "tokenized_documents")
    # Copies share a place; the checksum of the row spreads them over partitions.
    ordered = tokenized.withColumn("spread", F.xxhash64(F.to_json("document"))).repartitionByRange("place", "spread").sortWithinPartitions("place", "spread")
    return ordered.select("document", "width", "ids").mapInArrow(_sequences(length, to_arrow_schema(pieces)), pieces)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of the packed documents, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path, end=2)
    return found.select(
        "document.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("document_length").alias("doc_tokens"), F.col("sequence").alias("sequence_id"), "offset"
    )
