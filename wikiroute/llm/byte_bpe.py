"""Byte-level BPE of whole texts with sentencepiece, from a plain vocabulary of ranks.

The sentencepiece model is written directly from the vocabulary.  Each byte
is mapped to a letter of its own, each token becomes a piece whose score is
its negative rank, and normalisation is off; the best-scored merge is then
always the one of lowest rank.  Texts are split by the vocabulary's pattern
first, and each distinct part is encoded once.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wikiroute.llm.arrays import kept_for_stage, ranges, slices
from wikiroute.sources.tables import read_table

# How the published vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1_000_000

# One letter for each byte, none of which sentencepiece treats specially.
_LETTERS = "".join(chr(0x100 + b) for b in range(256))


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a whole number or a float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ``rank + 1`` is the token of that rank; piece 0 is the unknown one."""
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    pieces = [_field(1, _field(1, t.decode("latin-1").translate(_LETTERS).encode()) + _field(2, -float(rank))) for rank, t in enumerate(tokens)]
    trainer = _field(2, _field(3, 2))
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join([unknown, *pieces, trainer, normalizer])


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, file))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


class Encoder:
    """Encodes texts, remembering the parts it has met."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=sentencepiece_model(list(tokens)))
        self.split = regex.compile(pattern).findall
        # A part that is itself a token is that token, however its merges would go.
        self.known = {token.decode(): struct.pack("<i", rank) for rank, token in enumerate(tokens) if _is_text(token)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit values."""
        parts = [self.split(text) for text in texts]
        new = list(set(chain.from_iterable(parts)).difference(self.known))
        ids = self.processor.encode([part.encode().decode("latin-1").translate(_LETTERS) for part in new], out_type=int, num_threads=1) if new else []
        fresh = {part: (np.array(found, "<i4") - 1).tobytes() for part, found in zip(new, ids)}
        if len(self.known) < REMEMBERED:
            self.known.update(fresh)
            fresh = self.known
        else:
            fresh = {part: fresh.get(part) or self.known[part] for part in set(chain.from_iterable(parts))}
        return [b"".join(map(fresh.__getitem__, some)) for some in parts]


def _is_text(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(flat))


def encode_texts(docs: DataFrame, tokens: list[bytes], text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: ``document`` (a struct of the other columns) and ``ids``, one row for each row.

    ``tokens`` are the vocabulary by rank and hold every single byte.  No
    string has a special meaning.  A null text counts as empty and has no
    ids; repeated rows are encoded like any others, and extra columns may
    have any name.
    """
    source = docs.select(F.struct(*[c for c in docs.columns if c != text_column]).alias("document"), F.col(text_column).alias("text"))
    result = T.StructType([source.schema["document"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    names, vocabulary = to_arrow_schema(result).names, tuple(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_for_stage((vocabulary, pattern), lambda: Encoder(vocabulary, pattern))
        for batch in batches:
            for part, text in slices(batch, batch["text"]):
                ids = encoder.encode([t or "" for t in text.to_pylist()])
                yield pa.RecordBatch.from_arrays([part["document"], _lists(np.frombuffer(b"".join(ids), "<i4"), np.array([len(x) // 4 for x in ids]))], names=names)

    return source.mapInArrow(run, result)


def decode_ids(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Adds ``decoded``, the bytes that the column ``ids`` stands for, to the output of ``encode_texts``."""
    result = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    names, joined = to_arrow_schema(result).names, b"".join(tokens)
    size = np.array([len(t) for t in tokens])
    start = np.r_[0, np.cumsum(size)[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.frombuffer(joined, np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part["ids"].flatten().to_numpy()
                data = letters[ranges(start[ids], size[ids])]
                edges = np.r_[0, np.cumsum(size[ids])][np.r_[0, np.cumsum(part["ids"].value_lengths().to_numpy())]]
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(edges.astype("<i4")), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=names)

    return encoded.mapInArrow(run, result)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text they decode to."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = decode_ids(encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokens), tokens)
    return found.select(
        "document.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
