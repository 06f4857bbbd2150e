"""Removal of passages that recur anywhere in a corpus, word for word.

A passage recurs when some window of consecutive words also starts at
another place, in the same document or in another one.  The steps:

1. Every window names one phrase of four of its words, chosen by content
   alone, so equal windows name equal phrases.  Phrases named at two or
   more places mark the text that may recur; all other text is done with.
2. Documents are dealt into shards.  Each shard gets the recurring phrases
   that its documents hold, compiles them into an Aho-Corasick automaton
   over word codes, and streams its documents through it to locate every
   occurrence.
3. The windows around the located phrases are confirmed: their hashes are
   counted over the whole corpus, once for each pack of documents, so that
   a passage held by a third of all documents is still a small group.
4. Words under a confirmed window are removed.

The documents cross the network once; those with a located phrase, once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wikiroute.llm.arrays import Words, mixed, ranges, release_memory, rolling_hash, rolling_min, slices
from wikiroute.sources.tables import read_table, run_dir

PHRASE = 4
# A word's code is spelled with three letters of five bits.  Each place has letters of its own, so
# that phrases match at whole words only, and no node of the automaton has many branches.
CODE_BITS, LETTERS = 15, 3
SHARD_CHARS = 16 << 20
BUCKET_WINDOWS = 2_000_000


def _codes(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - CODE_BITS)


def _spelled(codes: np.ndarray) -> str:
    letters = np.stack([(codes >> np.uint64(5 * i) & np.uint64(31)) + np.uint64(32 * i + 1) for i in range(LETTERS)], axis=1)
    return letters.astype(np.uint8).tobytes().decode("latin-1")


def _phrase_values(codes: np.ndarray) -> np.ndarray:
    """Every run of four word codes as one 64-bit value."""
    n = max(0, len(codes) - PHRASE + 1)
    return sum((codes[i: i + n] << np.uint64(CODE_BITS * i) for i in range(PHRASE)), np.zeros(n, np.uint64))


def _window_starts(first: np.ndarray, window: int) -> np.ndarray:
    return ranges(first[:-1], np.maximum(0, np.diff(first) - window + 1))


def named_phrases(words: Words, window: int) -> np.ndarray:
    """Positions of the phrases that the windows of a text column name.

    A window names its longest phrase in bytes, since long phrases rarely
    recur by chance; ties go to the smaller hash, then to the leftmost.
    """
    starts = _window_starts(words.first, window)
    if not len(starts):
        return starts
    values = _phrase_values(_codes(words.hashes()))
    size = words.stop - words.start
    length = sum(size[i: len(size) - PHRASE + 1 + i] for i in range(PHRASE))
    order = (255 - np.minimum(length, 255)).astype(np.uint64) << np.uint64(56)
    order |= (mixed(values) >> np.uint64(40)) << np.uint64(32)
    order |= np.arange(len(values), dtype=np.uint64)
    least = rolling_min(order, window - PHRASE + 1)[starts]
    return np.unique((least & np.uint64(0xFFFFFFFF)).astype(np.int64))


def _emit_phrases(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text in slices(batch, batch["text"]):
                words = Words.of(text)
                at = named_phrases(words, window)
                row = np.searchsorted(words.first, at, side="right") - 1
                phrase = _phrase_values(_codes(words.hashes()))[at] if len(at) else np.zeros(0, np.uint64)
                shard = part["shard"].to_numpy()[row]
                yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(shard)], ["phrase", "shard"])

    return run


class _Automaton:
    """The recurring phrases of one shard, compiled when its first document arrives."""

    def __init__(self):
        self.phrases: list[np.ndarray] = []
        self.machine = None

    def locate(self, codes: np.ndarray) -> np.ndarray:
        """Positions of all occurrences of the phrases in a text given as word codes."""
        if not self.phrases or len(codes) < PHRASE:
            return np.zeros(0, np.int64)
        if self.machine is None:
            self.machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            phrases = np.concatenate(self.phrases)
            size = PHRASE * LETTERS
            text = _spelled(np.stack([phrases >> np.uint64(CODE_BITS * i) & np.uint64((1 << CODE_BITS) - 1) for i in range(PHRASE)], axis=1).ravel())
            for i in range(0, len(text), size):
                self.machine.add_word(text[i: i + size])
            self.machine.make_automaton()
        ends = np.fromiter((end for end, _ in self.machine.iter(_spelled(codes))), np.int64)
        return (ends + 1) // LETTERS - PHRASE


def _candidate_windows(words: Words, hits: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that hold a located phrase."""
    starts = _window_starts(words.first, window)
    held = np.r_[0, np.cumsum(np.bincount(hits, minlength=len(words.start)))]
    return starts[held[starts + window - PHRASE + 1] > held[starts]]


def _locate(window: int, schema: pa.Schema):
    """Stream each shard, phrases first, and put out its documents in packs: those with candidate windows apart."""
    entry = schema.field("rows").type.value_type

    def packs(pack: int, part: pa.RecordBatch, text: pa.Array, automaton: _Automaton) -> Iterator[pa.RecordBatch]:
        words = Words.of(text)
        starts = _candidate_windows(words, automaton.locate(_codes(words.hashes())), window)
        row = np.searchsorted(words.first, starts, side="right") - 1
        # Candidate windows as 32-bit positions in their document, cut at the documents.
        held = np.r_[0, np.cumsum(np.bincount(row, minlength=len(text)))]
        places = pa.Array.from_buffers(
            pa.binary(), len(text), [None, pa.py_buffer((4 * held).astype("<i4")), pa.py_buffer((starts - words.first[row]).astype("<i4"))]
        )
        rows = pa.StructArray.from_arrays([part["document"], text, pa.array(np.diff(words.first)), places], fields=list(entry))
        for candidate in (False, True):
            chosen = rows.filter(pa.array((np.diff(held) > 0) == candidate))
            if len(chosen):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pack]), pa.array([len(starts) if candidate else 0]), pa.ListArray.from_arrays(pa.array([0, len(chosen)], pa.int32()), chosen)],
                    names=schema.names,
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton, number = None, _Automaton(), 0
        for batch in batches:
            shard, phrase = batch["shard"].to_numpy(), batch["phrase"]
            known = phrase.is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(shard) != 0) | (known[1:] != known[:-1])) + 1
            for start, stop in zip([0, *edges], [*edges, len(shard)]):
                if start == stop:
                    continue
                if shard[start] != current:
                    current, automaton, number = int(shard[start]), _Automaton(), 0
                if known[start]:
                    automaton.phrases.append(phrase.slice(start, stop - start).to_numpy().view(np.uint64))
                    continue
                piece = batch.slice(start, stop - start)
                for part, text in slices(piece, piece["text"]):
                    yield from packs((current << 32) + number, part, text, automaton)
                    number += 1

    return run


def _windows(rows: pa.StructArray, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Of one pack: its words, the candidate windows' starts, and their hashes as (distinct values, value of each)."""
    _, text, _, places = rows.flatten()
    words = Words.of(text)
    starts = np.frombuffer(b"".join(places.to_pylist()), "<i4") + np.repeat(words.first[:-1], pc.binary_length(places).to_numpy() // 4)
    distinct, which = np.unique(rolling_hash(words.hashes(), window)[starts], return_inverse=True)
    return words, starts, distinct, which


def _window_hashes(window: int, buckets: int):
    """The distinct window hashes of each pack, dealt into buckets by value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, rows in zip(batch["pack"], batch["rows"]):
                distinct = _windows(rows.values, window)[2]
                bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
                parts = [distinct[a:b].tobytes() for a, b in zip(edges, [*edges[1:], len(distinct)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[edges]), pa.array([pack.as_py()] * len(edges)), pa.array(parts, pa.binary())], ["bucket", "pack", "hashes"]
                )
            release_memory()

    return run


def _shared_hashes(table: pa.Table) -> pa.Table:
    """Of one bucket: for each pack, which of its hashes some other pack has too, as packed bits."""
    parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    _, which, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(count[which] > 1, np.cumsum([len(x) for x in parts])[:-1])
    return pa.table([table["bucket"], table["pack"], pa.array([np.packbits(x).tobytes() for x in shared], pa.binary()), pa.array([len(x) for x in shared])],
                    names=["bucket", "pack", "shared", "n"])


def _remove(window: int, schema: pa.Schema):
    """Drop the words under recurring windows from the documents of each pack."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, masks in zip(batch["rows"], batch["masks"]):
                document, old, n_words, _ = rows.values.flatten()
                words, starts, distinct, which = _windows(rows.values, window)
                shared = np.concatenate([np.unpackbits(np.frombuffer(m["shared"], np.uint8), count=m["n"]) for m in sorted(masks.as_py(), key=lambda m: m["bucket"])])
                recurs = (shared.astype(bool) | (np.bincount(which, minlength=len(distinct)) > 1))[which]
                change = np.bincount(starts[recurs], minlength=len(words.start) + 1) - np.bincount(starts[recurs] + window, minlength=len(words.start) + 1)
                keep = np.cumsum(change)[:-1] == 0
                texts, removed = [], []
                for text, a, b in zip(old.to_pylist(), words.first[:-1], words.first[1:]):
                    removed.append(int(b - a - keep[a:b].sum()))
                    texts.append(b" ".join(compress(text.encode().split(), keep[a:b].tolist())).decode() if removed[-1] else text)
                yield pa.RecordBatch.from_arrays([document, pa.array(texts, pa.string()), n_words, pa.array(removed, pa.int64())], names=schema.names)
            release_memory()

    return run


def remove_recurring_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35, shard_chars: int = SHARD_CHARS) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts at another place.

    Returns one row for each document: ``document`` (a struct of all its
    columns but the text), ``text``, ``n_words`` (before) and ``n_removed``.
    A document that loses nothing keeps its text as it is; of any other the
    kept words remain, joined by single spaces.  Windows are judged on the
    input, so every copy of a passage goes, the first one included.

    A null text has no words and stays null.  Texts shorter than a window,
    empty tables and repeated rows are ordinary input: a row that appears
    twice is a passage that recurs.  Extra columns may have any name.
    A shard has about ``shard_chars`` characters of text.
    """
    if window < PHRASE:
        raise ValueError(f"a window has at least {PHRASE} words")
    spark = docs.sparkSession
    others = [c for c in docs.columns if c != text_column]
    chars = docs.agg(F.sum(F.length(text_column))).first()[0] or 0
    source = docs.select(
        F.pmod(F.xxhash64(id_column), F.lit(1 + chars // shard_chars)).alias("shard"), F.struct(*others).alias("document"), F.col(text_column).alias("text")
    )
    named = source.select("shard", "text").mapInArrow(_emit_phrases(window), "phrase long, shard long")
    held = named.groupBy("phrase", "shard").agg(F.count("*").alias("n"))
    recurring = held.withColumn("n", F.sum("n").over(Window.partitionBy("phrase"))).where("n > 1").select("shard", "phrase")

    document = source.schema["document"].dataType
    row = T.StructType([
        T.StructField("document", document), T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("places", T.BinaryType())
    ])
    packed = T.StructType([T.StructField("pack", T.LongType()), T.StructField("windows", T.LongType()), T.StructField("rows", T.ArrayType(row))])
    # Packs are written once: their numbers must not change when a task is run again.
    folder = run_dir(spark, "recurring_passages")
    (
        source.unionByName(recurring, allowMissingColumns=True)
        .repartition("shard").sortWithinPartitions("shard", F.col("phrase").isNull())
        .mapInArrow(_locate(window, to_arrow_schema(packed)), packed)
        .write.option("compression", "zstd").parquet(folder)
    )
    packs = spark.read.schema(packed).parquet(folder)
    clean = packs.where("windows = 0").select(F.inline("rows")).select("document", "text", "n_words", F.lit(0).cast("long").alias("n_removed"))
    suspect = packs.where("windows > 0")

    windows = suspect.agg(F.sum("windows")).first()[0] or 0
    hashes = suspect.select("pack", "rows").mapInArrow(_window_hashes(window, 1 + windows // BUCKET_WINDOWS), "bucket long, pack long, hashes binary")
    shared = hashes.groupBy("bucket").applyInArrow(_shared_hashes, "bucket long, pack long, shared binary, n long")
    masks = shared.groupBy("pack").agg(F.collect_list(F.struct("bucket", "shared", "n")).alias("masks"))
    result = T.StructType([*row.fields[:3], T.StructField("n_removed", T.LongType())])
    cut = suspect.join(masks, "pack").select("rows", "masks").mapInArrow(_remove(window, to_arrow_schema(result)), result)
    return clean.unionByName(cut)


def recurring_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed with recurring passages of 35 words, and a digest of the words kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return remove_recurring_passages(docs).select("document.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
