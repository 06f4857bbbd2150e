"""Periodic runs: stretches of a text that repeat the same few words over and over.

Where a run of period q goes on for two periods or more, some block of 2^k
words, cut at a multiple of its length, comes again q words later.  Every
completed block is therefore a catcher.  As words are appended, each ends a
suffix of the block's length, which is compared with the catchers that lie
one period back; k follows from the period, so that a catcher watches only
the next few lengths of itself.  A hit is a piece of a square.  Hits of
neighbouring catchers merge, and what they leave open at both ends is
compared word by word, which gives the run.

All catchers of one size are compared at once, as arrays.  The work for n
words is n log n, whatever they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wikiroute.llm.arrays import Words, mixed, slices

MIN_LENGTH = 12
CHAINS = 1 << 16


def catcher_sizes(longest: int, min_length: int) -> Iterator[tuple[int, int, int]]:
    """Each block size with the least and greatest period that its catchers watch for, in texts of ``longest`` words.

    A run of period q and length n agrees with itself, q words on, in n - q
    words in a row; blocks of size b fit in there if 2b - 1 words do.
    """
    period = np.arange(1, longest // 2 + 1)
    agree = np.maximum(min_length, 2 * period) - period
    size = 1 << np.floor(np.log2((agree + 1) // 2)).astype(np.int64)
    for b in np.unique(size):
        watched = period[size == b]
        yield int(b), int(watched[0]), int(watched[-1])


def _agreeing(ids: np.ndarray, at: np.ndarray, period: np.ndarray, most: int) -> np.ndarray:
    """How many words from each position on, ``most`` at most, equal the word one period later."""
    count, live, width = np.zeros(len(at), np.int64), np.arange(len(at)), 4
    while len(live):
        here = (at + count)[live, None] + np.arange(width)
        there = here + period[live, None]
        same = (there < len(ids)) & (ids[np.minimum(here, len(ids) - 1)] == ids[np.minimum(there, len(ids) - 1)])
        run = np.where(same.all(1), width, same.argmin(1))
        count[live] += run
        live = live[(run == width) & (count[live] < most)]
        width = min(2 * width, 256)
    return count


def _known(found: list[np.ndarray], first: np.ndarray, last: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which stretches lie in a run found before (the one that reaches furthest) and shift by a multiple of its period."""
    runs = np.concatenate(found, axis=1)
    if not runs.shape[1]:
        return np.zeros(len(first), bool)
    start, stop, q = runs[:, np.lexsort((runs[2], runs[0]))]
    at = np.searchsorted(start, first, side="right") - 1
    run = len(stop) - 1 - np.maximum.accumulate(stop * len(stop) + np.arange(len(stop))[::-1])[at] % len(stop)
    return (at >= 0) & (stop[run] >= last + period) & (period % q[run] == 0)


def find_runs(ids: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``min_length`` words and two periods.

    ``ids`` holds a 64-bit value for each word.  Texts behind one another
    must share no value; none has more than ``longest`` words.
    """
    found = [np.zeros((3, 0), np.int64)]
    suffix, size = ids, 1
    for block, low, high in catcher_sizes(longest, min_length):
        while size < block:
            suffix, size = mixed(suffix[:-size] * np.uint64(3) + suffix[size:]), 2 * size
        catchers = suffix[::block]
        watched = np.lib.stride_tricks.sliding_window_view(np.r_[suffix, np.zeros(high + block, np.uint64)], high - low + 1)[low::block][: len(catchers)]
        number, lag = np.nonzero(watched == catchers[:, None])
        order = np.lexsort((number, lag))
        at, period = number[order] * block, lag[order] + low
        opens = np.flatnonzero(np.r_[len(at) > 0, (np.diff(period) != 0) | (np.diff(at) != block)])
        chains = np.stack([at[opens], at[np.r_[opens[1:], len(at)] - 1] + block, period[opens]]) if len(opens) else np.zeros((3, 0), np.int64)
        chains = chains[:, ~_known(found, *chains)]
        for i in range(0, chains.shape[1], CHAINS):
            first, last, q = chains[:, i: i + CHAINS]
            # Backwards, the word one period later comes first.
            start = first - _agreeing(ids[::-1], len(ids) - first - q, q, block)
            stop = last + _agreeing(ids, last, q, block) + q
            whole = stop - start >= np.maximum(min_length, 2 * q)
            found.append(np.stack([start, stop, q])[:, whole])
    start, stop, period = np.concatenate(found, axis=1)
    # A run agrees with itself after every multiple of its period: the smallest names it.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.r_[len(start) > 0, (np.diff(start) != 0) | (np.diff(stop) != 0)][: len(start)]
    return start[new], (stop - start)[new], period[new]


def _collapsed(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    start, stop = words.start[keep], words.stop[keep]
    # Between two words of a text there is white space: its first byte becomes the space.
    followed = np.r_[row[1:] == row[:-1], np.zeros(min(1, len(row)), bool)]
    data = np.r_[words.data, np.uint8(0)]
    data[stop[followed]] = ord(" ")
    change = np.bincount(start, minlength=len(data) + 1) - np.bincount(stop + followed, minlength=len(data) + 1)
    size = np.bincount(row, stop - start + followed, minlength=len(words.first) - 1).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(np.r_[0, np.cumsum(size)]), pa.py_buffer(data[np.cumsum(change)[:-1] > 0])])


def _search(min_length: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text in slices(batch, batch["text"]):
                words = Words.of(text)
                n_words = np.diff(words.first)
                # Each text has words of its own, so that no run crosses from one to the next.
                own = np.repeat(mixed(np.arange(1, len(text) + 1, dtype=np.uint64)), n_words)
                start, length, period = find_runs(mixed(words.hashes() ^ own), int(n_words.max()), min_length)
                repeats = np.bincount(start + period, minlength=len(own) + 1) - np.bincount(start + length, minlength=len(own) + 1)
                row = np.searchsorted(words.first, start, side="right") - 1
                runs = pa.StructArray.from_arrays([pa.array(start - words.first[row]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(text) + 1)).astype(np.int32)), runs)
                collapsed = _collapsed(words, np.cumsum(repeats)[:-1] == 0).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part["document"], pa.array(n_words), runs.cast(schema.field("runs").type), collapsed], schema=schema)

    return run


def periodic_runs(docs: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Find the periodic runs of each text, and the text with each run cut down to its first period.

    A run is a stretch of at least ``min_length`` words and two periods in
    which every word equals the one a period before, and which no neighbouring
    word extends; its period is the smallest that holds.  Returns one row for
    each row: ``document`` (a struct of the columns but the text), ``n_words``,
    ``runs`` (``start``, ``length`` and ``period`` in words, by start, then
    length) and ``collapsed``, the words that no run repeats, joined by single
    spaces.

    Null and empty texts have no words, no runs and an empty ``collapsed``.
    Texts of any length are searched whole.  Repeated rows are rows like any
    others; extra columns may have any name.
    """
    others = [c for c in docs.columns if c != text_column]
    source = docs.select(F.struct(*others).alias("document"), F.col(text_column).alias("text"))
    run = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
    result = T.StructType([
        source.schema["document"], T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())
    ])
    return source.mapInArrow(_search(min_length, to_arrow_schema(result)), result)


def run_report(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of one length, the first counts as longest, then the one of
    smaller period.  ``exponent_milli`` is its length in thousandths of its
    period.  Without a run these columns are null.
    """
    found = periodic_runs(docs.select(id_column, "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(
        F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"]))),
        lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")),
    )
    found = found.withColumn("longest", longest)
    return found.select(
        F.col("document")[id_column].alias(id_column), F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
