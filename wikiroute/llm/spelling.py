"""Grouping the words of a corpus with their spelling variants, one letter apart.

1. Tasks count the words of their texts; Spark adds the counts up.
2. Two words that differ by one letter have the same first half or the same
   second half.  Words that share a half, and so may be near, are dealt into
   one shard.
3. A shard is indexed by place and letter: for each, one bit per word tells
   whether the word has that letter there.  All words are then read against
   the index letter by letter.  A few sets of candidates, 64 to a machine
   word, are kept at once: those that agree so far, and those that have one
   letter changed, one too many or one too few, whose later letters are
   looked up one place on or back.
4. A rare word takes the form of its most common near word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiroute.llm.arrays import Words, slices, text_bytes
from wikiroute.llm.groups import dealt, whole_groups, written

MIN_LETTERS, MIN_COUNT, FORM_RATIO = 6, 5, 5
SHARD_WORDS = 4096
# UTF-8 writes U+00C0 to U+00FF as this byte and one more.
LATIN_LEAD = 0xC3
_ASCII_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def letter_runs(text: pa.Array) -> tuple[Words, np.ndarray]:
    """The longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, and their lengths in letters."""
    data, rows = text_bytes(text)
    data = data.copy()
    letter = _ASCII_LETTERS[data]
    lead = np.flatnonzero(data == LATIN_LEAD)
    letter[lead] = letter[lead + 1] = True
    data[letter & (data < 0x60)] += 32
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    before, after = np.r_[False, letter], np.r_[letter, False]
    start, stop = np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after))
    inner = np.r_[0, np.cumsum(data & 0xC0 == 0x80)]
    return Words(data, start, stop, np.searchsorted(start, rows)), stop - start - (inner[stop] - inner[start])


def _counts(min_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text in slices(batch, batch["text"]):
                words, letters = letter_runs(text)
                words = Words(words.data, words.start[letters >= min_letters], words.stop[letters >= min_letters], words.first)
                _, first, count = np.unique(words.hashes(), return_index=True, return_counts=True)
                data = words.data.tobytes()
                found = [data[a:b].decode() for a, b in zip(words.start[first].tolist(), words.stop[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(count)], ["word", "n"])

    return run


def vocabulary(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of a corpus with at least ``min_letters`` letters and ``min_count`` occurrences: ``word`` and ``n``."""
    counts = docs.select(F.col(text_column).alias("text")).mapInArrow(_counts(min_letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _bitsets(codes: np.ndarray, n_codes: int) -> np.ndarray:
    """For each code, the set of places in ``codes`` that hold it, as bits of 64-bit values."""
    member = np.zeros((n_codes, -(-len(codes) // 64) * 64), bool)
    member[codes, np.arange(len(codes))] = True
    return np.packbits(member, axis=1, bitorder="little").view("<u8")


def one_letter_apart(letters: np.ndarray, length: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each word of a shard, the set of its near words, as bits.

    Row i of ``letters`` spells word i in small codes from 1, with zeros after its
    end; ``candidates`` is the set of words to look among, for each word.
    """
    n_codes = int(letters.max()) + 1
    spelled = np.pad(letters, ((0, 0), (1, 2)))
    near = np.zeros_like(candidates)
    for size in np.unique(length):
        rows = np.flatnonzero(length == size)
        agree = candidates[rows]
        changed, longer, shorter = np.zeros_like(agree), np.zeros_like(agree), np.zeros_like(agree)
        index = [_bitsets(spelled[:, i], n_codes) for i in range(3)]
        for place in range(size):
            own = letters[rows, place]
            back, here, on = (x[own] for x in index)
            shorter = shorter & back | agree
            longer = (longer | agree) & on
            changed = changed & here | agree & ~here
            agree = agree & here
            index = [*index[1:], _bitsets(spelled[:, place + 3], n_codes)]
        sizes = _bitsets(np.clip(length - size + 2, 0, 4), 5)
        near[rows] = changed & sizes[2] | (longer | agree) & sizes[3] | shorter & sizes[1]
    return near


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each group, how many near words it has there, and the most common of them."""
    for table, edges in whole_groups(batches):
        # A shard is as many whole groups as fit, of words of one length and the next.
        letters = table["letters"].to_numpy()[edges[:-1]]
        changes = np.r_[np.flatnonzero(np.diff(letters)) + 1, len(letters)]
        start = 0
        while start < len(letters):
            fits = int(np.searchsorted(edges, edges[start] + SHARD_WORDS, side="right")) - 1
            stop = max(start + 1, min(fits, int(changes[np.searchsorted(changes, start, side="right")])))
            group = np.repeat(np.arange(stop - start), np.diff(edges[start: stop + 1]))
            yield from _shard(table.slice(edges[start], len(group)).append_column("group", pa.array(group)))
            start = stop


def _codes(*columns: np.ndarray) -> tuple[np.ndarray, int]:
    _, codes = np.unique(np.stack(columns, axis=1), axis=0, return_inverse=True)
    return codes.ravel(), int(codes.max()) + 1


def _shard(table: pa.Table) -> list[pa.RecordBatch]:
    # The most common word comes first, so that the lowest bit of a set names it.
    table = table.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words = table["word"].to_pylist()
    length = np.array([len(w) for w in words])
    spelled = np.arange(length.max()) < length[:, None]
    letters = np.zeros(spelled.shape, np.int64)
    letters[spelled] = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), return_inverse=True)[1] + 1
    group, own, half, low, high = (table[c].to_numpy() for c in ("group", "own", "half", "low", "high"))
    candidates = _bitsets(group, group.max() + 1)[group]
    # Each pair counts in one group only: that of its shorter word's length, and of the first half if both halves agree.
    longer = length > table["letters"].to_numpy()
    candidates[longer] &= ~_bitsets(longer.astype(np.int64), 2)[1]
    for apart, column in ((low != high, own), (half != 0, half)):
        code, n = _codes(group, column)
        candidates[apart] &= ~_bitsets(code, n)[code[apart]]
    near = one_letter_apart(letters, length, candidates)
    n_near = np.bitwise_count(near).sum(1).astype(np.int64)
    found = np.flatnonzero(n_near)
    block = (near[found] != 0).argmax(1)
    bits = near[found, block]
    best = pa.array(64 * block + np.bitwise_count((bits & -bits) - np.uint64(1)))
    rows = table.take(pa.array(found))
    best = table.take(best)
    columns = [rows["word"], pa.chunked_array([n_near[found]]), best["n"], best["word"]]
    return pa.table(columns, ["word", "n_near", "near_n", "near"]).to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: ``n_near``, and the most common one (ties: the first in code-point order) as ``near`` and ``near_n``."""
    length = F.length("word")
    # Words of one length meet each other and those one letter longer, by either half of the shorter length.
    sized = words.withColumn("letters", F.explode(F.array(length, length - 1)))
    cut = F.floor(F.col("letters") / 2).cast("int")
    first, second = F.xxhash64(F.substring("word", F.lit(1), cut)), F.xxhash64(F.substring("word", length - F.col("letters") + cut + 1, length))
    halves = F.array(F.struct(F.lit(0).alias("which"), first.alias("key"), F.lit(0).cast("long").alias("half")), F.struct(F.lit(1).alias("which"), second.alias("key"), first.alias("half")))
    keyed = sized.select("word", "n", "letters", F.inline(halves))
    # Buckets sort by length first, so that a shard holds words of like length.
    bucket = F.shiftleft(F.least("letters", F.lit(1 << 14)).cast("long"), 48) + F.shiftleft(F.shiftrightunsigned("key", 17), 1) + F.col("which")
    groups = dealt(keyed.withColumn("bucket", bucket).drop("key", "which"), "word", SHARD_WORDS // 2)
    found = groups.mapInArrow(_near_words, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the last word that following ``form`` from word to word leads to.

    Each round doubles the steps taken, and the counts grow along them, so
    that a few rounds reach every end.
    """
    ends = written(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if ends.join(further, "root", "left_semi").isEmpty():
            return forms.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))
        ends = written(ends.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Group the words of a corpus with their variants, which differ by one letter inserted, deleted or replaced.

    Words are longest runs of Latin letters (A to Z in any case, and U+00C0 to
    U+00FF as they are) with at least ``min_letters`` letters and
    ``min_count`` occurrences in all texts.  Returns for each ``word`` its
    count ``n``; ``n_near``, how many near words there are; ``form``, its most
    common near word (ties: the first in code-point order) if that is at least
    ``ratio`` times as common, else null, with its count ``form_n``; and
    ``root``, where following the forms ends.

    Null and empty texts hold no words, and an empty table gives no rows.  Of
    repeated rows, every one counts.  Texts are read whole; other columns are
    not read.
    """
    words = written(vocabulary(docs, text_column, min_letters, min_count), "vocabulary")
    common = F.col("near_n") >= ratio * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")
    )
    return with_roots(written(forms, "word_forms")).select("word", "form", "root", "n", "n_near", "form_n")
