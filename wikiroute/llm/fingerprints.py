"""Fingerprints of texts as trees of hashes, which tell equal texts, how alike two versions are and where they differ.

A text is cut into paragraphs, and runs of paragraphs form sections.  A
paragraph ends at a line break and, in a long line, after words chosen by
content alone; a section ends after paragraphs chosen likewise.  So an edit
changes the cuts only where it is made.  A paragraph has the hash of its
bytes, a section that of its paragraphs' hashes, and the root that of its
sections' hashes.

The fingerprint is the tree as a hexadecimal string: the root (128 bits), the
number of sections, then 32 bits of each section's and each paragraph's hash.
Equal texts have equal roots.  Where roots differ, sections that both trees
hold are left aside, and the paragraphs of the others show the edits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from wikiroute.llm.arrays import Words, mixed, ranges, slices, text_bytes

# One word in so many ends a paragraph, one paragraph in so many a section.
PARAGRAPH_WORDS, SECTION_PARAGRAPHS = 8, 8
ROOT, HEAD = 4, 5


def _hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return Words(data.view(np.uint8), start * data.itemsize, stop * data.itemsize, start).hashes()


def paragraphs(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every paragraph in the bytes of a column, and its row.  White space belongs to the word before it."""
    words, (data, rows) = Words.of(text), text_bytes(text)
    hashes = words.hashes()
    before = np.r_[np.uint64(0), hashes[:-1]][: len(hashes)]
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    ends = mixed(before * np.uint64(3) + hashes) % np.uint64(PARAGRAPH_WORDS) == 0
    breaks = np.r_[0, np.cumsum((data == ord("\n")) | (data == ord("\r")))]
    following = np.r_[words.start[1:], len(data)][: len(hashes)]
    ends |= breaks[following] > breaks[words.stop]
    ends[words.first[1:][np.diff(words.first) > 0] - 1] = False
    start = np.union1d(rows[:-1][np.diff(rows) > 0], following[ends])
    return start, np.r_[start[1:], len(data)][: len(start)], np.searchsorted(rows, start, side="right") - 1


def _trees(text: pa.Array) -> pa.Array:
    data = text_bytes(text)[0]
    start, stop, row = paragraphs(text)
    leaf = _hashes(data, start, stop)
    last = np.r_[row[1:] != row[:-1], True][: len(row)]
    stop = np.flatnonzero(last | ((leaf >> np.uint64(32)) % np.uint64(SECTION_PARAGRAPHS) == 0)) + 1
    section, section_row = _hashes(leaf, np.r_[0, stop[:-1]][: len(stop)], stop), row[stop - 1]
    n_leaves, n_sections = (np.bincount(r, minlength=len(text)) for r in (row, section_row))

    at = np.r_[0, np.cumsum(HEAD + n_sections + n_leaves)]
    values = np.zeros(at[-1], ">u4")
    values[at[:-1] + ROOT] = n_sections
    values[ranges(at[:-1] + HEAD, n_sections)] = section >> np.uint64(32)
    values[ranges(at[:-1] + HEAD + n_sections, n_leaves)] = leaf >> np.uint64(32)
    full = np.flatnonzero(n_sections)
    edges = np.r_[0, np.cumsum(n_sections)]
    for i, lane in enumerate((section, mixed(section))):
        root = _hashes(lane, edges[full], edges[full + 1])
        values[at[full] + 2 * i], values[at[full] + 2 * i + 1] = root >> np.uint64(32), root & np.uint64(0xFFFFFFFF)
    return pa.Array.from_buffers(pa.string(), len(text), [None, pa.py_buffer((8 * at).astype("<i4")), pa.py_buffer(values.tobytes().hex().encode())])


@arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of each text; a null text has that of an empty one."""
    return pa.concat_arrays([_trees(part) for part, _ in slices(text, text)]) if len(text) else pa.array([], pa.string())


@dataclass
class _Trees:
    """Fingerprints read back: the roots, and (row, hash) of every section and paragraph as single numbers."""

    root: np.ndarray
    sections: np.ndarray
    leaves: np.ndarray
    n_leaves: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _Trees:
        data, at = text_bytes(column.fill_null("0" * 8 * HEAD))
        values, at = np.frombuffer(bytes.fromhex(data.tobytes().decode()), ">u4").astype(np.int64), at // 8
        n_sections = values[at[:-1] + ROOT]
        n_leaves = np.diff(at) - HEAD - n_sections
        row = np.arange(len(column)) << 32
        sections = np.repeat(row, n_sections) | values[ranges(at[:-1] + HEAD, n_sections)]
        leaves = np.repeat(row, n_leaves) | values[ranges(at[:-1] + HEAD + n_sections, n_leaves)]
        return cls(values[at[:-1, None] + np.arange(ROOT)], sections, leaves, n_leaves)


@arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of paragraphs that two fingerprinted texts have in common, from 0 to 1.

    Texts with equal roots have 1.  A paragraph counts as often as both hold
    it, wherever it stands.  An empty text is like an empty one only, and
    null fingerprints have no likeness.
    """
    x, y = _Trees.of(a), _Trees.of(b)
    keys, which = np.unique(np.r_[x.leaves, y.leaves], return_inverse=True)
    common = np.minimum(*(np.bincount(part, minlength=len(keys)) for part in np.split(which, [len(x.leaves)])))
    share = 2 * np.bincount(keys >> 32, common, minlength=len(a)) / np.maximum(x.n_leaves + y.n_leaves, 1)
    share[(x.root == y.root).all(1)] = 1
    return pa.array(share, mask=~(a.is_valid().to_numpy(False) & b.is_valid().to_numpy(False)))


@arrow_udf(T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())])))
def edits(text: pa.Array, old: pa.Array) -> pa.Array:
    """Where a text differs from an older version of which only the fingerprint is known.

    Gives the stretches of the text, in characters, whose paragraphs the old
    version does not hold.  Paragraphs that were only taken out or moved
    leave no stretch.  Without an old fingerprint, all of the text is new.
    """
    new, old = _Trees.of(pa.concat_arrays([_trees(part) for part, _ in slices(text, text)]) if len(text) else pa.array([], pa.string())), _Trees.of(old)
    data, rows = text_bytes(text)
    start, stop, row = paragraphs(text)
    # Descend into the sections that differ only; they end where their last paragraph does.
    code = new.leaves & 0xFFFFFFFF
    section = np.cumsum(np.r_[False, (code[:-1] % SECTION_PARAGRAPHS == 0) | (row[1:] != row[:-1])][: len(code)])
    changed = ~np.isin(new.sections, old.sections)[section]
    changed[changed] = ~np.isin(new.leaves[changed], old.leaves)
    opens = changed & ~np.r_[False, changed[:-1] & (row[1:] == row[:-1])][: len(row)]
    closes = changed & ~np.r_[changed[1:] & (row[1:] == row[:-1]), False][: len(row)]
    # Characters are all bytes but those that continue one.
    chars = np.r_[0, np.cumsum(data & 0xC0 != 0x80)]
    first, last = chars[start[opens]], chars[stop[closes]]
    spans = pa.StructArray.from_arrays([pa.array(first - chars[rows[row[opens]]]), pa.array(last - first)], names=["start", "length"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[opens], np.arange(len(text) + 1)).astype(np.int32)), spans)
