"""Token ids of whole text columns, encoding each distinct word once.

For tokenizers that drop white space, a text's ids are those of its words in
a row.  Words repeat far more often than texts do, so a task looks most of
them up among those it has already encoded.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wikiroute.llm.arrays import Words, kept_for_stage, ranges

# Words that a worker remembers; the first ones it meets are mostly the common ones.
REMEMBERED = 1_500_000


class KnownWords:
    """Ids of the words met so far, in sorted arrays: a few dozen bytes for each word."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.keys, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def look_up(self, keys: np.ndarray, spell: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each word begin, how many there are, and the array that holds them.

        ``keys`` are sorted hashes; ``spell`` gives the words at some of their positions.
        """
        at = np.searchsorted(self.keys, keys)
        met = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        met[inside] = self.keys[at[inside]] == keys[inside]
        new, flat = np.flatnonzero(~met), array("I")
        counts = []
        for encoding in self.tokenizer.encode_batch_fast(spell(new), add_special_tokens=False):
            found = encoding.ids
            counts.append(len(found))
            flat.extend(found)
        counts = np.array(counts, np.int64)
        start, size = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        start[met], size[met] = self.start[at[met]], self.size[at[met]]
        start[new], size[new] = len(self.ids) + np.cumsum(counts) - counts, counts
        ids = np.concatenate([self.ids, np.frombuffer(flat, np.uint32)]) if flat else self.ids
        if len(self.keys) < REMEMBERED:
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys, self.ids = merged[order], ids
            self.start, self.size = np.concatenate([self.start, start[new]])[order], np.concatenate([self.size, counts])[order]
        return start, size, ids


def encode_words(text: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a column in a row, and the offsets of each text's ids.

    ``definition`` is the tokenizer's JSON; it must drop white space and
    treat what lies between as units of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    words = Words.of(text)
    values, sample, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    data = words.data.tobytes()

    def spell(some: np.ndarray) -> list[str]:
        return [data[a:b].decode() for a, b in zip(words.start[sample[some]].tolist(), words.stop[sample[some]].tolist())]

    start, size, known = kept_for_stage(definition, lambda: KnownWords(definition)).look_up(values, spell)
    lengths = size[which]
    return known[ranges(start[which], lengths)], np.r_[0, np.cumsum(lengths)][words.first]
