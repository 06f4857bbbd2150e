"""Conversations as training text with a loss mask, assembled column by column.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and
a line break.  Inside roles and texts, ``<|`` gets a backslash between its two
characters (one more, if it has some already), so control strings in them are
ordinary text and can be read back exactly.

The lengths of all segments give their offsets in the output; headers, texts
and endings are then copied into one buffer with a few numpy operations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiroute.llm.arrays import ranges, slices, text_bytes

START, END = "<|im_start|>", "<|im_end|>\n"
BREAK = "<|n|>"
_NO_ID = -(2**63)
_TURN = re.compile(rb"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escaped(text: Column) -> Column:
    """Text without any ``<|``; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order as one formatted text for each conversation and slice."""
    for batch in batches:
        for part, text in slices(batch, batch["text"]):
            n = part.num_rows
            source, sizes = [], []
            for column in (part["header"], text):
                data, offsets = text_bytes(column)
                source.append(data)
                sizes.append((offsets[:-1], np.diff(offsets)))
            source.append(np.frombuffer(END.encode(), np.uint8))
            sizes.append((np.zeros(n, np.int64), np.full(n, len(END))))
            length = np.stack([size for _, size in sizes], axis=1)
            place = np.r_[0, np.cumsum(length)]
            out = np.empty(place[-1], np.uint8)
            for i, (data, (start, size)) in enumerate(zip(source, sizes)):
                out[ranges(place[i:-1:3], size)] = data[ranges(start, size)]
            conversation = part["conversation"].to_numpy()
            first = np.flatnonzero(np.r_[True, conversation[1:] != conversation[:-1]])
            edges = place[np.r_[first, n] * 3]
            formatted = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(edges.astype("<i4")), pa.py_buffer(out)])
            learnt = np.flatnonzero(part["learnt"].to_numpy(zero_copy_only=False))
            row = np.searchsorted(first, learnt, side="right") - 1
            begin = place[learnt * 3 + 1] - edges[row]
            spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(begin + length[learnt, 1])], ["start", "stop"])
            mask = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(first) + 1)).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays([pa.array(conversation[first]), part["place"].take(pa.array(first)), formatted, mask], ["conversation", "place", "text", "loss"])


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text", learnt_role: str = "assistant") -> DataFrame:
    """Format conversations, and mark the texts of ``learnt_role`` for the loss.

    Returns ``conversation``, ``place``, ``text`` and ``loss``: the byte
    ranges of ``text`` under the loss mask.  A conversation has one row, or
    several that follow one another by ``place`` if it is long or ends one
    task's share and begins the next one's: rows are range-partitioned by
    conversation and turn, so that no conversation has to fit into one task.

    Turns are ordered by number, then role, then text; repeated rows stay.
    Null roles and texts count as empty, and turns without a conversation id
    form one conversation, with a null id.  Extra columns may have any name.
    """
    role = F.coalesce(F.col(role_column), F.lit(""))
    rows = turns.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("conversation"), F.col(turn_column).cast("long").alias("turn"),
        F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("header"),
        escaped(F.col(text_column)).alias("text"), (role == learnt_role).alias("learnt"),
    )
    order = ["conversation", "turn", "header", "text"]
    # Partitions are in order, and so are the rows of each: the identifier grows along every conversation.
    # Bounds between partitions are sampled, so they hold the beginnings of turns, which are in the same order.
    rows = rows.repartitionByRange("conversation", "turn", F.left(F.concat("header", "text"), F.lit(64))).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    found = rows.mapInArrow(_assembled, "conversation long, place long, text string, loss array<struct<start: long, stop: long>>")
    return found.withColumn("conversation", F.nullif("conversation", F.lit(_NO_ID)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, turns, loss, counts = None, None, None, [0, 0, 0]

    def row() -> pa.RecordBatch:
        values = [current[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

    for batch in batches:
        for conversation, text, mask in zip(batch["conversation"].to_pylist(), batch["text"].to_pylist(), batch["loss"].to_pylist()):
            if current != (conversation,):
                if current:
                    yield row()
                current, turns, loss, counts = (conversation,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            data = text.encode()
            for role, content in _TURN.findall(data):
                role = unescaped(role.decode().replace(BREAK, "\n"))
                turns.update(f"{role}\n{unescaped(content.decode())}\n".encode())
                counts[0] += 1
            for span in mask:
                learnt = unescaped(data[span["start"]: span["stop"]].decode())
                loss.update(learnt.encode())
                counts[1] += len(learnt)
            counts[2] += len(text)
    if current:
        yield row()


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, from its formatted text alone: turns, characters, and digests of the turns and of the text under the loss mask."""
    ordered = formatted.repartition("conversation").sortWithinPartitions("conversation", "place").select("conversation", "text", "loss")
    return ordered.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
