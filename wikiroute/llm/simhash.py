"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of its shingles' hashes: the value
that more than half of them have.  Fingerprints that differ in few bits are
found by the generalised pigeonhole principle: the 64 bits are dealt into
partitions, correlated bits together, and each partition gets a threshold
of its own, such that two fingerprints within the total distance must be
within the threshold in at least one partition.  The thresholds are those
with the least estimated work, chosen by dynamic programming on the bits'
frequencies over all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroute.llm.arrays import Words, mixed, ranges, slices
from wikiroute.llm.groups import components, dealt, forest, pairs, whole_groups, written
from wikiroute.sources.tables import read_table

BITS = 64
HASH_SEED = 42
# Shingles that are hashed at a time.
SHINGLE_BLOCK = 1 << 16
# Work of one probe row (shuffled and sorted) in units of one compared pair.
PROBE_COST = 200.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
# Byte b as eight byte-wide counters, one for each of its bits.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprints(text: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of every text of a column, as unsigned 64-bit values; 0 for a text without words."""
    words = Words.of(text)
    count = np.diff(words.first)
    lowered = np.append(_LOWER[words.data], np.uint8(0))
    shingles = np.where(count > 0, np.maximum(1, count - shingle + 1), 0)
    edges = np.r_[0, np.cumsum(shingles)]
    ones = np.zeros((len(count), BITS), np.int64)
    for low in range(0, edges[-1], SHINGLE_BLOCK):
        at = np.arange(low, min(low + SHINGLE_BLOCK, edges[-1]))
        row = np.searchsorted(edges, at, side="right") - 1
        first = at - edges[row] + words.first[row]
        last = first + np.minimum(shingle, count[row])
        # The words of these shingles, joined by single spaces.
        held = slice(first[0], last[-1])
        size = words.stop[held] - words.start[held] + 1
        start = np.r_[0, np.cumsum(size)]
        joined = lowered[ranges(words.start[held], size)]
        joined[start[1:] - 1] = ord(" ")
        joined = joined.tobytes()
        places = zip(start[first - first[0]].tolist(), (start[last - first[0]] - 1).tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in places])
        hashes = np.frombuffer(hashes, ">u8").astype("<u8").view(np.uint8).reshape(-1, 8)
        # Count each bit in byte-wide counters over runs of at most 255 shingles, then over documents.
        new = np.r_[0, np.flatnonzero(np.diff(row)) + 1]
        runs = np.union1d(new, np.arange(0, len(at), 255))
        counts = np.add.reduceat(_SPREAD[hashes], runs, axis=0).view(np.uint8).reshape(-1, BITS)
        ones[row[new]] += np.add.reduceat(counts, np.searchsorted(runs, new), axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def _fingerprint(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text in slices(batch, batch["text"]):
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(fingerprints(text, shingle).view(np.int64))], ["id", "fingerprint"])

    return run


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together, over the batches of a task."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        bits = np.unpackbits(batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
        total += bits.T @ bits
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel().astype(np.int64))], ["i", "j", "n"])


def _partitions(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` partitions of like width, each grown by the bits most correlated with it."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for part in range(parts):
        width = len(left) // (parts - part)
        group = [min(left)]
        while len(group) < width:
            free = sorted(left - set(group))
            group.append(free[int(np.argmax(related[np.ix_(group, free)].sum(0)))])
        out.append(sorted(group))
        left -= set(group)
    return out


def _work(share: np.ndarray, n: int, bits: list[int], threshold: int) -> float:
    """Estimated work of probing one partition: its probe rows and the candidate pairs they bring."""
    if threshold < 0:
        return 0.0
    differ = 2 * share[bits] * (1 - share[bits])
    chance = np.zeros(threshold + 1)
    chance[0] = 1.0
    for p in differ:
        chance = chance * (1 - p) + np.r_[0.0, chance[:-1]] * p
    return PROBE_COST * n * sum(comb(len(bits), k) for k in range(threshold + 1)) + n * n / 2 * chance.sum()


def plan_partitions(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Partitions of the bits and their thresholds, with thresholds + 1 summing to ``distance + 1``, at the least estimated work."""
    share, best = np.diag(together) / max(n, 1), (np.inf, [])
    for parts in range(1, distance + 2):
        groups = _partitions(together, max(n, 1), parts)
        table = {0: (0.0, [])}
        for bits in groups:
            step: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in table.items():
                for threshold in range(-1, distance - spent + 1):
                    total = cost + _work(share, n, bits, threshold)
                    if total < step.get(spent + threshold + 1, (np.inf,))[0]:
                        step[spent + threshold + 1] = (total, [*chosen, (bits, threshold)])
            table = step
        best = min(best, table[distance + 1], key=lambda x: x[0])
    return [(bits, threshold) for bits, threshold in best[1] if threshold >= 0]


def _probes(plan: list[tuple[list[int], int]]):
    """Each fingerprint's own bucket in every partition, and those that it reaches by flipping bits up to the threshold."""
    flips = [
        (np.uint64(sum(1 << b for b in bits)), [np.uint64(sum(1 << b for b in c)) for k in range(threshold + 1) for c in combinations(bits, k)])
        for bits, threshold in plan
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch["fingerprint"].to_numpy().view(np.uint64)
            for part, (mask, changes) in enumerate(flips):
                for change in changes:
                    bucket = mixed(((value & mask) ^ change) + np.uint64(part))
                    yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), batch["fingerprint"], pa.array(np.full(len(value), change == 0))], ["bucket", "fingerprint", "home"])

    return run


def _near(distance: int):
    """Links between fingerprints of a bucket that differ in at most ``distance`` bits, as spanning forests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches):
            value, home = table["fingerprint"].to_numpy(), table["home"].to_numpy(zero_copy_only=False)
            for a, b in pairs(table, edges):
                near = (home[a] | home[b]) & (np.bitwise_count((value[a] ^ value[b]).view(np.uint64)) <= distance)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest(value[a[near]], value[b[near]])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others, by at most ``distance`` differing bits.

    Returns ``id``, ``fingerprint`` (long) and ``component`` (the least id
    that can be reached, the document's own included), one row for each row
    of ``docs``.  Texts without words, null ones included, have fingerprint
    0 and are linked like any other.  A null id counts as no id: such a row
    gets its component from the others, or null.  Other columns are not read.
    """
    found = written(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(_fingerprint(shingle), "id long, fingerprint long"), "fingerprints")
    distinct = written(found.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct_fingerprints")
    counts = distinct.select("fingerprint").mapInArrow(_bit_counts, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).collect()
    together = np.zeros((BITS, BITS))
    for i, j, n in counts:
        together[i, j] = n
    plan = plan_partitions(together, distinct.count(), distance)
    members = distinct.select("fingerprint").mapInArrow(_probes(plan), "bucket long, fingerprint long, home boolean")
    links = dealt(members, "fingerprint").mapInArrow(_near(distance), "a long, b long")
    linked = distinct.join(components(links), distinct.fingerprint == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    roots = linked.groupBy("root").agg(F.min("least").alias("component"))
    return found.join(linked.join(roots, "root").select("fingerprint", "component"), "fingerprint").select("id", "fingerprint", "component")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the least document id among its near duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
