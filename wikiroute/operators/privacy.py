"""Removing users from tables, and hiding who they are in a log that others may read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiroute.functions import logs

SHA256_BLOCK = 64


def held_rows(rows: DataFrame, user: Column, erased: DataFrame) -> DataFrame:
    """The rows of the users in ``erased`` (column ``user_id``); ids match as exact strings."""
    listed = erased.select(F.col("user_id").alias("_erased"))
    return rows.join(listed, user == F.col("_erased"), "left_semi")


def without_users(rows: DataFrame, user: Column, erased: DataFrame) -> DataFrame:
    """All other rows, unchanged.  A row without a user id is nobody's and stays.

    The rows are not grouped by user: Spark broadcasts a short list, and
    splits a user with many rows over several tasks where it has to shuffle.
    """
    listed = erased.select(F.col("user_id").alias("_erased"))
    return rows.join(listed, user == F.col("_erased"), "left_anti")


def key_pads(rows: DataFrame, key: bytes) -> Column:
    """The two key blocks of an HMAC-SHA-256, as one value that a query over ``rows`` can use.

    They come from a subquery, so that the key stands neither in the query's
    plan nor in what Spark logs of it.
    """
    if len(key) < 16:
        raise ValueError("a key has at least 16 bytes")
    if len(key) > SHA256_BLOCK:
        raise ValueError(f"a key has at most {SHA256_BLOCK} bytes")
    block = key.ljust(SHA256_BLOCK, b"\0")
    pads = [(bytes(b ^ 0x36 for b in block), bytes(b ^ 0x5C for b in block))]
    return rows.sparkSession.createDataFrame(pads, "inner binary, outer binary").select(F.struct("inner", "outer")).scalar()


def pseudonym(user: Column, pads: Column) -> Column:
    """The HMAC-SHA-256 of a user id, in hexadecimal: the same under one key, and untraceable without it."""
    inner = F.unhex(F.sha2(F.concat(pads["inner"], F.encode(user, "UTF-8")), 256))
    return F.sha2(F.concat(pads["outer"], inner), 256)


def pseudonymized_lines(lines: DataFrame, key: bytes, raw: str = "raw") -> DataFrame:
    """Log lines whose user field holds the user's pseudonym; all other text and columns stay.

    Lines too short for a user field stay as they are.  The empty user id has
    a pseudonym like any other.
    """
    pads = key_pads(lines, key)
    tokens = F.inline(F.array(F.struct(logs.tokenize(raw).alias("_tokens"))))
    split = lines.select("*", tokens)
    before, after = F.slice("_tokens", 1, logs.USER_FIELD), F.slice("_tokens", logs.USER_FIELD + 2, 1 << 30)
    hidden = F.concat_ws("|", before, pseudonym(logs.user_id("_tokens"), pads), after)
    return split.select(*[F.when(F.size("_tokens") > logs.USER_FIELD, hidden).otherwise(F.col(c)).alias(c) if c == raw else c for c in lines.columns])
