"""From raw log lines to typed view events, and the filters applied to them.

All operators keep one output row per input row unless they are filters,
and none of them shuffles except :func:`repeat_visitor_events` (grouping by
user) and :func:`redelivery_dedup` (grouping by landing file and line).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiroute.functions import logs

EVENT_COLUMNS = ("user_id", "timestamp", "article_id", "wiki_id")


def log_tokens(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """``raw`` and its pipe-separated fields as ``tokens``."""
    return lines.select(raw, logs.tokenize(raw).alias("tokens"))


def request_param_split(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """``raw`` and its request field split into ``parameters`` (path first)."""
    return lines.select(raw, logs.request_parameters(logs.tokenize(raw)).alias("parameters"))


def log_event_time(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """``raw`` and its UTC ``event_time``, NULL when missing or invalid."""
    return lines.select(raw, logs.event_time(logs.tokenize(raw)).alias("event_time"))


def log_user_extract(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """``raw`` and its ``user_id`` (field 3, unchanged)."""
    return lines.select(raw, logs.user_id(logs.tokenize(raw)).alias("user_id"))


def request_param_lookup(lines: DataFrame, key: str, raw: str = "raw") -> DataFrame:
    """``raw`` and the ``value`` of request parameter ``key``."""
    request = logs.field(logs.tokenize(raw), logs.REQUEST_FIELD)
    return lines.select(raw, logs.request_param(key, request).alias("value"))


def parse_events(lines: DataFrame, raw: str = "raw", keep: Sequence[str] = ()) -> DataFrame:
    """Typed views: ``user_id``, ``timestamp``, ``article_id``, ``wiki_id``, after the ``keep`` columns.

    One row per line, none dropped.  Each line is split once, and the four
    fields are emitted through ``inline`` of a one-element array: Catalyst
    cannot copy generator output into later filters, so a filter on the ids
    does not repeat the parsing.
    """
    tokens = F.inline(F.array(F.struct(logs.tokenize(raw).alias("_tokens"))))
    split = lines.select(*keep, tokens)
    request = logs.field("_tokens", logs.REQUEST_FIELD)
    fields = F.struct(
        logs.user_id("_tokens").alias("user_id"),
        logs.event_time("_tokens").alias("timestamp"),
        logs.request_param(logs.ARTICLE_KEY, request).alias("article_id"),
        logs.request_param(logs.WIKI_KEY, request).alias("wiki_id"),
    )
    return split.select(*keep, F.inline(F.array(fields)))


def is_complete(article: str = "article_id", wiki: str = "wiki_id") -> Column:
    """A view is complete when both ids are present; ``''`` counts as present."""
    return F.col(article).isNotNull() & F.col(wiki).isNotNull()


def complete_events(events: DataFrame) -> DataFrame:
    """Views whose article id and wiki id are both non-NULL; repeats kept."""
    return events.where(is_complete())


def timed(events: DataFrame) -> DataFrame:
    """Views with a valid event time."""
    return events.where(F.col("timestamp").isNotNull())


def repeat_visitor_events(complete: DataFrame, min_events: int = 2, user: str = "user_id") -> DataFrame:
    """Every view of users with at least ``min_events`` views in ``complete``.

    The count is a partial-then-final aggregate, so a user holding a large
    share of all rows costs no single task more than its partition; the
    semi join back to the rows is split by adaptive execution when one key
    is skewed.
    """
    counts = complete.groupBy(user).count().where(F.col("count") >= min_events).select(user)
    return complete.join(counts, on=user, how="left_semi")


def redelivery_dedup(lines: DataFrame) -> DataFrame:
    """One row per (log_file, line_no): re-delivered copies of a line collapse to one.

    Lines are dealt out first: hardly any is a copy, and looking for copies
    in each part of the input as well would sort all of its lines there.
    """
    return lines.repartition("log_file", "line_no").dropDuplicates(["log_file", "line_no"])


def parse_checked(lines: DataFrame, raw: str = "raw", keep: Sequence[str] = ("raw", "log_file", "line_no")) -> DataFrame:
    """The ``keep`` columns, the four event fields and ``reason``, parsing each line once.

    ``reason`` is the first failing quarantine check (NULL for a line that
    gives a complete, timed view), computed from the parsed fields.
    """
    tokens = F.inline(F.array(F.struct(logs.tokenize(raw).alias("_tokens"))))
    split = lines.select(*keep, tokens)
    request = logs.field("_tokens", logs.REQUEST_FIELD)
    fields = F.struct(
        F.size("_tokens").alias("_fields"),
        logs.user_id("_tokens").alias("user_id"),
        logs.event_time("_tokens").alias("timestamp"),
        logs.request_param(logs.ARTICLE_KEY, request).alias("article_id"),
        logs.request_param(logs.WIKI_KEY, request).alias("wiki_id"),
    )
    parsed = split.select(*keep, F.inline(F.array(fields)))
    reason = (
        F.when(F.col("_fields") < 5, F.lit("fields"))
        .when(F.col("timestamp").isNull(), F.lit("time"))
        .when(F.col("article_id").isNull(), F.lit("article"))
        .when(F.col("wiki_id").isNull(), F.lit("wiki"))
    )
    return parsed.withColumn("reason", reason).drop("_fields")


def with_quarantine_reason(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """``lines`` with a ``reason`` column: the first failing check, NULL for good lines."""
    return parse_checked(lines, raw, keep=lines.columns).select(*lines.columns, "reason")


def log_quarantine(lines: DataFrame) -> DataFrame:
    """Lines set aside, with the first reason they fail: raw, log_file, line_no, reason."""
    return (
        with_quarantine_reason(lines.select("raw", "log_file", "line_no"))
        .where(F.col("reason").isNotNull())
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """``events`` with ``event_date``, the UTC date of ``timestamp`` (NULL when untimed)."""
    return events.withColumn("event_date", logs.utc_date("timestamp"))
