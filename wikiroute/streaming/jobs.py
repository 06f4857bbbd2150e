"""Structured Streaming jobs over landing files of log lines.

Landing files hold rows ``raw, log_file, line_no``.  Every job reads them
as a file stream (new files are taken in modification-time order, a few
per micro-batch), keeps its progress in a checkpoint folder, and writes
through an exactly-once sink: Spark's file sink for appended tables, or a
:class:`~wikiroute.sources.managed.ChangelogTable` for keyed outputs updated
in place.  Stopping a job at any point and starting it again
with the same checkpoint resumes where it stopped, with no row lost or
counted twice.  Late lines are never dropped except by the watermarked job,
whose purpose that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikiroute.functions import logs
from wikiroute.operators import events as ev
from wikiroute.operators import profiles as pr
from wikiroute.operators.sessions import SESSION_GAP_SECONDS, sessions_of_buckets, view_buckets
from wikiroute.sources.managed import ChangelogTable

LANDING_SCHEMA = "raw STRING, log_file STRING, line_no BIGINT"
EVENT_TABLE_COLUMNS = ("log_file", "line_no", "user_id", "timestamp", "article_id", "wiki_id", "event_date")


def landing_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of the landing files under ``path``, ``files_per_batch`` new files per micro-batch."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# Partitions of a stream's state for each core.
STATE_PARTITIONS_PER_CORE = 2


def _start_with_few_state_partitions(writer, spark: SparkSession, available_now: bool) -> StreamingQuery:
    """Start a query whose state has a few partitions per core at most.

    Every partition writes files of its own in every micro-batch, and a
    stream cannot join small partitions.  A query keeps the settings it was
    started with, so the session gets its own back at once.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        return _trigger(writer, available_now).start()
    finally:
        spark.conf.set(name, before)


def typed_event_stream(lines: DataFrame) -> DataFrame:
    parsed = ev.parse_events(lines, keep=("log_file", "line_no"))
    return ev.with_event_date(parsed).select(*EVENT_TABLE_COLUMNS)


def start_events_ingest(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving line as a typed event to a table partitioned by event date.

    The file sink records each committed micro-batch in the table's own log,
    so a restarted job never writes a batch twice.
    """
    writer = (
        typed_event_stream(lines).writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def start_redelivery_removal(
    lines: DataFrame, table_path: str, checkpoint: str, remember: str = "1 hour", available_now: bool = True
) -> StreamingQuery:
    """Append each delivered line once, however often it is sent again.

    Copies agree in file and line number.  Files carry the hour they arrived
    in their path, and they come in that order.  This arrival hour is the
    stream's event time: once it has moved on by ``remember``, the line
    numbers of earlier files are forgotten, so the job's state holds the
    newest files only, however long the log.  ``remember`` must cover how far
    files may come out of order.  A path without an arrival hour stops the
    job, as its lines could not be told from late ones.
    """
    arrived = F.coalesce(logs.arrival_hour("log_file"), F.raise_error(F.concat(F.lit("no arrival hour in path "), "log_file")).cast("timestamp"))
    once = (
        lines.withColumn("arrived", arrived).withWatermark("arrived", remember)
        .dropDuplicatesWithinWatermark(["log_file", "line_no"]).select("raw", "log_file", "line_no")
    )
    writer = once.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint).outputMode("append")
    return _start_with_few_state_partitions(writer, lines.sparkSession, available_now)


def start_quarantine(
    lines: DataFrame, quarantine_path: str, events_path: str, checkpoint_root: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Set failing lines aside with their reason, and append passing lines as typed events.

    Two queries over the same stream, each with its own checkpoint and
    exactly-once file sink.
    """
    checked = ev.parse_checked(lines)
    bad = checked.where(F.col("reason").isNotNull()).select("raw", "log_file", "line_no", "reason")
    good = ev.with_event_date(checked.where(F.col("reason").isNull())).select(*EVENT_TABLE_COLUMNS)
    q1 = _trigger(
        bad.writeStream.format("parquet").option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_root}/quarantine").outputMode("append"),
        available_now,
    ).start()
    q2 = _trigger(
        good.writeStream.format("parquet").option("path", events_path)
        .option("checkpointLocation", f"{checkpoint_root}/events").partitionBy("event_date").outputMode("append"),
        available_now,
    ).start()
    return q1, q2


def read_file_sink(spark: SparkSession, path: str, columns) -> DataFrame:
    """Rows committed by a streaming file sink (read through its log, so half-written files are skipped)."""
    rows = spark.read.parquet(path)
    # The type of a partition column is guessed from the folders' names, which fails where all are NULL.
    return rows.select(*[F.col(c).cast("date") if c == "event_date" else c for c in columns])


def _timed_complete(lines: DataFrame) -> DataFrame:
    return ev.parse_events(lines).where(ev.is_complete() & F.col("timestamp").isNotNull())


REPORT_SCHEMA = "user_id STRING, is_same_article BOOLEAN, is_same_wiki BOOLEAN"


def start_visit_report(
    lines: DataFrame, output_root: str, checkpoint: str, available_now: bool = True, compact_every: int = 20
) -> StreamingQuery:
    """Keep per-user visit counts and end views in Spark's state store; keep the report table current.

    The streaming aggregate emits, per micro-batch, only the users whose
    state changed; those with two or more visits get a new report row in a
    :class:`~wikiroute.sources.managed.ChangelogTable`, so a batch costs in
    proportion to its changes.  Late lines update the state like any other,
    so they can move a user's first view.
    """
    table = ChangelogTable(lines.sparkSession, output_root, keys=["user_id"], compact_every=compact_every)
    order = pr.view_order()
    per_user = ev.complete_events(ev.parse_events(lines)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.min(order).alias("first"), F.max(order).alias("last")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        ends = batch.where("visits >= 2").select(
            "user_id",
            F.col("first.article").alias("first_article"), F.col("first.wiki").alias("first_wiki"),
            F.col("last.article").alias("last_article"), F.col("last.wiki").alias("last_wiki"),
        )
        table.write(batch_id, pr.edge_match_flags(ends).select("user_id", "is_same_article", "is_same_wiki"))

    writer = per_user.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now).start()


def read_visit_report(spark: SparkSession, output_root: str) -> DataFrame:
    """The current report of a :func:`start_visit_report` job, sorted by user id."""
    return ChangelogTable(spark, output_root, keys=["user_id"]).read(REPORT_SCHEMA).orderBy("user_id")


HOUR = ["wiki_id", "window_start"]
HOURLY_SCHEMA = "wiki_id STRING, window_start TIMESTAMP, views BIGINT, users BIGINT"
READER_SCHEMA = "wiki_id STRING, window_start TIMESTAMP, user_id STRING, views BIGINT, event_date DATE"


def start_wiki_hourly_views(
    lines: DataFrame, output_root: str, checkpoint: str, available_now: bool = True, compact_every: int = 20
) -> StreamingQuery:
    """Views and distinct users per wiki and event hour, updated as lines arrive, late lines included.

    The job's state is a table with one counter per (wiki, hour, user).  A
    micro-batch adds the counters of its own views, which are summed up with
    those of earlier batches, and only the hours they belong to are counted
    again.  That table is kept by date, and only the dates of these hours are
    read.  A job whose checkpoint still has these counters in Spark's state
    store has to start anew, with an empty output folder.
    """
    spark = lines.sparkSession
    readers = ChangelogTable(spark, f"{output_root}/readers", keys=["event_date", *HOUR, "user_id"], compact_every=compact_every, partition_by=["event_date"], merge={"views": F.sum})
    hours = ChangelogTable(spark, f"{output_root}/hours", keys=HOUR, compact_every=compact_every)
    keyed = _timed_complete(lines).select("wiki_id", logs.utc_hour_start("timestamp").alias("window_start"), "user_id")

    def publish(batch: DataFrame, batch_id: int) -> None:
        counters = batch.groupBy(*HOUR, "user_id").agg(F.count(F.lit(1)).alias("views"))
        readers.write(batch_id, counters.withColumn("event_date", logs.utc_date("window_start")))
        # The hours of one batch are few beside its counters; they give the dates to read, and then the hours to count.
        touched = readers.changes(batch_id, READER_SCHEMA).select("event_date", *HOUR).distinct().persist()
        dates = [row.event_date for row in touched.select("event_date").distinct().collect()]
        near = readers.read(READER_SCHEMA).where(F.col("event_date").isin(dates))
        hourly = near.join(touched.select(*HOUR), HOUR, "left_semi").groupBy(*HOUR).agg(
            F.sum("views").alias("views"), F.count(F.lit(1)).alias("users")
        )
        hours.write(batch_id, hourly)
        touched.unpersist()

    writer = keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now).start()


def read_wiki_hourly_views(spark: SparkSession, output_root: str) -> DataFrame:
    """The current counts of a :func:`start_wiki_hourly_views` job."""
    return ChangelogTable(spark, f"{output_root}/hours", keys=HOUR).read(HOURLY_SCHEMA)


def start_watermarked_hourly_views(
    lines: DataFrame, table_path: str, checkpoint: str, watermark: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Hourly views per wiki, each window written once after the watermark passes it.

    The watermark trails the latest event time seen by ``watermark``.  A
    window is finalized, appended once and its state dropped when the
    watermark passes its end; lines for a finalized window are dropped.
    Lines behind the watermark whose window is still open (the watermark
    moves between micro-batches) are still counted, as Spark guarantees
    only that lines within the delay are never lost.
    """
    timed = _timed_complete(lines)
    windows = (
        timed.withWatermark("timestamp", watermark)
        .groupBy("wiki_id", F.window("timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("views"))
        .select("wiki_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views")
    )
    writer = (
        windows.writeStream.format("parquet").option("path", table_path)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _trigger(writer, available_now).start()


BUCKET = ["user_id", "time_bucket"]
BUCKET_SCHEMA = (
    "user_id STRING, time_bucket BIGINT, views BIGINT, "
    "first STRUCT<ts: TIMESTAMP, article: STRING, wiki: STRING>, "
    "last STRUCT<ts: TIMESTAMP, article: STRING, wiki: STRING>"
)
# How summaries of one bucket's views are put together.
BUCKET_MERGE = {"views": F.sum, "first": F.min, "last": F.max}


def start_user_sessions(
    lines: DataFrame,
    output_root: str,
    checkpoint: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Sessionize each user's timed views as they arrive, late views included.

    The users' session state is a table with one summary per user and time
    bucket, as :func:`~wikiroute.operators.sessions.view_buckets` defines
    them, so a very active user's state is spread over many tasks, and no
    state has to fit in memory, however long the log.  A micro-batch adds
    the summaries of its own views, which are merged with those of earlier
    batches; :func:`read_user_sessions` numbers the sessions from them.
    """
    table = ChangelogTable(lines.sparkSession, output_root, keys=BUCKET, compact_every=compact_every, merge=BUCKET_MERGE)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, view_buckets(batch, gap_seconds))

    writer = _timed_complete(lines).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now).start()


def read_user_sessions(spark: SparkSession, output_root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The current sessions of a :func:`start_user_sessions` job with the same gap."""
    return sessions_of_buckets(ChangelogTable(spark, output_root, keys=BUCKET, merge=BUCKET_MERGE).read(BUCKET_SCHEMA), gap_seconds)
