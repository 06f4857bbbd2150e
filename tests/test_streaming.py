"""Streaming jobs: final results equal the batch results, across stops and restarts, late lines included."""

import os
import time

from comparison import normalized
from wikiroute.operators import events as ev
from wikiroute.operators import profiles as pr
from wikiroute.operators import sessions as se
from wikiroute.plans.table_jobs import typed_events
from wikiroute.sources.managed import ChangelogTable
from wikiroute.streaming import jobs


def _landing(spark, data_root, folder, groups=4):
    """Write the small log as ``groups`` landing files, one write after another."""
    log = spark.read.parquet(f"{data_root}/sf0.001/view_log.parquet")
    files = sorted(r.log_file for r in log.select("log_file").distinct().collect())
    step = -(-len(files) // groups)
    parts = [files[i:i + step] for i in range(0, len(files), step)]
    for part in parts:
        log.where(log.log_file.isin(part)).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return log


def _run_in_two_goes(spark, start, source, out, checkpoint):
    # First go: one file, then stop; second go: the rest, from the same checkpoint.
    q = start(jobs.landing_stream(spark, source, files_per_batch=1), out, checkpoint, available_now=False)
    deadline = time.time() + 120
    while q.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    q = start(jobs.landing_stream(spark, source, files_per_batch=1), out, checkpoint, available_now=True)
    q.awaitTermination()


def test_events_ingest_is_exactly_once_across_restart(spark, data_root, scratch):
    source = os.path.join(scratch, "landing")
    log = _landing(spark, data_root, source)
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _run_in_two_goes(spark, jobs.start_events_ingest, source, out, ckpt)
    # A third start finds nothing new and writes nothing.
    jobs.start_events_ingest(jobs.landing_stream(spark, source), out, ckpt).awaitTermination()
    got = jobs.read_file_sink(spark, out, jobs.EVENT_TABLE_COLUMNS).collect()
    assert normalized(got) == normalized(typed_events(log).collect())


def test_visit_report_stream_survives_restart(spark, data_root, scratch):
    source = os.path.join(scratch, "landing")
    log = _landing(spark, data_root, source, groups=6)
    out, ckpt = os.path.join(scratch, "report"), os.path.join(scratch, "ckpt")

    def start(lines, out_root, checkpoint, available_now):
        # Compact every second batch, so reads fold snapshots and changes.
        return jobs.start_visit_report(lines, out_root, checkpoint, available_now, compact_every=2)

    _run_in_two_goes(spark, start, source, out, ckpt)
    assert os.path.isdir(os.path.join(out, "snapshots"))
    want = pr.visit_report(ev.complete_events(ev.parse_events(log))).collect()
    assert [tuple(r) for r in jobs.read_visit_report(spark, out).collect()] == [tuple(r) for r in want]


def test_hourly_views_stream_counts_late_lines(spark, data_root, scratch):
    source = os.path.join(scratch, "landing")
    log = _landing(spark, data_root, source)
    out, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    _run_in_two_goes(spark, jobs.start_wiki_hourly_views, source, out, ckpt)
    from pyspark.sql import functions as F
    from wikiroute.functions import logs

    timed = ev.timed(ev.complete_events(ev.parse_events(log)))
    want = timed.groupBy("wiki_id", logs.utc_hour_start("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("user_id").alias("users"))
    assert normalized(jobs.read_wiki_hourly_views(spark, out).collect()) == normalized(want.collect())


def test_quarantine_stream_equals_batch(spark, data_root, scratch):
    source = os.path.join(scratch, "landing")
    log = _landing(spark, data_root, source)
    q1, q2 = jobs.start_quarantine(jobs.landing_stream(spark, source, 2), os.path.join(scratch, "q"),
                                   os.path.join(scratch, "e"), os.path.join(scratch, "ckpt"))
    q1.awaitTermination()
    q2.awaitTermination()
    got = jobs.read_file_sink(spark, os.path.join(scratch, "q"), ("raw", "log_file", "line_no", "reason")).collect()
    assert normalized(got) == normalized(ev.log_quarantine(log).collect())
    passed = jobs.read_file_sink(spark, os.path.join(scratch, "e"), jobs.EVENT_TABLE_COLUMNS).count()
    assert passed + len(got) == log.count()


def test_late_view_joins_two_sessions_and_touches_one_bucket(spark, scratch):
    # Made-up lines: two sessions over 30 minutes apart, then a late view between them.
    source, out = os.path.join(scratch, "landing"), os.path.join(scratch, "sessions")
    found = []
    for i, times in enumerate([["10:00", "11:00"], ["10:30"]]):
        rows = [(f"s|w|<134>2024-05-01T{t}:00Z|u|/w?a={i}&c=1", f"f{i}", n) for n, t in enumerate(times)]
        # The first batch also has another reader, whom the second one leaves alone.
        rows += [("s|w|<134>2024-05-01T10:00:00Z|v|/w?a=1&c=1", "f0", 9)] if i == 0 else []
        spark.createDataFrame(rows, jobs.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        jobs.start_user_sessions(jobs.landing_stream(spark, source), out, os.path.join(scratch, "ckpt")).awaitTermination()
        found.append(sorted((r.user_id, r.session_no, r.views) for r in jobs.read_user_sessions(spark, out).collect()))
    assert found == [[("u", 1, 1), ("u", 2, 1), ("v", 1, 1)], [("u", 1, 3), ("v", 1, 1)]]
    changes = ChangelogTable(spark, out, keys=jobs.BUCKET).changes(1, jobs.BUCKET_SCHEMA)
    assert [(r.user_id, r.views) for r in changes.collect()] == [("u", 1)]


def test_hourly_batch_writes_only_touched_hours(spark, scratch):
    # Made-up lines: two hours, then one more reader of the first hour.
    source, out = os.path.join(scratch, "landing"), os.path.join(scratch, "hourly")
    for i, views in enumerate([[("10:00", "u"), ("12:00", "u")], [("10:40", "v"), ("10:50", "u")]]):
        rows = [(f"s|w|<134>2024-05-01T{t}:00Z|{user}|/w?a=1&c=1", f"f{i}", n) for n, (t, user) in enumerate(views)]
        spark.createDataFrame(rows, jobs.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        jobs.start_wiki_hourly_views(jobs.landing_stream(spark, source), out, os.path.join(scratch, "ckpt")).awaitTermination()
    changes = ChangelogTable(spark, os.path.join(out, "hours"), keys=jobs.HOUR).changes(1, jobs.HOURLY_SCHEMA)
    assert [(r.window_start.hour, r.views, r.users) for r in changes.collect()] == [(10, 3, 2)]
    got = sorted((r.window_start.hour, r.views, r.users) for r in jobs.read_wiki_hourly_views(spark, out).collect())
    assert got == [(10, 3, 2), (12, 1, 1)]


def test_hourly_batch_adds_its_own_counters(spark, scratch):
    # Made-up lines: one reader comes back in each batch, one has an empty id; every second batch is folded into a snapshot.
    source, out = os.path.join(scratch, "landing"), os.path.join(scratch, "hourly")
    for i, users in enumerate([["u", "u", ""], ["u"], ["", "u"], ["v", "v"]]):
        rows = [(f"s|w|<134>2024-05-01T10:0{n}:00Z|{user}|/w?a=1&c=1", f"f{i}", n) for n, user in enumerate(users)]
        spark.createDataFrame(rows, jobs.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = jobs.start_wiki_hourly_views(jobs.landing_stream(spark, source), out, os.path.join(scratch, "ckpt"), compact_every=2)
        query.awaitTermination()
        assert not query.recentProgress[0]["stateOperators"]
    changes = ChangelogTable(spark, os.path.join(out, "readers"), keys=jobs.HOUR).changes(2, jobs.READER_SCHEMA)
    assert sorted((r.user_id, r.views) for r in changes.collect()) == [("", 1), ("u", 1)]
    assert [(r.views, r.users) for r in jobs.read_wiki_hourly_views(spark, out).collect()] == [(8, 3)]


def test_sessions_stream_equals_batch_sessions(spark, data_root, scratch):
    source = os.path.join(scratch, "landing")
    log = _landing(spark, data_root, source, groups=6)
    out, ckpt = os.path.join(scratch, "sessions"), os.path.join(scratch, "ckpt")

    def start(lines, out_root, checkpoint, available_now):
        return jobs.start_user_sessions(lines, out_root, checkpoint, available_now=available_now, compact_every=2)

    _run_in_two_goes(spark, start, source, out, ckpt)
    batch = se.user_sessions(ev.timed(ev.complete_events(ev.parse_events(log))))
    assert normalized(jobs.read_user_sessions(spark, out).collect()) == normalized(batch.collect())


def test_watermark_drops_lines_for_finalized_windows(spark, scratch):
    # Made-up lines, one landing file each: on-time hours 10 and 11, then 15,
    # then a line for hour 10 arriving after that window was finalized, then 19.
    times = ["10:10", "11:10", "15:10", "15:20", "10:20", "19:00"]
    source = os.path.join(scratch, "landing")
    for i, t in enumerate(times):
        row = (f"s|l|<134>2024-05-01T{t}:00Z|u|/w?a=1&c=1", f"f{i}", 1)
        spark.createDataFrame([row], jobs.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)
    out = os.path.join(scratch, "wm")
    jobs.start_watermarked_hourly_views(jobs.landing_stream(spark, source, 1), out, os.path.join(scratch, "ckpt")).awaitTermination()
    got = sorted((r.window_start.hour, r.views) for r in jobs.read_file_sink(spark, out, ("window_start", "views")).collect())
    assert got == [(10, 1), (11, 1), (15, 2)]


def test_redelivered_lines_pass_once_across_restarts(spark, data_root, scratch):
    source, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "table", "ckpt"))
    log = spark.read.parquet(f"{data_root}/odd/view_log.parquet").select("raw", "log_file", "line_no")
    files = sorted(r.log_file for r in log.select("log_file").distinct().collect())
    third = -(-len(files) // 3)
    for start in range(0, len(files), third):
        part = log.where(log.log_file.isin(files[start: start + third]))
        part.coalesce(1).write.mode("append").parquet(source)
        jobs.start_redelivery_removal(jobs.landing_stream(spark, source), out, ckpt).awaitTermination()
        # The newest file is sent once more, and the job started again.
        part.where(part.log_file == files[start: start + third][-1]).coalesce(1).write.mode("append").parquet(source)
        query = jobs.start_redelivery_removal(jobs.landing_stream(spark, source), out, ckpt)
        query.awaitTermination()
    found = jobs.read_file_sink(spark, out, ("raw", "log_file", "line_no"))
    assert normalized(found.collect()) == normalized(ev.redelivery_dedup(log).collect())
    # Lines of files long past are forgotten.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 0.05 * log.count()


def test_state_of_redelivery_job_has_few_partitions(spark, scratch):
    source, cores = os.path.join(scratch, "landing"), spark.sparkContext.defaultParallelism
    spark.createDataFrame([("x", "logs/2024/05/01/00/a.log", 1)], jobs.LANDING_SCHEMA).write.parquet(source)
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, 5 * cores)
    try:
        query = jobs.start_redelivery_removal(jobs.landing_stream(spark, source), os.path.join(scratch, "table"), os.path.join(scratch, "ckpt"))
        assert spark.conf.get(name) == str(5 * cores)
    finally:
        spark.conf.set(name, before)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == jobs.STATE_PARTITIONS_PER_CORE * cores


def test_views_of_one_bucket_are_merged_without_state_in_memory(spark, scratch):
    # Made-up lines: views of one half hour in three batches, the second of which is late; the last batch is compacted.
    source, out = os.path.join(scratch, "landing"), os.path.join(scratch, "sessions")
    for i, time_of_day in enumerate(["10:10", "10:05", "10:20"]):
        row = (f"s|w|<134>2024-05-01T{time_of_day}:00Z|u|/w?a={i}&c=1", f"f{i}", 1)
        spark.createDataFrame([row], jobs.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = jobs.start_user_sessions(jobs.landing_stream(spark, source), out, os.path.join(scratch, "ckpt"), compact_every=2)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    found = [(r.session_no, r.views, r.first_article, r.last_article) for r in jobs.read_user_sessions(spark, out).collect()]
    assert found == [(1, 3, "1", "2")]
