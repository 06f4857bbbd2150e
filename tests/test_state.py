"""State merges, change sets and the incremental job."""

import datetime as dt
import os

from pyspark.sql import functions as F

from comparison import normalized
from wikiroute.operators import events as ev
from wikiroute.operators import profiles as pr
from wikiroute.plans import report_queries as rq
from wikiroute.plans.incremental import STATE_SCHEMA, IncrementalVisitReport, rows_of_files
from wikiroute.plans.log_queries import complete, view_log
from wikiroute.plans.state_queries import RUN_AT, profile_state
from wikiroute.plans.table_jobs import compact_log, compacted, read_compacted_log

ODD = "odd"


def test_merging_in_two_parts_equals_merging_at_once(spark, data_root):
    folder = f"{data_root}/{ODD}"
    views = complete(spark, folder).withColumn("_part", F.pmod(F.xxhash64("user_id", "timestamp"), F.lit(2)))
    state = profile_state(spark, folder)
    once = pr.merge_state(state, views.drop("_part"), RUN_AT)
    first = pr.merge_state(state, views.where("_part = 0").drop("_part"), RUN_AT)
    twice = pr.merge_state(first, views.where("_part = 1").drop("_part"), RUN_AT)
    assert normalized(once.collect()) == normalized(twice.collect())


def test_merge_from_empty_state_is_the_visit_report(spark, data_root):
    folder = f"{data_root}/{ODD}"
    empty = spark.createDataFrame([], STATE_SCHEMA)
    merged = pr.state_report(pr.merge_state(empty, complete(spark, folder), RUN_AT))
    assert [tuple(r) for r in merged.collect()] == [tuple(r) for r in rq.visit_report(spark, folder).collect()]


def test_unchanged_users_keep_their_rows(spark, data_root):
    folder = f"{data_root}/{ODD}"
    state = profile_state(spark, folder)
    merged = pr.merge_state(state, complete(spark, folder), RUN_AT)
    untouched = state.join(complete(spark, folder).select("user_id"), "user_id", "left_anti")
    kept = merged.join(untouched.select("user_id"), "user_id", "left_semi")
    assert normalized(kept.collect()) == normalized(untouched.select(*pr.STATE_COLUMNS).collect())


def _landing(spark, data_root):
    return compacted(view_log(spark, f"{data_root}/sf0.001"))


def test_incremental_runs_in_any_grouping_give_the_report(spark, data_root, scratch):
    landing = _landing(spark, data_root)
    want = [tuple(r) for r in rq.visit_report(spark, f"{data_root}/sf0.001").collect()]
    files = sorted(r.log_file for r in landing.select("log_file").distinct().collect())
    job = IncrementalVisitReport(spark, os.path.join(scratch, "inc"))
    # Files arrive in three uneven groups, the last group first.
    cut1, cut2 = len(files) // 5, len(files) // 2
    for group in (files[cut2:], files[:cut1], files[cut1:cut2]):
        arrived = landing.where(F.col("log_file").isin(group))
        job.run(arrived, run_at=dt.datetime(2024, 5, 8, tzinfo=dt.timezone.utc))
    assert job.run(landing) is None
    assert [tuple(r) for r in job.report().collect()] == want
    processed = job.processed_files()
    assert processed.count() == len(files) == processed.distinct().count()


def test_incremental_run_reads_only_dates_with_new_files(spark, scratch):
    # Made-up lines of two days; the second day's file arrives after the first run.
    schema = "raw STRING, log_file STRING, line_no BIGINT"
    first = spark.createDataFrame([("s|w|x|u|/w?a=1&c=1", "logs/2024/05/01/00/a.log", 1)], schema)
    second = spark.createDataFrame([("s|w|x|u|/w?a=1&c=1", "logs/2024/05/02/00/a.log", 1)], schema)
    folder = os.path.join(scratch, "log")
    job = IncrementalVisitReport(spark, os.path.join(scratch, "report"))
    compact_log(first, folder)
    job.run(read_compacted_log(spark, folder))
    compact_log(second, folder)
    log = read_compacted_log(spark, folder)
    rows = rows_of_files(log, job.fresh_files(log))
    assert [r.log_file for r in rows.collect()] == ["logs/2024/05/02/00/a.log"]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):]
    assert "2024-05-02" in filters and "2024-05-01" not in filters
    job.run(log)
    assert [r.user_id for r in job.report().collect()] == ["u"]


def test_incremental_rerun_after_a_failed_run(spark, data_root, scratch):
    landing = _landing(spark, data_root)
    root = os.path.join(scratch, "inc_fail")
    job = IncrementalVisitReport(spark, root)
    files = sorted(r.log_file for r in landing.select("log_file").distinct().collect())
    job.run(landing.where(F.col("log_file").isin(files[:10])))
    # A run that died after writing part of its version: a folder without its marker.
    broken = os.path.join(root, "v=00000002", "state")
    spark.createDataFrame([("x", 1)], "user_id STRING, visits INT").write.parquet(broken)
    assert job.table.current_version() == 1
    job.run(landing)
    want = [tuple(r) for r in rq.visit_report(spark, f"{data_root}/sf0.001").collect()]
    assert [tuple(r) for r in job.report().collect()] == want
    assert job.table.current_version() == 3


def test_state_changes_counts_add_up(spark, data_root):
    from wikiroute.plans.state_queries import state_changes

    folder = f"{data_root}/{ODD}"
    changes = state_changes(spark, folder)
    added = changes.agg(F.sum("visits_added")).first()[0]
    assert added == complete(spark, folder).count()
    inserts = changes.where("change = 'insert'")
    assert inserts.where(~F.col("first_changed") | ~F.col("last_changed")).count() == 0
    assert inserts.count() == complete(spark, folder).select("user_id").distinct().join(
        profile_state(spark, folder).select("user_id"), "user_id", "left_anti").count()


def test_lapsed_users_have_no_complete_view(spark, data_root):
    from wikiroute.plans.state_queries import lapsed_state_users

    folder = f"{data_root}/{ODD}"
    lapsed = lapsed_state_users(spark, folder)
    assert lapsed.join(ev.complete_events(ev.parse_events(view_log(spark, folder))), "user_id", "left_semi").count() == 0
    assert lapsed.where("days_since_last < 0").count() == 0
