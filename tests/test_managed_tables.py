"""Versioned tables, change tables and partitioned tables."""

import os

from comparison import normalized
from wikiroute.plans.log_queries import view_log
from wikiroute.plans.state_queries import profile_state, profile_state_merge
from wikiroute.plans.table_jobs import read_events_table, write_events_table
from wikiroute.sources.managed import ChangelogTable, VersionedTable
from wikiroute.sources.tables import run_dir, shared_dir

SCHEMA = "k STRING, v INT"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_change_table_keeps_latest_row_per_key_across_replays_and_compaction(spark, scratch):
    table = ChangelogTable(spark, os.path.join(scratch, "t"), keys=["k"], compact_every=2)
    table.write(0, _df(spark, [("a", 1), ("b", 1)]))
    table.write(1, _df(spark, [("a", 2)]))
    table.write(1, _df(spark, [("a", 2)]))  # a replayed batch changes nothing
    table.write(2, _df(spark, [("c", 3)]))  # compaction
    table.write(3, _df(spark, [("b", 4)]))
    assert sorted(map(tuple, table.read(SCHEMA).collect())) == [("a", 2), ("b", 4), ("c", 3)]
    assert os.path.isdir(os.path.join(scratch, "t", "snapshots"))


def test_change_table_kept_apart_reads_only_wanted_files(spark, scratch):
    table = ChangelogTable(spark, os.path.join(scratch, "t"), keys=["k"], compact_every=2, partition_by=["k"])
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("b", 3), (None, 5)], [], [("c", 4)]]):
        table.write(batch, _df(spark, rows))
    assert sorted(map(str, map(tuple, table.read("v INT, k STRING").collect()))) == ["('a', 2)", "('b', 3)", "('c', 4)", "(None, 5)"]
    some = table.read(SCHEMA).where("k = 'a'")
    assert [tuple(r) for r in some.collect()] == [("a", 2)]
    scans = [line for line in some._jdf.queryExecution().toString().splitlines() if "FileScan" in line]
    assert scans and all("PartitionFilters: [isnotnull(k" in line for line in scans)


def test_unpublished_version_is_invisible(spark, scratch):
    root = os.path.join(scratch, "v")
    table = VersionedTable(spark, root)
    assert table.read("data", SCHEMA).count() == 0
    table.write({"data": _df(spark, [("a", 1)])})
    _df(spark, [("x", 9)]).write.parquet(os.path.join(root, "v=00000002", "data"))
    assert table.current_version() == 1
    assert [tuple(r) for r in table.read("data").collect()] == [("a", 1)]
    assert table.write({"data": _df(spark, [("b", 2)])}) == 3


def test_log_merged_in_parts_gives_the_state_of_one_merge_despite_an_interruption(spark, data_root, scratch):
    folder, root = f"{data_root}/sf0.001", os.path.join(scratch, "state")
    for part in (0, 1):
        view_log(spark, folder).where(f"line_no % 2 = {part}").write.parquet(os.path.join(scratch, str(part), "view_log.parquet"))
        profile_state(spark, folder).write.parquet(os.path.join(scratch, str(part), "profile_state.parquet"))
    first = normalized(profile_state_merge(spark, os.path.join(scratch, "0"), root).collect())
    # A write that died before its marker.
    _df(spark, [("x", 9)]).write.parquet(os.path.join(root, "v=00000002", "data"))
    assert normalized(VersionedTable(spark, root).read().collect()) == first
    both = normalized(profile_state_merge(spark, os.path.join(scratch, "1"), root).collect())
    assert both != first
    assert both == normalized(profile_state_merge(spark, folder).collect())


def test_event_date_is_a_date_without_any_times(spark, scratch):
    lines = spark.createDataFrame([("s|en|never|u|/wiki?a=1&c=2", "f", 1)], "raw STRING, log_file STRING, line_no BIGINT")
    write_events_table(lines, os.path.join(scratch, "e"))
    assert dict(read_events_table(spark, os.path.join(scratch, "e")).dtypes)["event_date"] == "date"


def test_shared_folder_comes_from_the_session(spark):
    folder = shared_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    assert folder == (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(folder)
