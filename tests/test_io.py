"""Text and CSV sources and sinks: exact round trips, file counts, headers and ordering."""

import glob
import os

from wikiroute.plans import log_to_csv
from wikiroute.sources.csv import read_csv_folder, write_csv_folder
from wikiroute.sources.text import read_text_log


def test_text_scan_splits_any_line_ending_and_keeps_bytes(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "a.log"), "wb") as f:
        f.write("one|x \n\ntwo|näïve|\r\nthree\rfour".encode("utf-8"))
    with open(os.path.join(folder, "sub", "b.log"), "wb") as f:
        f.write(b"five  \n")
    got = sorted(r.raw for r in read_text_log(spark, folder).collect())
    assert got == sorted(["one|x ", "", "two|näïve|", "three", "four", "five  "])


def test_csv_round_trip_keeps_empty_and_null_apart(spark, scratch):
    rows = [("", 1, 2), (None, 3, None), (" a ", None, 5), ("b,c", 6, 7), ('q"q', 8, 9), ("x", None, None)] * 3
    df = spark.createDataFrame(rows, "user STRING, value INT, time INT")
    folder = os.path.join(scratch, "csv")
    write_csv_folder(df, folder, partitions=2)
    back = read_csv_folder(spark, folder).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_csv_sink_bounds_files_writes_headers_and_replaces(spark, scratch):
    folder = os.path.join(scratch, "sink")
    big = spark.range(0, 5000).selectExpr("cast(id as string) as user", "cast(id % 7 as int) as value", "cast(id as int) as time").repartition(20)
    write_csv_folder(big, folder, partitions=50)
    write_csv_folder(big.limit(10).repartition(4), folder, partitions=3)
    files = glob.glob(os.path.join(folder, "part-*"))
    assert 1 <= len(files) <= 3
    for path in files:
        with open(path) as f:
            assert f.readline().strip() == "user,value,time"
    assert read_csv_folder(spark, folder).count() == 10


def test_report_job_sorts_across_files_and_keeps_spaces(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    # Made-up log lines; users chosen so their order spans several files.
    users = [f"u{i:03d}" for i in range(60)] + [" lead", "", "Upper"]
    lines = []
    for u in users:
        lines.append(f"s|en|<134>2024-05-01T09:00:00Z|{u}|/wiki?a=1&c=2")
        lines.append(f"s|en|<134>2024-05-01T10:00:00Z|{u}|/wiki?a=1&c=2")
    with open(os.path.join(source, "x.log"), "w") as f:
        f.write("\n".join(lines[: len(lines) // 2]) + "\n")
    with open(os.path.join(source, "y.log"), "w") as f:
        f.write("\n".join(lines[len(lines) // 2:]) + "\n")
    out = os.path.join(scratch, "out")
    back = log_to_csv.log_to_csv_report(spark, source, out, partitions=4)
    files = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    assert 1 <= len(files) <= 4
    ordered = []
    for path in files:
        with open(path) as f:
            assert f.readline().strip() == "user_id,is_same_article,is_same_wiki"
            ordered += [line for line in f.read().splitlines()]
    ids = [r.user_id for r in spark.read.schema(log_to_csv.REPORT_SCHEMA).csv(files, header=True, nullValue="\u0000").collect()]
    assert ids == sorted(users, key=lambda u: u.encode())
    assert sorted(r.user_id for r in back.collect()) == sorted(users)
    assert any(line.startswith('""') for line in ordered)
    assert any(line.startswith(" lead") for line in ordered)


def test_command_line_runs_locally(scratch):
    import subprocess
    import sys

    source = os.path.join(scratch, "cli_in")
    os.makedirs(source)
    with open(os.path.join(source, "a.log"), "w") as f:
        f.write("s|en|<134>2024-05-01T09:00:00Z|u1|/wiki?a=1&c=2\ns|en|<134>2024-05-01T10:00:00Z|u1|/wiki?a=3&c=2\n")
    out = os.path.join(scratch, "cli_out")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    subprocess.run([sys.executable, "-m", "wikiroute.plans.log_to_csv", "-i", source, "-o", out, "--local"],
                   check=True, env=env, timeout=300, capture_output=True)
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*.csv"))))
    assert "u1,false,true" in text


def test_events_table_replaces_only_the_dates_in_its_input(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from comparison import normalized
    from wikiroute.plans import table_jobs
    from wikiroute.plans.log_queries import view_log

    lines = view_log(spark, f"{data_root}/odd")
    folder = os.path.join(scratch, "events")
    table_jobs.write_events_table(lines, folder)
    first = normalized(table_jobs.read_events_table(spark, folder).collect())
    table_jobs.write_events_table(lines, folder)
    assert normalized(table_jobs.read_events_table(spark, folder).collect()) == first
    # A second input holding one date only replaces that date and keeps the rest.
    one_day = table_jobs.typed_events(lines).where(F.col("event_date") == "2024-05-03").select("log_file", "line_no")
    subset = lines.join(one_day, ["log_file", "line_no"], "left_semi").limit(5)
    table_jobs.write_events_table(subset, folder)
    after = table_jobs.read_events_table(spark, folder)
    assert after.where("event_date = '2024-05-03'").count() == subset.count()
    other = after.where("event_date IS NULL OR event_date <> '2024-05-03'")
    want = table_jobs.typed_events(lines).where("event_date IS NULL OR event_date <> '2024-05-03'")
    assert normalized(other.collect()) == normalized(want.collect())


def test_compaction_rerun_gives_the_same_table(spark, data_root, scratch):
    from comparison import normalized
    from wikiroute.plans import table_jobs
    from wikiroute.plans.log_queries import view_log

    lines = view_log(spark, f"{data_root}/odd")
    folder = os.path.join(scratch, "compact")
    table_jobs.compact_log(lines, folder)
    table_jobs.compact_log(lines, folder)
    back = spark.read.parquet(folder)
    assert normalized(back.drop("arrival_date").collect()) == normalized(lines.collect())
    assert back.where("arrival_date IS NULL").count() == 0
