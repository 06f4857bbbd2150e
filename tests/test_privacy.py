"""Erasing users, publishing under pseudonyms, and counts that hide small groups."""

import datetime as dt
import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comparison import normalized
from wikiroute.operators import events as ev
from wikiroute.operators import privacy
from wikiroute.operators import profiles as pr
from wikiroute.operators.audience import public_view_counts
from wikiroute.plans import privacy_jobs

# Made up for the tests.
KEY = b"0123456789 is not a secret"


def _users(rows, name):
    return [r.u for r in rows.select(privacy_jobs.user_columns()[name].alias("u")).collect()]


def _listed(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/profile_state.parquet").where("user_id like '%8'").select("user_id")


def test_erasure_leaves_all_other_rows(spark, data_root, scratch):
    folder, root = f"{data_root}/odd", f"{scratch}/tables"
    listed = _listed(spark, data_root)
    gone = {r.user_id for r in listed.collect()}
    left = privacy_jobs.user_erasure(spark, folder, listed, root)
    assert left.columns == ["raw", "log_file", "line_no"]
    tables = privacy_jobs.UserTables(spark, root)
    for name in privacy_jobs.user_columns():
        before = spark.read.parquet(f"{folder}/{name}.parquet")
        kept = [row for row, user in zip(before.collect(), _users(before, name)) if user not in gone]
        assert normalized(tables.read(name).collect()) == normalized(kept)
        assert 0 < len(kept) < before.count()
    # The same list again finds nothing; the version from before the erasure is named for deletion.
    assert tables.erase(listed) is None
    assert [folder.endswith("v=00000001") for folder in tables.superseded()] == [True]


def test_failed_erasure_loses_nothing(spark, data_root, scratch, monkeypatch):
    tables = privacy_jobs.UserTables(spark, f"{scratch}/tables")
    source = {name: spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in privacy_jobs.user_columns()}
    tables.publish(source)
    listed, remove = _listed(spark, data_root), privacy.without_users

    def fail_at_last(rows, user, erased):
        if "visits" in rows.columns:
            return rows.selectExpr("raise_error('lost') AS user_id")
        return remove(rows, user, erased)

    monkeypatch.setattr(privacy, "without_users", fail_at_last)
    with pytest.raises(Exception, match="lost"):
        tables.erase(listed)
    assert {name: tables.read(name).count() for name in source} == {name: rows.count() for name, rows in source.items()}
    monkeypatch.setattr(privacy, "without_users", remove)
    assert tables.erase(listed) == 3
    assert not any((u or "").endswith("8") for u in _users(tables.read("profile_state"), "profile_state"))


def test_pseudonyms(spark):
    ids = ["u1", "U1", " u1", "", "é", "x" * 200]
    rows = [(f"s|en|t|{u}|/w?a=1|more||", i) for i, u in enumerate(ids)] + [("s|en|t", 90), ("", 91), ("s|en|t|u1", 92)]
    lines = spark.createDataFrame(rows, "raw string, line_no long")
    hidden = privacy.pseudonymized_lines(lines, KEY)
    found = {r.line_no: r.raw for r in hidden.collect()}
    mac = [hmac.new(KEY, u.encode(), hashlib.sha256).hexdigest() for u in ids]
    assert found == {**{i: f"s|en|t|{m}|/w?a=1|more||" for i, m in enumerate(mac)}, 90: "s|en|t", 91: "", 92: f"s|en|t|{mac[0]}"}
    plan = hidden._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex().upper() not in plan.upper()


def test_pseudonymized_log_gives_the_same_report(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    hidden = privacy_jobs.pseudonymized_log(spark, folder, KEY, f"{scratch}/log")

    def outcomes(lines):
        report = pr.visit_report(ev.complete_events(ev.parse_events(lines)))
        return Counter((r.is_same_article, r.is_same_wiki) for r in report.collect())

    lines = spark.read.parquet(f"{folder}/view_log.parquet")
    assert outcomes(hidden) == outcomes(lines)
    assert Counter((r.log_file, r.line_no) for r in hidden.collect()) == Counter((r.log_file, r.line_no) for r in lines.collect())


def _public_by_hand(views, least):
    """The counts by going through the views of each wiki and day in turn."""
    found = set()
    for group in {(wiki, at.date()) for _, at, _, wiki in views}:
        rows = [(user, article) for user, at, article, wiki in views if (wiki, at.date()) == group]
        readers = {a: len({u for u, article in rows if article == a}) for _, a in rows}
        own = {a for a, n in readers.items() if n >= least}
        rest = {u for u, a in rows if a not in own and u is not None}
        if set(readers) - own and len(rest) < least and own:
            own.remove(min(own, key=lambda a: (readers[a], a)))
        found |= {(*group, a, sum(article == a for _, article in rows), readers[a]) for a in own}
        shared = [(u, a) for u, a in rows if a not in own]
        if len(users := {u for u, _ in shared if u is not None}) >= least:
            found.add((*group, None, len(shared), len(users)))
    return found


def test_public_counts_read_the_views_once(spark):
    days = [dt.datetime(2024, 5, d, 12) for d in (1, 2)]
    views = []
    for i, day in enumerate(days):
        # Too few readers of small articles: "a" joins them, at equal readers before "b"; one of them reads both.
        views += [(f"u{n}", day, article, "short") for article in "ba" for n in range(3 + i)] + [("u0", day, "x", "short"), ("new", day, "y", "short")]
        # Enough readers of small articles, one of them without an id, and repeated views.
        views += [(f"u{n}", day, f"x{n}", "long") for n in range(4)] * 2 + [(None, day, "x", "long"), ("", day, "x", "long")]
        views += [(f"u{n}", day, "a", "long") for n in range(3)]
        # Nothing to join, nothing to hide, and only a reader without an id to hide.
        views += [("u", day, "a", "alone")] + [(f"u{n}", day, "a", "open") for n in range(5)]
        views += [(f"u{n}", day, "a", "unknown") for n in range(5)] + [(None, day, "b", "unknown")]
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(user):
        seen.add(1)
        return user

    rows = spark.createDataFrame(views, "user_id string, timestamp timestamp, article_id string, wiki_id string")
    found = public_view_counts(rows.withColumn("user_id", counted("user_id")), min_readers=3).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {(r.wiki_id, r.day, r.article_id, r.views, r.users) for r in found} == _public_by_hand(views, 3)
    assert seen.value == len(views)
