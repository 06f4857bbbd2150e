"""The visit report on hand-made lines, and invariants of it on the tables."""

import pytest
from pyspark.sql import functions as F

from wikiroute.operators import events as ev
from wikiroute.operators import profiles as pr
from wikiroute.plans import report_queries as rq

# Made-up log lines covering ordering, ties, bad times and empty ids.
REPORT_LINES = [
    "s|en|<134>2024-05-01T10:00:00Z|shuffled|/v?a=6&c=8",
    "s|en|<134>2024-05-01T11:00:00Z|shuffled|/v?a=5&c=7",
    "s|en|<134>2024-05-01T09:00:00Z|shuffled|/v?a=5&c=7",
    "s|en|<134>2024-05-01T09:00:00Z|badtime|/v?a=5&c=7",
    "s|en|<134>2024-05-01T10:00:00Z|badtime|/v?a=6&c=8",
    "s|en|oops|badtime|/v?a=6&c=8",
    "s|en|<134>2024-05-01T09:00:00Z|tied|/v?a=6&c=7",
    "s|en|<134>2024-05-01T09:00:00Z|tied|/v?a=5&c=7",
    "s|en|<134>2024-05-01T10:00:00Z|tied|/v?a=6&c=7",
    "s|en|<134>2024-05-01T09:00:00Z|twice|/v?a=5&c=7",
    "s|en|<134>2024-05-01T09:00:00Z|twice|/v?a=5&c=7",
    "s|en|<134>2024-05-01T09:00:00Z|onevalid|/v?a=5&c=7",
    "s|en|<134>2024-05-01T10:00:00Z|onevalid|/v?a=5",
    "s|en|<134>2024-05-01T09:00:00Z||/v?a=5&c=07",
    "s|en|<134>2024-05-01T10:00:00Z||/v?a=5&c=7",
    "truncated|line",
]

EXPECTED = [
    ("", False, False),
    ("badtime", True, True),
    ("shuffled", True, True),
    ("tied", False, True),
    ("twice", True, True),
]


def _report(lines):
    return pr.visit_report(ev.complete_events(ev.parse_events(lines)))


def test_report_on_made_up_lines(spark):
    lines = spark.createDataFrame([(l,) for l in REPORT_LINES], "raw STRING")
    assert [tuple(r) for r in _report(lines).collect()] == EXPECTED


def test_report_ignores_input_order_and_partitioning(spark):
    lines = spark.createDataFrame([(l,) for l in REPORT_LINES], "raw STRING")
    shuffled = lines.orderBy(F.rand(3)).repartition(5)
    assert [tuple(r) for r in _report(shuffled).collect()] == EXPECTED
    assert [tuple(r) for r in _report(lines.coalesce(1)).collect()] == EXPECTED


@pytest.fixture(scope="module")
def odd_report(spark, data_root):
    return [tuple(r) for r in rq.visit_report(spark, f"{data_root}/odd").collect()]


@pytest.mark.parametrize("setting,value", [
    ("spark.sql.ansi.enabled", "false"),
    ("spark.sql.session.timeZone", "Pacific/Chatham"),
    ("spark.sql.shuffle.partitions", "3"),
    ("spark.sql.adaptive.enabled", "false"),
])
def test_report_unchanged_by_session_settings(spark, data_root, odd_report, setting, value):
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        got = [tuple(r) for r in rq.visit_report(spark, f"{data_root}/odd").collect()]
    finally:
        spark.conf.set(setting, before)
    assert got == odd_report


def test_same_article_implies_same_wiki(odd_report):
    assert all(wiki for _, article, wiki in odd_report if article)


def test_window_form_equals_aggregate_form(spark, data_root):
    folder = f"{data_root}/odd"
    a = rq.user_edge_events(spark, folder).exceptAll(rq.distinct_user_edges(spark, folder)).count()
    b = rq.distinct_user_edges(spark, folder).exceptAll(rq.user_edge_events(spark, folder)).count()
    assert a == 0 and b == 0


def test_profiles_with_two_visits_are_the_report(spark, data_root, odd_report):
    profiles = rq.user_profiles(spark, f"{data_root}/odd").where("visits >= 2")
    got = sorted(tuple(r) for r in profiles.select("user_id", "is_same_article", "is_same_wiki").collect())
    assert got == sorted(odd_report)


def test_report_plan_has_two_exchanges_and_no_python(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = rq.visit_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Exchange rangepartitioning") == 1
    assert "ReadSchema: struct<raw:string>" in plan
