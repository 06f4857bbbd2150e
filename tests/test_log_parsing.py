"""Field extraction from single log lines, including malformed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wikiroute.functions import logs
from wikiroute.operators import events as ev


def _one(spark, column, values, schema="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(column).collect()]


PARAM_CASES = [
    ("/v?a=1&a=2", "1"),
    ("/v?a=", ""),
    ("/v?a", None),
    ("/v?a=1=2", "1"),
    ("/v?ba=1", None),
    ("/v?A=1", None),
    ("a=1", "1"),
    ("/v?x=1?a=2", "2"),
    ("/v?a=x%20y", "x%20y"),
    ("/v?a=1#top", "1#top"),
    ("", None),
]


def test_param_lookup_rules(spark):
    got = _one(spark, logs.request_param("a", "v"), [c for c, _ in PARAM_CASES])
    assert got == [want for _, want in PARAM_CASES]


def test_regex_lookup_equals_piece_lookup(spark):
    requests = [c for c, _ in PARAM_CASES] + ["/v?ref=a=b&ref=c", "?ref", "&&ref=", "/v?c=07&a=x?a=y", "/v?xa=1&a.b=2"]
    df = spark.createDataFrame([(r,) for r in requests], "v STRING")
    for key in ("a", "c", "ref", "a.b"):
        pieces = logs.param_value(key, logs.request_parameters(logs.tokenize(F.concat(F.lit("s|l|t|u|"), F.col("v")))))
        rows = df.select(pieces.alias("p"), logs.request_param(key, "v").alias("r")).collect()
        assert [r.p for r in rows] == [r.r for r in rows], key


def test_param_lookup_of_missing_request_is_null(spark):
    request = logs.field(logs.tokenize("v"), logs.REQUEST_FIELD)
    assert _one(spark, logs.request_param("a", request), ["s|l|t|u"]) == [None]


TIME_CASES = [
    ("<134>2024-03-10T02:30:00Z", dt.datetime(2024, 3, 10, 2, 30)),
    ("<134>2024-1-1T1:2:3Z", dt.datetime(2024, 1, 1, 1, 2, 3)),
    ("<134>2024-01-01T00:00:00Zjunk", dt.datetime(2024, 1, 1)),
    ("<134>2024-01-01T24:00:00Z", None),
    ("<134>2024-02-30T00:00:00Z", None),
    ("<134>2024-01-01T00:00:60Z", None),
    ("<134>2024-01-01T00:00:00.5Z", None),
    ("<134>2024-01-01T00:00:00+01", None),
    ("<13>2024-01-01T00:00:00Z", None),
    ("2024-01-01T00:00:00Z", None),
    ("", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_event_time_is_utc_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        col = F.unix_seconds(logs.event_time(logs.tokenize(F.concat(F.lit("s|l|"), F.col("v"), F.lit("|u|/v?a=1&c=2")))))
        got = _one(spark, col, [c for c, _ in TIME_CASES])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = [None if w is None else int(w.replace(tzinfo=dt.timezone.utc).timestamp()) for _, w in TIME_CASES]
    assert got == want


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_short_lines_give_null_not_errors(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        lines = spark.createDataFrame([("",), ("a|b",), ("a|b|c|u",), ("a|b|<134>2024-01-01T00:00:00Z|u|",)], "raw STRING")
        rows = ev.parse_events(lines).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [tuple(r) for r in rows] == [
        (None, None, None, None),
        (None, None, None, None),
        ("u", None, None, None),
        ("u", dt.datetime(2024, 1, 1), None, None),
    ]


def test_tokenize_keeps_every_empty_piece_and_joins_back(spark):
    values = ["", "|", "a||b|", " x | y ", "näïve|日本|", "a|b|c|d|e|f|g"]
    rows = spark.createDataFrame([(v,) for v in values], "raw STRING").select("raw", logs.tokenize("raw").alias("t")).collect()
    for r in rows:
        assert "|".join(r.t) == r.raw
    assert rows[0].t == [""]
    assert rows[1].t == ["", ""]


def test_request_split_keeps_empty_pieces(spark):
    got = _one(spark, logs.request_parameters(logs.tokenize(F.concat(F.lit("s|l|t|u|"), F.col("v")))), ["", "/v?a=1&&c=2", "a=1", "?"])
    assert got == [[""], ["/v", "a=1", "", "c=2"], ["a=1"], ["", ""]]


def test_user_id_is_unchanged(spark):
    got = _one(spark, logs.user_id(logs.tokenize("v")), ["s|l|t| Abc |r", "s|l|t||r", "s|l|t"])
    assert got == [" Abc ", "", None]


def test_quarantine_reason_order(spark):
    lines = spark.createDataFrame(
        [
            ("s|l|<134>2024-01-01T00:00:00Z|u", "f", 1),
            ("s|l|bad|u|/v?c=1", "f", 2),
            ("s|l|<134>2024-01-01T00:00:00Z|u|/v?c=1", "f", 3),
            ("s|l|<134>2024-01-01T00:00:00Z|u|/v?a=", "f", 4),
            ("s|l|<134>2024-01-01T00:00:00Z||/v?a=&c=", "f", 5),
        ],
        "raw STRING, log_file STRING, line_no BIGINT",
    )
    got = {r.line_no: r.reason for r in ev.log_quarantine(lines).collect()}
    assert got == {1: "fields", 2: "time", 3: "article", 4: "wiki"}
