"""Removing re-delivered lines."""

from wikiroute.operators.events import redelivery_dedup


def test_lines_are_dealt_out_before_copies_are_looked_for(spark):
    lines = spark.createDataFrame([("x", "a.log", 1), ("x", "a.log", 1), ("x", "b.log", 1)], "raw string, log_file string, line_no long")
    found = redelivery_dedup(lines)
    assert sorted((r.log_file, r.line_no) for r in found.collect()) == [("a.log", 1), ("b.log", 1)]
    plan = redelivery_dedup(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange")
