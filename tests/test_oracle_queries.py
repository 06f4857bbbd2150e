"""Every query with a SQL statement of its result matches DuckDB on the same tables."""

import pytest

from comparison import diff, duck_rows, duckdb_over, spark_rows
from wikiroute.plans import (
    report_queries as rq,
    traffic_queries as tq,
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_over(folder)


def test_visit_report_is_sorted_by_user(spark, data_root):
    users = [r.user_id for r in rq.visit_report(spark, f"{data_root}/odd").collect()]
    assert users == sorted(users, key=lambda u: u.encode("utf-8"))


def test_heavy_hitters_match_sql(spark, tables):
    folder, con = tables
    problem = diff(spark_rows(tq.heavy_hitter_articles(spark, folder)), duck_rows(con, tq.HEAVY_HITTER_ARTICLES_SQL))
    assert problem is None, problem
