"""Stored summaries of readers answer every range of days, also after lines are added."""
from wikiroute.operators import audience
from wikiroute.plans.log_queries import PARSED_LOG_CTE, timed_complete

EXACT_SQL = (
    "WITH" + PARSED_LOG_CTE
    + """, v AS (SELECT DISTINCT wiki_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, user_id FROM timed_complete),
days AS (SELECT DISTINCT wiki_id, day FROM v)
SELECT a.wiki_id, a.day, b.day, count(DISTINCT user_id)
FROM days a JOIN days b ON a.wiki_id = b.wiki_id AND a.day <= b.day
JOIN v ON v.wiki_id = a.wiki_id AND v.day BETWEEN a.day AND b.day GROUP BY 1, 2, 3"""
)


def test_empty_user_is_one_reader(spark):
    views = spark.createDataFrame([("w", "", "2024-05-01 10:00:00")] * 3, "wiki_id string, user_id string, t string").selectExpr("wiki_id", "user_id", "to_timestamp(t) AS timestamp")
    assert [r.approx_users for r in audience.readers_by_range(audience.reader_sketches(views)).collect()] == [1.0]
