"""Property test: the regex parameter lookup equals the split-and-first-piece definition."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wikiroute.functions import logs

# Requests built from the characters that matter to the rule, plus some text.
PIECE = st.text(alphabet="ac=?&%#xé ", min_size=0, max_size=12)
REQUESTS = st.lists(PIECE, min_size=1, max_size=40)


def _reference(request: str, key: str):
    for piece in request.replace("?", "&").split("&"):
        if piece.startswith(key + "="):
            return piece[len(key) + 1:].split("=")[0]
    return None


@settings(max_examples=5, deadline=None)
@given(REQUESTS)
def test_regex_lookup_matches_definition(spark, requests):
    df = spark.createDataFrame([(r,) for r in requests], "v STRING")
    rows = df.select("v", logs.request_param("a", "v").alias("a"), logs.request_param("c", "v").alias("c")).collect()
    for r in rows:
        assert r.a == _reference(r.v, "a")
        assert r.c == _reference(r.v, "c")


@settings(max_examples=5, deadline=None)
@given(REQUESTS)
def test_tokenize_joins_back(spark, requests):
    lines = ["|".join(requests[i:i + 3]) for i in range(len(requests))]
    df = spark.createDataFrame([(l,) for l in lines], "raw STRING")
    for r in df.select("raw", logs.tokenize("raw").alias("t"), F.size(logs.tokenize("raw")).alias("n")).collect():
        assert "|".join(r.t) == r.raw
        assert r.n == r.raw.count("|") + 1
