"""Planted groups are found again, and the articles' communities hold most of the readers' moves."""

import random
from collections import Counter

from wikiroute.operators.communities import article_communities, communities


def test_planted_groups(spark):
    rng = random.Random(6)
    edges = []
    for _ in range(6000):
        a = rng.randrange(300)
        b = a // 30 * 30 + rng.randrange(30) if rng.random() < 0.8 else rng.randrange(300)
        edges.append((a, b, rng.choice([0.5, 1.0, 2.0])))
    found = {r.node: r.community for r in communities(spark.createDataFrame(edges, "a long, b long, weight double")).collect()}
    assert len(found) == 300
    most = [Counter(found[n] for n in range(g, g + 30)).most_common(1)[0] for g in range(0, 300, 30)]
    assert len({c for c, _ in most}) == 10
    assert sum(n for _, n in most) > 285


def test_crawler_joins_nothing(spark):
    rng = random.Random(7)
    steps = []
    for user in range(400):
        wiki = str(user % 4)
        steps += [(f"u{user}", wiki, str(rng.randrange(12)), wiki, str(rng.randrange(12))) for _ in range(3)]
    steps += [("crawler", str(rng.randrange(4)), str(rng.randrange(12)), str(rng.randrange(4)), str(rng.randrange(12))) for _ in range(4000)]
    data = spark.createDataFrame(steps, "user_id string, from_wiki string, from_article string, to_wiki string, to_article string")
    found = article_communities(data).collect()
    assert len(found) == 48
    assert len({r.community for r in found}) >= 4
    for community in {r.community for r in found}:
        members = [r for r in found if r.community == community]
        assert len({r.wiki_id for r in members}) == 1
        assert all(r.articles == len(members) for r in members)


def test_no_edges(spark):
    assert communities(spark.createDataFrame([(1, 1, 1.0)], "a long, b long, weight double")).collect() == []


def test_rounds_leave_one_result_behind(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wikiroute.sources.tables.shared_dir", lambda spark: str(tmp_path))
    edges = spark.createDataFrame([(a, (a + step) % 12, 1.0) for a in range(12) for step in (1, 2)], "a long, b long, weight double")
    assert len(communities(edges).collect()) == 12
    results = [folder for folder in (tmp_path / "wikiroute" / "communities").iterdir() if not list(folder.glob("*.parquet"))]
    assert len(results) == 3
    assert all(len(list(folder.iterdir())) == 1 for folder in results)
