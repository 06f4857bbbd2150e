"""Communities of a weighted graph: groups of nodes with more weight among them than their links would give by chance.

Every node starts as a community of its own and moves to the neighbouring one
where it gains most modularity.  All nodes are looked at together, but only
half of them, drawn anew each round, may move, or else two neighbours could
change places for ever.  When the moves are over, communities become the
nodes of a smaller graph, and the same begins again until few join.

Nodes are numbered in their order first, so that the rounds send short
numbers only, and each round's result replaces the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiroute.sources.tables import Latest, stored

JOB = "communities"
ROUNDS = 6
# Communities go on joining while their number falls by this share at least.
WORTHWHILE = 0.1


def _moved(edges: DataFrame, nodes: DataFrame, total: float, number: int) -> DataFrame:
    """One round: ``nodes`` (``node``, ``degree``, ``turns``, ``community``) after half of them have chosen again."""
    weights = nodes.groupBy("community").agg(F.sum("degree").alias("around"))
    links = edges.join(nodes.select(F.col("node").alias("b"), "community"), "b").groupBy(F.col("a").alias("node"), "community").agg(F.sum("weight").alias("weight"))
    stay = nodes.select("node", "community", F.lit(0.0).alias("weight"))
    options = links.unionByName(stay).groupBy("node", "community").agg(F.sum("weight").alias("weight")).join(weights, "community")
    own = nodes.select("node", "degree", "turns", F.col("community").alias("own"))
    others = F.col("around") - F.when(F.col("community") == F.col("own"), F.col("degree")).otherwise(0)
    gain = F.round(F.col("weight") - F.col("degree") * others / total, 9)
    # Of equal gains, the present community wins, then the least one.
    choice = F.struct((-gain).alias("loss"), (F.col("community") != F.col("own")).alias("new"), "community")
    best = options.join(own, "node").groupBy("node").agg(F.min(choice).alias("best"), F.first("degree").alias("degree"), F.first("turns").alias("turns"), F.first("own").alias("own"))
    moves = F.col("turns").bitwiseAND(1 << number) != 0
    return best.select("node", "degree", "turns", F.when(moves, F.col("best.community")).otherwise(F.col("own")).alias("community"))


def communities(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The community of each node of an undirected graph: ``node`` and ``community``, one of its nodes.

    ``edges`` has ``a``, ``b`` and a positive ``weight``; either direction
    may be given, parallel edges add up, and loops count for nothing.
    """
    spark = edges.sparkSession
    edges = edges.where("a <> b").select("a", "b", F.col("weight").cast("double").alias("weight"))
    # In which rounds a node may move is drawn by its name: one bit for each.
    turns = reduce(Column.__add__, [F.when(F.pmod(F.xxhash64("name", F.lit(n)), F.lit(2)) == 0, 1 << n).otherwise(0) for n in range(rounds)])
    names = edges.select(F.col("a").alias("name")).union(edges.select("b")).distinct().orderBy("name")
    names = stored(names.select("name", F.monotonically_increasing_id().alias("node"), turns.cast("long").alias("turns")), JOB)
    for end in ("a", "b"):
        edges = edges.join(names.select(F.col("name").alias(end), F.col("node").alias(f"{end}_node")), end).drop(end).withColumnRenamed(f"{end}_node", end)
    links, states, members = (Latest(spark, JOB) for _ in range(3))
    edges = links.write(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")).groupBy("a", "b").agg(F.sum("weight").alias("weight")))
    total = edges.agg(F.sum("weight")).first()[0] or 1.0
    state = edges.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree"))
    found = None
    while True:
        state = states.write(state.join(names.drop("name"), "node").select("node", "degree", "turns", F.col("node").alias("community")))
        before = state.count()
        for number in range(rounds):
            state = states.write(_moved(edges, state, total, number))
        joined = state.select("node", "community")
        if found is None:
            found = members.write(joined)
        else:
            larger = joined.select(F.col("node").alias("community"), F.col("community").alias("larger"))
            found = members.write(found.join(larger, "community").select("node", F.col("larger").alias("community")))
        # The weight inside a community stays part of its degree.
        state = state.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree"))
        if state.count() >= (1 - WORTHWHILE) * before:
            named = found.join(names.select("node", "name"), "node").select(F.col("name").alias("node"), "community")
            return named.join(names.select(F.col("node").alias("community"), "name"), "community").select("node", F.col("name").alias("community"))
        ends = [joined.select(F.col("node").alias(c), F.col("community").alias(f"{c}_in")) for c in ("a", "b")]
        edges = edges.join(ends[0], "a").join(ends[1], "b").where("a_in <> b_in").groupBy(F.col("a_in").alias("a"), F.col("b_in").alias("b")).agg(F.sum("weight").alias("weight"))
        edges = links.write(edges)


def article_communities(steps: DataFrame) -> DataFrame:
    """Group articles that readers move between: per article its community, with the community's articles and the share of moves that stay inside.

    ``steps`` are moves from article to article within sessions.  All moves
    of a reader weigh one together, so that a crawler, which moves anywhere,
    does not join what readers keep apart.
    """
    article = [F.struct(F.col(f"{end}_wiki").alias("wiki_id"), F.col(f"{end}_article").alias("article_id")) for end in ("from", "to")]
    moves = steps.select("user_id", article[0].alias("a"), article[1].alias("b")).where("a <> b")
    moves = stored(moves, JOB)
    voices = moves.groupBy("user_id").agg((1 / F.count("*")).alias("weight"))
    edges = stored(moves.join(voices, "user_id").groupBy("a", "b").agg(F.sum("weight").alias("weight")), JOB)
    found = stored(communities(edges), JOB)
    ends = [found.select(F.col("node").alias(c), F.col("community").alias(f"{c}_in")) for c in ("a", "b")]
    inside = edges.join(ends[0], "a").join(ends[1], "b").select("weight", "a_in", "b_in", F.explode(F.array_distinct(F.array("a_in", "b_in"))).alias("community"))
    shares = inside.groupBy("community").agg((F.sum(F.when(F.col("a_in") == F.col("b_in"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("inside_share"))
    sizes = found.groupBy("community").agg(F.count("*").alias("articles"))
    return found.join(sizes, "community").join(shares, "community").select("node.wiki_id", "node.article_id", "community", "articles", "inside_share")
