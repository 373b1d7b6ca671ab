"""Algorithms on the graph with teams as nodes and their matches as edges.

One team may have played a large share of all others, and one pool may hold most teams, so joins on either key are salted.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.football import pair_key
from matchframe.operators.history import explode_team_games
from matchframe.operators.skew import SkewAwareJoin
from matchframe.session import materialize


def fit_team_strengths(
    matches: DataFrame, iterations: int = 10, prior_games: float = 5.0
) -> DataFrame:
    """Fit each team's opponent-adjusted attack and defence ratings, relative to an average of 1.

    The two are updated alternately, as the ratio of a team's actual goals to the goals expected from
    its opponents' ratings. A prior of ``prior_games`` average games shrinks teams with few games
    towards 1. A higher defence rating means more goals conceded. Matches are aggregated per pairing
    once, so iterations never rescan them. Iterations join on numeric team IDs and avoid broadcasts,
    which would send every step's ratings through the driver.
    """
    pairings = materialize(
        explode_team_games(matches)
        .groupBy("team", "opponent")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(greatest(gf, 0)) AS gf"),
            F.expr("sum(greatest(ga, 0)) AS ga"),
        )
    )
    mean_goals = pairings.selectExpr("sum(gf) / sum(games)").first()[0]
    teams = pairings.groupBy("team").agg(
        F.expr("sum(games) AS games"), F.expr("count(*) AS opponents")
    )
    teams = materialize(teams.withColumn("number", F.monotonically_increasing_id()))
    join_on_name, join_on_id = (
        SkewAwareJoin(teams, key, "opponents") for key in ("team", "number")
    )
    team_ids = teams.select("team", "number")
    with_team_id = join_on_name(
        pairings, team_ids.withColumnRenamed("number", "own"), shuffled=True
    ).drop("team")
    edges = join_on_name(
        with_team_id.withColumnRenamed("opponent", "team"), team_ids, shuffled=True
    )
    edges = materialize(edges.drop("team"))

    def update_ratings(goals_column: str, opponent_ratings: DataFrame) -> DataFrame:
        joined = join_on_id(
            edges.select("own", "number", "games", goals_column),
            opponent_ratings,
            shuffled=True,
        )
        rating_expr = f"(sum({goals_column}) / {mean_goals}D + {prior_games}D) / (sum(games * rating) + {prior_games}D) AS rating"
        return materialize(
            joined.groupBy(F.col("own").alias("number")).agg(F.expr(rating_expr))
        )

    attack = defence = teams.selectExpr("number", "1D AS rating")
    for _ in range(iterations if mean_goals else 0):
        attack = update_ratings("gf", defence)
        defence = update_ratings("ga", attack)
    for name, ratings in (("attack", attack), ("defence", defence)):
        teams = teams.join(ratings.toDF("number", name).hint("merge"), "number")
    return teams.select("team", "games", "attack", "defence")


def team_pools(matches: DataFrame) -> DataFrame:
    """Return each team's pool, its connected component in the match graph. No feature depends on data from another pool."""
    pairings = materialize(
        matches.groupBy(*pair_key(), "league").agg(
            F.count("*").alias("matches"), F.min("match_id").alias("lowest_id")
        )
    )
    teams = pairings.selectExpr(
        "explode(array(first_team, second_team)) AS node"
    ).distinct()
    edges = pairings.selectExpr("first_team AS node", "second_team AS neighbour")
    members = materialize(
        connected_components(teams, edges).withColumnRenamed("node", "team")
    )
    match_stats = (
        pairings.groupBy(F.col("first_team").alias("team"), "league")
        .agg(F.sum("matches").alias("matches"), F.min("lowest_id").alias("lowest_id"))
        .join(members, "team")
        .groupBy("component")
        .agg(
            F.min("lowest_id").alias("pool_id"),
            F.sum("matches").alias("pool_matches"),
            F.count_distinct("league").alias("pool_leagues"),
        )
    )
    pools = materialize(
        members.groupBy("component")
        .agg(F.count("*").alias("pool_teams"))
        .join(match_stats, "component")
    )
    join_on_pool = SkewAwareJoin(pools, "component", "pool_teams")
    return join_on_pool(members, pools).select(
        "team", "pool_id", "pool_teams", "pool_matches", "pool_leagues"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component``, using randomised contraction (Bögeholz, Brand and Todor, 2020).

    Each step merges every node into the minimum of itself and its neighbours, under a new pseudo-random
    order. The graph shrinks by a constant fraction per step, so even a long chain converges quickly.
    """
    contractions = []
    for step in count():
        symmetric_edges = edges.filter("node <> neighbour").selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        edges = materialize(symmetric_edges.distinct())
        if edges.isEmpty():
            break
        node_key, neighbour_key = (
            f"struct(xxhash64({step}, {endpoint}) AS lot, {endpoint} AS name)"
            for endpoint in ("node", "neighbour")
        )
        representative = F.expr(
            f"min(least({node_key}, {neighbour_key})).name AS component"
        )
        mapping = materialize(
            edges.groupBy("node").agg(representative, F.count("*").alias("degree"))
        )
        join_on_node = SkewAwareJoin(mapping, "node", "degree")
        mapping = mapping.drop("degree")
        contractions.append((mapping, join_on_node))
        for _ in range(2):
            edges = join_on_node(edges, mapping).selectExpr(
                "neighbour AS node", "component AS neighbour"
            )

    if not contractions:
        return nodes.selectExpr("node", "node AS component")
    labels, _ = contractions.pop()
    component_expr = "coalesce(component, node) AS component"
    # Only a node's neighbours can merge into it, so each step's salting can be reused to propagate labels back.
    for mapping, join_on_node in reversed(contractions):
        labels = join_on_node(
            mapping.toDF("member", "node"), labels, "left"
        ).selectExpr("member AS node", component_expr)
    return (
        nodes.select("node")
        .join(labels, "node", "left")
        .selectExpr("node", component_expr)
    )
