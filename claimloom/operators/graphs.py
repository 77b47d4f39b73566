"""Graph algorithms on edge DataFrames.

Each iteration is checkpointed to shared storage, so losing an executor recomputes at most one iteration. A checkpoint
is deleted once the next one is written.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
)

from claimloom.functions.frames import union_all
from claimloom.functions.money import total
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node (``root``) of its component, given undirected edges ``src`` - ``dst``.

    Roots and isolated nodes are omitted. Uses the alternating large-star and small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): a chain of n nodes takes about
    log n iterations, and a node's neighbours are never collected into a single task.
    """
    # Orient every edge from the larger node to the smaller one.
    links = edges.select(
        greatest("src", "dst").alias("node"), least("src", "dst").alias("root")
    )
    checkpointer = IterationCheckpointer()
    while True:
        links = checkpointer.materialize(links.filter("node <> root").distinct())
        num_nodes, num_unconverged = _count_nodes(links)
        if not num_unconverged:
            return links
        large_star = _with_min_neighbour(links, "root", "node", num_nodes).selectExpr(
            "node", "least AS root"
        )
        small_star = _with_min_neighbour(large_star, "node", "root", num_nodes)
        links = small_star.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )


def _count_nodes(links: DataFrame) -> tuple[int, int]:
    """Count all nodes and unconverged nodes (those that are neither a star centre nor a leaf of degree 1)."""
    by_node = links.unpivot([], ["node", "root"], "role", "member").groupBy("member")
    degrees = by_node.agg(
        bool_or(col("role") == "node").alias("points_away"), count("*").alias("degree")
    )
    return degrees.selectExpr(
        "count(*)", "count_if(points_away AND degree > 1)"
    ).first()


def _with_min_neighbour(
    links: DataFrame, endpoint: str, other_endpoint: str, num_nodes: int
) -> DataFrame:
    """Add ``least``: the minimum out-neighbour of each link's ``endpoint``, or the endpoint itself if it has none."""
    min_neighbours = links.groupBy(col("node").alias(endpoint)).agg(
        F.min("root").alias("least")
    )
    joined = SkewAwareJoin([endpoint], links, num_nodes).join(
        links, min_neighbours, other_endpoint, "left"
    )
    return joined.withColumn("least", coalesce("least", endpoint))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute PageRank ``score``, ``in_weight`` and ``out_weight`` per ``node`` from weighted edges ``src`` to ``dst``.

    Dangling nodes (no outgoing edges) distribute their score evenly across all nodes. Iteration stops when no
    score changes by more than ``tolerance`` times the minimum possible score, which bounds the relative error
    of every score by ``tolerance``.
    """
    edges = materialize(edges)
    is_source = col("end") == "src"
    is_sink = col("out_weight") == 0
    nodes = materialize(
        edges.unpivot("weight", ["src", "dst"], "end", "node")
        .groupBy("node")
        .agg(
            total("weight", ~is_source).alias("in_weight"),
            total("weight", is_source).alias("out_weight"),
        )
    )
    num_nodes, num_sinks = nodes.agg(
        greatest(count("*"), lit(1)), count_if(is_sink)
    ).first()
    source_join = SkewAwareJoin(["src"], edges, num_nodes)
    min_score = (1 - damping) / num_nodes
    ranks = nodes.withColumn("score", lit(1 / num_nodes))
    dangling_mass = num_sinks / num_nodes
    checkpointer = IterationCheckpointer()

    # The L1 delta starts below 2 and shrinks by the damping factor, so this many iterations guarantee convergence.
    for _ in range(1 + math.ceil(math.log(tolerance * min_score / 2, damping))):
        rates = ranks.selectExpr("node AS src", "try_divide(score, out_weight) AS rate")
        contributions = source_join.join(edges, rates, "dst").selectExpr(
            "dst AS node", "rate * weight AS inflow"
        )
        ranks = checkpointer.materialize(
            union_all([contributions, ranks])
            .groupBy("node")
            .agg(
                (
                    min_score + damping * (dangling_mass / num_nodes + total("inflow"))
                ).alias("score"),
                F.max("score").alias("previous"),
                F.max("in_weight").alias("in_weight"),
                F.max("out_weight").alias("out_weight"),
            )
        )
        max_delta, dangling_mass = ranks.agg(
            expr("max(abs(score - previous))"), total("score", is_sink)
        ).first()
        if max_delta is None or max_delta <= tolerance * min_score:
            break
    return ranks.select("node", "score", "in_weight", "out_weight")
