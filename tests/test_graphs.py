"""Check connected components and PageRank against reference solutions."""

import itertools
import random

import numpy as np
import pytest

from claimloom.functions.frames import create_literal_df
from claimloom.operators.graphs import connected_components, page_rank
from claimloom.plans.index import all_queries
from claimloom.schema.layouts import PROFESSIONAL
from tests.support.claim_set import ClaimSet
from tests.support.results import collect_by_key, values

EDGE_SCHEMA = "src int, dst int, weight bigint"


def create_edges_df(spark, edges):
    return create_literal_df(
        spark,
        [dict(zip(("src", "dst", "weight"), edge)) for edge in edges],
        EDGE_SCHEMA,
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((399, leaf) for leaf in range(300, 400)),
        (500, 500),
        (400, 401),
        (401, 400),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        values(connected_components(create_edges_df(spark, edges)), "node", "root")
        == expected
    )


def test_page_rank_matches_linear_system_solution(spark):
    rng, num_nodes = random.Random(5), 30
    weights = {
        (rng.randrange(24), dst): rng.randint(1, 9)
        for dst in [*range(num_nodes), *[0] * 20] * 3
    }
    adjacency = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in weights.items():
        adjacency[src, dst] = weight
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(num_nodes, 1 / num_nodes)
            for row in adjacency
        ]
    )
    expected_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    ranks = collect_by_key(
        page_rank(
            create_edges_df(
                spark, [(*edge, weight) for edge, weight in weights.items()]
            )
        ),
        "node",
    )
    assert [ranks[node].score for node in range(num_nodes)] == pytest.approx(
        expected_scores, rel=5e-4
    )
    assert [ranks[node].in_weight for node in range(num_nodes)] == adjacency.sum(
        axis=0
    ).tolist()
    assert [ranks[node].out_weight for node in range(num_nodes)] == adjacency.sum(
        axis=1
    ).tolist()


def test_empty_graph_returns_no_rows(spark):
    assert (
        connected_components(create_edges_df(spark, [])).count()
        == page_rank(create_edges_df(spark, [])).count()
        == 0
    )


def test_referral_edge_weight_is_distinct_patient_count(spark, store):
    claims = ClaimSet()
    for patient, referrer, provider in ["1AB", "1AB", "2AB", "1BB", "1 B", "1A "]:
        claim = claims.claim(patient, provider_id=provider.strip())
        claims.detail(PROFESSIONAL, claim, referring_practitioner_id=referrer.strip())
    ranks_df = all_queries()["provider_referral_rank"](spark, store(claims))
    assert values(ranks_df, "provider_id", "in_weight", "out_weight") == [
        ("A", 0, 2),
        ("B", 2, 0),
    ]
