"""Check approximate results against exact results computed by brute force."""

import bisect
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from claimloom.functions.frames import create_literal_df
from claimloom.operators.similarity import find_similar_sets, closest_pairs
from claimloom.plans.index import all_queries
from claimloom.reports.costs import price_quantiles
from claimloom.reports.providers import patients_served
from claimloom.views import open_views
from tests.support.results import collect_by_key, values


def jaccard(left, right):
    return len(left & right) / len(left | right)


def assert_matches_near_optimal(matches, sets):
    actual_scores = {set_id: similarity for set_id, _, _, similarity in matches}
    assert len(actual_scores) == len(matches)
    for set_id, match_id, intersection_size, similarity in matches:
        assert set_id != match_id
        assert (intersection_size, similarity) == (
            len(sets[set_id] & sets[match_id]),
            jaccard(sets[set_id], sets[match_id]),
        )
        assert similarity >= 0.5
    best_scores = {
        set_id: max(
            jaccard(items, sets[other_id]) for other_id in sets if other_id != set_id
        )
        for set_id, items in sets.items()
    }
    matchable_ids = [set_id for set_id in best_scores if best_scores[set_id] >= 0.5]
    assert matchable_ids
    assert sum(
        actual_scores.get(set_id, 0) < best_scores[set_id] - 0.1
        for set_id in matchable_ids
    ) <= 0.05 * len(matchable_ids)


def test_similar_set_matches_are_near_optimal(spark):
    rng = random.Random(2)
    vocabulary = [f"G{i}" for i in range(150)]
    base_sets = [rng.sample(vocabulary, 12) for _ in range(60)]
    sets = {
        f"S{i}": set(rng.sample(rng.choice(base_sets), rng.randint(3, 11)))
        for i in range(300)
    }
    sets |= {f"twin {i}": set(base_sets[0]) for i in range(150)}
    members = [
        {"owner": set_id, "item": item}
        for set_id, items in sets.items()
        for item in items
    ]

    matches_df = find_similar_sets(
        create_literal_df(spark, members, "owner string, item string"), vocabulary, 5
    )
    assert_matches_near_optimal(
        values(matches_df, *matches_df.columns),
        {set_id: items for set_id, items in sets.items() if len(items) >= 5},
    )


def test_comparison_count_scales_subquadratically(spark, monkeypatch):
    def count_comparisons(num_sets):
        pair_counts = []

        def closest_pairs_spy(pairs_df, words):
            pair_counts.append(pairs_df.count())
            return closest_pairs(pairs_df, words)

        monkeypatch.setattr(
            "claimloom.operators.similarity.closest_pairs", closest_pairs_spy
        )
        members_df = spark.range(8 * num_sets).selectExpr(
            "string(id div 8) AS owner", "string(pmod(hash(id), 30)) AS item"
        )
        find_similar_sets(members_df.distinct(), list(map(str, range(30))))
        return sum(pair_counts)

    assert count_comparisons(3000) < 20 * count_comparisons(300)


def test_later_passes_skip_already_compared_pairs(spark, monkeypatch):
    pair_counts = []

    def closest_pairs_spy(pairs_df, words):
        pair_counts.append(pairs_df.count())
        return closest_pairs(pairs_df, words)

    monkeypatch.setattr(
        "claimloom.operators.similarity.closest_pairs", closest_pairs_spy
    )
    members_df = spark.range(2400).selectExpr(
        "string(id div 8) AS owner", "string(pmod(hash(id), 30)) AS item"
    )
    monkeypatch.setattr("claimloom.operators.similarity.ORDERS", 4)
    find_similar_sets(members_df.distinct(), list(map(str, range(30))))
    assert len(pair_counts) > 2 and pair_counts[-1] < pair_counts[1] / 2


@pytest.mark.parametrize("scale", [None, "sf0.1"], ids=["messy", "sample"])
def test_similar_patients_matches_roster_patients_with_at_least_five_groups(
    spark, messy_folder, sample_folder, scale
):
    folder = sample_folder(scale) if scale else messy_folder
    views = open_views(spark, folder)
    groups_by_patient = defaultdict(set)
    roster_ids = set(values(views.tables.roster, "recipient_id"))
    for patient, group in values(
        views.grouped_diagnoses(), "recipient_id", "ccs_category"
    ):
        if patient in roster_ids and group is not None:
            groups_by_patient[patient].add(group)
    matches_df = all_queries()["similar_patients"](spark, folder)
    assert_matches_near_optimal(
        values(matches_df, *matches_df.columns),
        {p: groups for p, groups in groups_by_patient.items() if len(groups) >= 5},
    )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark):
    price_expr = "CAST(nullif(id * 7919 % 30011 - 500, 0) / 100 AS decimal(13,2)) AS adjusted_price_amt"
    claims_df = spark.range(60_000).selectExpr(
        "if(id < 4, '', 'I') AS record_id_cd", "'' AS catg_of_service_cd", price_expr
    )
    for row in price_quantiles(claims_df).collect():
        prices = values(
            claims_df.filter(col("record_id_cd") == row.record_id_cd).dropna(),
            "adjusted_price_amt",
        )
        assert (row.claims, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            ranks = range(
                bisect.bisect_left(prices, estimate) + 1,
                bisect.bisect_right(prices, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * len(prices)) <= 0.001 * len(prices) + 1
                for rank in ranks
            )


@pytest.mark.parametrize("scale", [None, "sf0.1"], ids=["messy", "sample"])
def test_approx_distinct_patient_counts_are_within_tolerance(
    spark, messy_folder, sample_folder, scale
):
    views = open_views(spark, sample_folder(scale) if scale else messy_folder)
    patients_by_group = defaultdict(list)
    for df in (views.claims, views.fills):
        for provider_type, service_date, patient in values(
            df, "provider_type_cd", "service_from_dt", "recipient_id"
        ):
            for group in itertools.product(
                [provider_type, "(all)"],
                [f"{service_date:%Y-%m}", "(all)"] if service_date else [],
            ):
                patients_by_group[group].append(patient)

    estimates = collect_by_key(
        patients_served(views.claims, views.fills), "provider_type_cd", "service_month"
    )
    assert {group: row.claims for group, row in estimates.items()} == {
        group: len(ids) for group, ids in patients_by_group.items()
    }
    errors = [
        (abs(estimates[group].patients_estimate - len(set(ids))), len(set(ids)))
        for group, ids in patients_by_group.items()
    ]
    assert all(error <= max(0.15 * exact_count, 4) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)
