"""Check the ML models for holdout accuracy, data leakage and recovery of known synthetic effects."""

import copy
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from claimloom.functions.dates import in_lookback, lookback_start
from claimloom.functions.frames import create_literal_df
from claimloom.models.billing_outliers import SIGNALS, rank_provider_outliers
from claimloom.models.forecasts import forecast_acute_use
from claimloom.models.rejections import score_rejections
from claimloom.models.segments import USE_COLUMNS
from claimloom.plans import models
from claimloom.schema.layouts import DIAGNOSIS, MAIN_CLAIMS
from claimloom.sources.tables import SourceTables
from claimloom.views import open_views
from tests.support.claim_set import ClaimSet
from tests.support.results import assert_same_rows, collect_by_key, values


def area_under_curve(labels, scores):
    ranks = pd.Series(list(scores)).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_acute_forecast_outperforms_prior_year_event_count_baseline(
    spark, sample_folder
):
    views = open_views(spark, sample_folder("sf0.1"))
    cutoff = lookback_start(views.release.date_column)
    prior_event_counts = Counter(
        values(
            views.events.where(in_lookback(col("service_from_dt"), cutoff)),
            "recipient_id",
        )
    )
    holdout_pdf = forecast_acute_use(views).where("is_test").toPandas()

    baseline_auc = area_under_curve(
        holdout_pdf.label,
        (prior_event_counts[patient] for patient in holdout_pdf.recipient_id),
    )
    assert area_under_curve(holdout_pdf.label, holdout_pdf.probability) > baseline_auc
    assert holdout_pdf.probability.mean() == pytest.approx(
        holdout_pdf.label.mean(), abs=0.06
    )


def test_cost_forecast_outperforms_mean_baseline(spark, sample_folder):
    predictions_pdf = models.predict_annual_cost(
        spark, sample_folder("sf0.1")
    ).toPandas()
    actual = np.log1p(predictions_pdf.actual_cost.astype(float).clip(lower=0))
    is_test = predictions_pdf.is_test

    def rmse(predicted):
        return np.sqrt(((actual - predicted)[is_test] ** 2).mean())

    assert rmse(np.log1p(predictions_pdf.predicted_cost)) <= 0.92 * rmse(
        actual[~is_test].mean()
    )


def test_services_after_cutoff_do_not_leak_into_holdout_forecast(
    spark, store, messy, messy_folder
):
    modified_claims = copy.deepcopy(messy)
    for service_date in ("2016-01-01", "2016-06-01", None):
        modified_claims.detail(
            DIAGNOSIS,
            modified_claims.facility_claim("I", patient="P11", day=service_date),
            diag_cd="A1",
            icd_version="10",
        )
        modified_claims.fill("P11", service_date)
    before, after = (
        collect_by_key(models.predict_acute_use(spark, folder), "recipient_id")
        for folder in (messy_folder, store(modified_claims))
    )
    assert after["P11"].is_test and after["P11"].label == 1
    assert all(0 < row.probability < 1 for row in before.values())
    assert [after[p].probability for p in before] == pytest.approx(
        [row.probability for row in before.values()]
    )


def test_rejection_model_meets_auc_threshold_on_latest_releases(spark, sample_folder):
    predictions_pdf = models.predict_claim_rejection(
        spark, sample_folder("sf0.1")
    ).toPandas()
    assert predictions_pdf.release_num.nunique() == 6
    assert area_under_curve(predictions_pdf.label, predictions_pdf.probability) >= 0.72


def test_rejection_status_of_scored_lines_does_not_leak_into_scores(
    spark, messy_folder
):
    headers_df = (
        SourceTables(spark, messy_folder)
        .raw(MAIN_CLAIMS)
        .withColumn("dcn", col("pk").cast("string"))
    )
    relabeled_df = headers_df.withColumn(
        "rejection_status_cd", expr("if(release_num >= 5, 'Y', rejection_status_cd)")
    )
    before, after = (
        dict(values(score_rejections(df, 2), "pk", "probability"))
        for df in (headers_df, relabeled_df)
    )
    assert after == pytest.approx(before)
    assert set(
        values(score_rejections(headers_df, scored_releases=99), "probability")
    ) == {0}


def test_segments_are_compact_and_deterministic(spark, sample_folder):
    first_run_df, second_run_df = (
        models.patient_use_segments(spark, sample_folder("sf0.01")) for _ in range(2)
    )
    assert_same_rows(first_run_df, second_run_df)
    patients_pdf = first_run_df.orderBy(
        expr(" + ".join(USE_COLUMNS)), "recipient_id"
    ).toPandas()
    features = np.log1p(patients_pdf[USE_COLUMNS])

    def inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    centroid_distances = np.linalg.norm(
        features.to_numpy()[:, None]
        - features.groupby(patients_pdf.segment).mean().to_numpy(),
        axis=2,
    )
    assert set(patients_pdf.segment) == set(range(6))
    assert (centroid_distances.argmin(axis=1) == patients_pdf.segment).mean() >= 0.98
    assert inertia(patients_pdf.segment) <= 0.85 * inertia(
        6 * np.arange(len(features)) // len(features)
    )


def test_each_distinct_profile_gets_own_segment_when_fewer_profiles_than_segments(
    spark, store
):
    claims = ClaimSet()
    for patient, claim_count in {"a": 0, "b": 0, "c": 1, "d": 9}.items():
        claims.patient(patient)
        claims.diagnosed(patient, *["X"] * claim_count)
    segments = values(
        models.patient_use_segments(spark, store(claims)), "recipient_id", "segment"
    )
    assert segments == [("a", 0), ("b", 0), ("c", 1), ("d", 2)]


def test_matching_recovers_treatment_effect_despite_confounding(spark, store):
    # High-cost patients are engaged far more often, and their cost rises regardless. Engagement saves 200 per patient.
    claims, rng = ClaimSet(), random.Random(4)
    claims.release(1, "2016-12-31")
    for i in range(200):
        is_high_cost = i % 2 == 0
        engagement_date = (
            "2015-07-01" if rng.random() < (0.8 if is_high_cost else 0.2) else None
        )
        baseline_cost, followup_cost = (5000, 8000) if is_high_cost else (500, 500)
        claims.patient(
            f"P{i}",
            program_date="2015-06-01",
            engagement_date=engagement_date,
            program_age=5,
        )
        claims.claim(f"P{i}", "2015-01-01", baseline_cost)
        claims.claim(
            f"P{i}",
            "2016-01-01",
            followup_cost + rng.randint(-50, 50) - (200 if engagement_date else 0),
        )
    claims.patient(
        "like no other", program_date="2015-06-01", engagement_date="2015-07-01"
    )
    claims.patient(
        "too recent", program_date="2016-06-01", engagement_date="2016-07-01"
    )

    effects = collect_by_key(
        models.matched_program_effect(spark, store(claims)),
        "outcome",
        "diagnosis_category",
    )
    effect = effects["cost", "(all)"]
    assert effect.ci_low < -200 < effect.ci_high < effect.ci_low + 50
    assert (
        effect.engaged_patients + effect.control_patients,
        effect.unmatched_patients,
    ) == (200, 1)


def test_injected_billing_outliers_rank_highest_for_review(spark):
    rng, rows = random.Random(6), []

    def add_provider_claims(
        provider,
        num_claims=60,
        num_patients=30,
        markup=1,
        services="AAAABBC",
        provider_type="clinic",
    ):
        for _ in range(num_claims):
            service = rng.choice(services)
            price = round(
                {"A": 50, "B": 200, "C": 900}[service]
                * markup
                * rng.uniform(0.8, 1.25),
                2,
            )
            rows.append(
                [
                    provider,
                    provider_type,
                    f"P{rng.randrange(num_patients)}",
                    service,
                    price,
                ]
            )

    for i in range(40):
        add_provider_claims(
            f"usual {i}",
            num_claims=(num_claims := rng.randint(30, 90)),
            num_patients=num_claims // 2,
        )
    add_provider_claims("price", markup=3)
    add_provider_claims("mix", services="C")
    add_provider_claims("volume", num_claims=300)
    add_provider_claims("without peers", provider_type="")
    rows += [["odd", "clinic", "P1", None, price] for price in (None, 0, -5)] + [
        ["", "clinic", "P1", "A", 1]
    ]

    schema = StructType.fromDDL(
        "provider_id string, provider_type_cd string, recipient_id string, category3 string, "
        "adjusted_price_amt decimal(13,2)"
    )
    ranked_df = rank_provider_outliers(
        create_literal_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)
    )
    ranked_rows = values(ranked_df, "review_rank", "provider_id", "main_signal")
    assert [rank for rank, _, _ in ranked_rows] == list(range(1, 46))
    assert {(name, name) for name in SIGNALS} <= {
        (provider, signal) for _, provider, signal in ranked_rows[:4]
    }
