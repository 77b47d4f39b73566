"""Forecasts of each patient's acute care and cost in the coming year.

Models are trained on the latest full year: features come only from the roster's birth date and gender
and from services dated up to a cutoff twelve months before the as-of date, and outcomes from after the cutoff.
Patients whose id ends in 0, 1 or 2 are held out for evaluation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
    right,
    trim,
    upper,
    when,
)

from claimloom.functions.dates import lookback_start
from claimloom.functions.frames import alias_columns, union_all
from claimloom.functions.money import sum_cost
from claimloom.functions.values import as_flag
from claimloom.models.learning import fit_logistic_regression, fit_ridge_regression
from claimloom.operators.cohorts import CONDITIONS
from claimloom.operators.lookups import add_diagnosis_groups
from claimloom.runtime import materialize
from claimloom.schema.code_maps import PRIMARY_RULES
from claimloom.schema.layouts import DIAGNOSIS
from claimloom.views import ClaimViews

HOLDOUT_ID_SUFFIXES = ("0", "1", "2")
PRIOR_PATIENTS = 100


class PatientHistory:
    """Builds patient-level tables of features as of the cutoff and outcomes after it."""

    def __init__(self, views: ClaimViews):
        self.views = views
        as_of = views.release.date_column
        service_date = col("service_from_dt")
        self.cutoff = lookback_start(as_of)
        self.is_past = service_date <= self.cutoff
        self.is_next_year = (service_date > self.cutoff) & (service_date <= as_of)
        self.days_back = when(self.is_past, datediff(self.cutoff, service_date))

    def demographics(self) -> DataFrame:
        """Return age and gender features for every roster patient, as of the cutoff."""
        age = datediff(self.cutoff, "dob") / 365.25
        return self.views.tables.roster.select(
            "recipient_id",
            log1p(greatest(age, lit(0))).alias("age"),
            as_flag(age < 1).alias("is_infant"),
            as_flag(age.isNull()).alias("age_unknown"),
            as_flag(upper(trim("gender")).startswith("F")).alias("is_female"),
        )

    def spending(self) -> DataFrame:
        """Return the volume, cost and recency of past services, and the next year's ``actual_cost``."""
        services = union_all(
            [
                self.views.claims,
                self.views.fills.withColumn("record_id_cd", lit("fill")),
            ]
        )
        record_type = col("record_id_cd")
        days_back = self.days_back
        periods = {
            "quarter": days_back < 91,
            "year": days_back < 365,
            "earlier": days_back >= 365,
        }
        feature_aggs = {
            **{
                f"services_{name}": count_if(period) for name, period in periods.items()
            },
            **{
                f"cost_{name}": sum_cost(where=period)
                for name, period in periods.items()
            },
            "inpatient_claims": count_if(self.is_past & (record_type == "I")),
            "outpatient_claims": count_if(self.is_past & (record_type == "O")),
            "fills": count_if(periods["year"] & (record_type == "fill")),
            "days_since_last": F.min(days_back),
            "days_observed": F.max(when(days_back < 730, days_back)),
            "has_history": F.max(as_flag(self.is_past)),
        }
        return self._summarize(
            services,
            feature_aggs,
            sum_cost(where=self.is_next_year).alias("actual_cost"),
        )

    def acute_care(self) -> DataFrame:
        """Return past emergency and inpatient days, and a ``label`` for whether any occur in the next year."""
        is_inpatient = col("event_type") == "IP"
        is_recent = self.days_back <= 365
        feature_aggs = {
            "events_year": count_if(is_recent),
            "events_ever": count_if(self.is_past),
            "stays_year": count_if(is_recent & is_inpatient),
        }
        return self._summarize(
            self.views.events,
            feature_aggs,
            F.max(as_flag(self.is_next_year)).alias("label"),
        )

    def morbidity(self) -> DataFrame:
        """Count past diagnosis groups, and past qualifying diagnoses for each chronic condition."""
        code_maps = self.views.tables.code_maps
        past_diagnoses = self.views.details(DIAGNOSIS).of(
            self.views.headers.filter(self.is_past)
        )
        included_group = when(col("incl_excl") == "I", col("group_name"))
        condition_counts = {
            name: count_if(included_group == group)
            for group, name in CONDITIONS.items()
        }
        groups = (
            add_diagnosis_groups(past_diagnoses, code_maps)
            .join(code_maps.rules(PRIMARY_RULES), "diag_cd", "left")
            .groupBy("recipient_id", "ccs_category")
            .agg(
                bool_or(col("chronic_indicator") == 1).alias("is_chronic"),
                *alias_columns(condition_counts),
            )
        )
        group_counts = {
            "groups": count("ccs_category"),
            "chronic_groups": count_if("is_chronic"),
        }
        return self._summarize(
            groups, group_counts | {name: F.sum(name) for name in condition_counts}
        )

    def table(self, feature_dfs: Sequence[DataFrame]) -> DataFrame:
        """Left join ``feature_dfs`` to every roster patient's demographics, fill nulls with 0 and add ``is_test``."""
        patients = self.demographics()
        for feature_df in feature_dfs:
            patients = patients.join(feature_df, "recipient_id", "left")
        is_test = right("recipient_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
        return materialize(patients.fillna(0).withColumn("is_test", is_test))

    @staticmethod
    def _summarize(
        df: DataFrame, feature_aggs: Mapping[str, Column], *outcomes: Column
    ) -> DataFrame:
        """Aggregate per patient, log-transforming features so that a few high utilizers do not dominate the fit."""
        log_features = [
            log1p(greatest(expr, lit(0))).alias(name)
            for name, expr in feature_aggs.items()
        ]
        return df.groupBy("recipient_id").agg(*log_features, *outcomes)


def _get_feature_columns(patients: DataFrame) -> list[str]:
    return [
        name
        for name in patients.columns
        if name not in ("recipient_id", "is_test", "label", "actual_cost")
    ]


def forecast_acute_use(views: ClaimViews) -> DataFrame:
    """Return every roster patient's ``probability`` of an emergency or inpatient event, with the true ``label``."""
    history = PatientHistory(views)
    patients = history.table(
        [history.spending(), history.acute_care(), history.morbidity()]
    )
    probability = fit_logistic_regression(
        patients.filter(~col("is_test")), _get_feature_columns(patients), PRIOR_PATIENTS
    )
    return patients.select(
        "recipient_id", "is_test", "label", probability.alias("probability")
    )


def forecast_annual_cost(views: ClaimViews) -> DataFrame:
    """Return every roster patient's ``predicted_cost`` and ``actual_cost``.

    The model is fitted to ln(1 + cost), so it predicts a typical cost and not the mean.
    """
    history = PatientHistory(views)
    patients = history.table([history.spending(), history.morbidity()])
    train_df = patients.filter(~col("is_test")).withColumn(
        "label", log1p(greatest("actual_cost", lit(0)))
    )
    predicted = expm1(
        greatest(
            fit_ridge_regression(
                train_df, _get_feature_columns(patients), PRIOR_PATIENTS
            ),
            lit(0.0),
        )
    )
    return patients.select(
        "recipient_id", "is_test", "actual_cost", predicted.alias("predicted_cost")
    )
