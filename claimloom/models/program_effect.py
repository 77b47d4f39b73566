"""Estimate the effect of engagement on cost and acute care using matched difference-in-differences.

Patients are not engaged at random, so a naive comparison would mostly reflect selection bias. Each engaged
patient's change from the year before the program date to the year after is therefore compared with the
mean change of the unengaged patients in the same stratum. Stratified matching needs only per-stratum aggregates,
never pairs of patients. The estimate still relies on the parallel trends assumption.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from claimloom.functions.dates import month_window
from claimloom.functions.frames import alias_columns
from claimloom.functions.money import total
from claimloom.operators.risk import count_acute_days, risk_tier
from claimloom.reports.costs import (
    WINDOWS_PER_YEAR,
    with_pre_post_costs,
    filter_full_year_follow_up,
)
from claimloom.schema.releases import Release

AGE_BANDS = (4, 12)
COST_BANDS = (100, 1_000, 10_000, 100_000)
STRATUM_COLUMNS = ["diagnosis_category", "prior_risk", "age_band", "cost_band"]
ALL_PATIENTS = "(all)"
Z_95 = 1.959964


def _bucketize(column: str, thresholds: tuple[int, ...]) -> Column:
    return sum(
        ((col(column) >= threshold).cast("int") for threshold in thresholds), lit(0)
    )


def compute_patient_outcomes(
    patients: DataFrame, facts: DataFrame, events: DataFrame, release: Release
) -> DataFrame:
    """Return one row per patient with full follow-up and ``outcome``, with its stratum, ``pre`` and ``post`` values."""
    costs = with_pre_post_costs(filter_full_year_follow_up(patients, release), facts)
    window = month_window(col("service_from_dt"), col("program_date"))
    periods = {
        "pre_use": window.between(-WINDOWS_PER_YEAR, -1),
        "post_use": window.between(0, WINDOWS_PER_YEAR - 1),
    }

    def build_outcome_columns(period: str) -> dict[str, Column]:
        return {
            "cost": col(f"{period}_cost"),
            "log_cost": log1p(greatest(f"{period}_cost", lit(0))),
            "ed_days": col(f"{period}_use.ed_days"),
            "ip_days": col(f"{period}_use.ip_days"),
        }

    pre = build_outcome_columns("pre")
    post = build_outcome_columns("post")
    outcomes = [
        struct(lit(name), pre[name].cast("double"), post[name].cast("double"))
        for name in pre
    ]
    return (
        costs.join(events, "recipient_id", "left")
        .groupBy(*costs.columns)
        .agg(
            *(
                struct(*count_acute_days(in_period)).alias(name)
                for name, in_period in periods.items()
            )
        )
        .select(
            "recipient_id",
            col("engagement_date").isNotNull().alias("engaged"),
            "diagnosis_category",
            risk_tier(col("pre_use"), high_wins=True).alias("prior_risk"),
            _bucketize("program_age", AGE_BANDS).alias("age_band"),
            _bucketize("pre_cost", COST_BANDS).alias("cost_band"),
            inline(array(*outcomes)).alias("outcome", "pre", "post"),
        )
    )


def _summarize_strata(outcomes: DataFrame) -> DataFrame:
    """Compute each arm's size and means, and the ``variance`` of patient-level change, per outcome and stratum."""
    change = col("post") - col("pre")

    def summarize_arm(in_arm: Column) -> Column:
        size = count_if(in_arm)
        return struct(
            size.alias("size"),
            avg(when(in_arm, col("pre"))).alias("pre"),
            avg(when(in_arm, col("post"))).alias("post"),
            (var_pop(when(in_arm, change)) * size).alias("squares"),
        )

    strata = outcomes.groupBy("outcome", *STRATUM_COLUMNS).agg(
        summarize_arm(col("engaged")).alias("engaged"),
        summarize_arm(~col("engaged")).alias("control"),
        var_samp(change).alias("across_arms"),
    )
    # Pooled variance is undefined with one patient per arm; the variance across both arms is a conservative fallback.
    pooled_var = expr(
        "try_divide(engaged.squares + control.squares, engaged.size + control.size - 2)"
    )
    return strata.withColumn("variance", coalesce(pooled_var, "across_arms"))


def estimate_matched_effect(outcomes: DataFrame) -> DataFrame:
    """Estimate the effect on engaged patients per outcome, by diagnosis category and overall, with a 95% CI.

    Controls are weighted to match the engaged patients' distribution across strata. Engaged patients whose
    stratum has no control cannot be compared and are reported as ``unmatched_patients``. The standard error
    is based on the within-stratum variance of the changes.
    """
    engaged_count = col("engaged.size")
    control_count = col("control.size")
    is_matched = (engaged_count > 0) & (control_count > 0)

    def weighted_sum(value: Column) -> Column:
        return F.sum(when(is_matched, engaged_count * value))

    matched_count = total("engaged.size", is_matched)
    means = {
        f"{arm}_{period}": try_divide(
            weighted_sum(col(f"{arm}.{period}")), matched_count
        )
        for arm in ("engaged", "control")
        for period in ("pre", "post")
    }
    standard_error = try_divide(
        sqrt(weighted_sum(col("variance") * (1 + engaged_count / control_count))),
        matched_count,
    )
    return (
        _summarize_strata(outcomes)
        .withColumn(
            "diagnosis_category",
            explode(array("diagnosis_category", lit(ALL_PATIENTS))),
        )
        .groupBy("outcome", "diagnosis_category")
        .agg(
            matched_count.alias("engaged_patients"),
            total("control.size", is_matched).alias("control_patients"),
            total("engaged.size", ~is_matched).alias("unmatched_patients"),
            *alias_columns(means),
            standard_error.alias("standard_error"),
        )
        .withColumn(
            "effect",
            expr("(engaged_post - engaged_pre) - (control_post - control_pre)"),
        )
        .withColumn("ci_low", col("effect") - Z_95 * col("standard_error"))
        .withColumn("ci_high", col("effect") + Z_95 * col("standard_error"))
    )
