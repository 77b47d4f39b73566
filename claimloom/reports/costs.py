"""Cost reports. Facts are pre-aggregated by patient or group, so windows and joins never process claim-level rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    grouping_id,
    lead,
    months_between,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from claimloom.functions.dates import WINDOW_DAYS
from claimloom.functions.frames import create_literal_df, alias_columns, union_all
from claimloom.functions.money import PRICE, as_cost, sum_cost, safe_divide, total
from claimloom.operators.details import DetailTable, aggregate_per_claim
from claimloom.operators.facts import is_fill
from claimloom.operators.lookups import CodeMaps, add_diagnosis_groups
from claimloom.operators.ordering import (
    median_from_positions,
    with_row_numbers,
    with_running_total,
)
from claimloom.runtime import materialize
from claimloom.schema.code_maps import CATEGORIES
from claimloom.schema.releases import Release

WINDOWS_PER_YEAR = 12


def lag_triangle(claims: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each service month's incremental and cumulative cost by claim delivery lag in months."""
    service_month = trunc("service_from_dt", "month").alias("service_month")
    lag = (
        months_between(trunc("release_date", "month"), "service_month")
        .cast("int")
        .alias("lag_months")
    )
    window_spec = Window.partitionBy("service_month")
    return (
        claims.dropna(subset="service_from_dt")
        .groupBy(service_month, "release_num")
        .agg(count("*").alias("claims"), sum_cost().alias("cost"))
        .join(calendar, "release_num")
        .groupBy("service_month", lag)
        .agg(F.sum("claims").alias("claims"), sum_cost("cost").alias("cost"))
        .withColumn(
            "cumulative_cost",
            as_cost(F.sum("cost").over(window_spec.orderBy("lag_months"))),
        )
        .withColumn(
            "completion",
            safe_divide(col("cumulative_cost"), F.sum("cost").over(window_spec)),
        )
    )


def patient_window_costs(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute cost, utilization and trailing-year cost per roster patient and 30-day window.

    Gaps between a patient's first and last window are filled with zeros.
    """
    period = col("month_window")
    window_spec = Window.partitionBy("recipient_id").orderBy("month_window")
    measures = {
        "medical_cost": sum_cost(where=~is_fill()),
        "pharmacy_cost": sum_cost(where=is_fill()),
        "visits": total("visit"),
        "inpatient_days": total("visit_inpatient_days"),
    }
    trailing_cost = F.sum(col("medical_cost") + col("pharmacy_cost")).over(
        window_spec.rowsBetween(1 - WINDOWS_PER_YEAR, 0)
    )
    return (
        facts.dropna(subset="month_window")
        .groupBy("recipient_id", period)
        .agg(*alias_columns(measures))
        .join(roster.select("recipient_id"), "recipient_id")
        .withColumn("gap_end", coalesce(lead(period).over(window_spec) - 1, period))
        .select(
            "recipient_id",
            posexplode(sequence(period, "gap_end")).alias("step", "month_window"),
            *measures,
        )
        .withColumns(
            {name: when(col("step") == 0, col(name)).otherwise(0) for name in measures}
        )
        .select(
            "recipient_id",
            period,
            *measures,
            as_cost(trailing_cost).alias("trailing_cost"),
        )
    )


def filter_full_year_follow_up(patients: DataFrame, release: Release) -> DataFrame:
    """Keep patients with twelve complete windows of follow-up from the program date to the release date."""
    return patients.filter(
        datediff(release.date_column, "program_date")
        >= WINDOWS_PER_YEAR * WINDOW_DAYS - 1
    )


def with_pre_post_costs(patients: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``pre_cost`` for the twelve windows before the program date and ``post_cost`` for the twelve starting on it."""
    period = col("month_window")
    costs = (
        facts.filter(period.between(-WINDOWS_PER_YEAR, WINDOWS_PER_YEAR - 1))
        .groupBy("recipient_id")
        .agg(
            sum_cost(where=period < 0).alias("pre_cost"),
            sum_cost(where=period >= 0).alias("post_cost"),
        )
    )
    return patients.join(costs, "recipient_id", "left").fillna(
        0, ["pre_cost", "post_cost"]
    )


def pre_post_costs(
    patients: DataFrame, facts: DataFrame, release: Release
) -> DataFrame:
    """Compare cost in the year before and after the program date by diagnosis category, program risk and engagement."""
    group_cols = ["diagnosis_category", "program_risk", "engaged"]
    cost_changes = (
        with_pre_post_costs(filter_full_year_follow_up(patients, release), facts)
        .withColumn("engaged", col("engagement_date").isNotNull())
        .withColumn("change", col("post_cost") - col("pre_cost"))
        .select(*group_cols, "recipient_id", "pre_cost", "post_cost", "change")
    )
    position = col("position")
    return (
        with_row_numbers(cost_changes, ["change", "recipient_id"], group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("patients"),
            sum_cost("pre_cost").alias("pre_cost"),
            sum_cost("post_cost").alias("post_cost"),
            safe_divide(F.sum("change"), count("*")).alias("mean_change"),
            median_from_positions(
                "change", position, position, col("group_size")
            ).alias("median_change"),
        )
    )


def category_rollup(facts: DataFrame) -> DataFrame:
    """Roll up claims, patients, cost and utilization over the category hierarchy, including the grand total."""
    per_patient = (
        facts.fillna("UNCATEGORIZED", CATEGORIES)
        .groupBy(*CATEGORIES, "recipient_id")
        .agg(
            count("*").alias("claims"),
            sum_cost().alias("cost"),
            total("visit").alias("visits"),
            total("visit_inpatient_days").alias("inpatient_days"),
        )
    )
    measures = {
        "claims": total("claims"),
        "patients": count_distinct("recipient_id"),
        "cost": sum_cost("cost"),
        "visits": total("visits"),
        "inpatient_days": total("inpatient_days"),
    }
    depth = (len(CATEGORIES) - bit_count(grouping_id())).alias("depth")
    # Spark's rollup emits no grand total for empty input, so always include a zero-claim placeholder row.
    placeholder = create_literal_df(
        facts.sparkSession, [{"claims": 0}], "claims bigint"
    )
    return (
        union_all([per_patient, placeholder])
        .rollup(*CATEGORIES)
        .agg(depth, *alias_columns(measures))
        .filter("claims > 0 OR depth = 0")
        .fillna("ALL", CATEGORIES)
        .select("depth", *CATEGORIES, *measures)
    )


def member_month_costs(
    patients: DataFrame, facts: DataFrame, release: Release
) -> DataFrame:
    """Compute cost per enrolled member per calendar month (PMPM) by diagnosis category, up to the release date."""
    group_cols = ["diagnosis_category", "month_start"]
    last_month = trunc(release.date_column, "month")
    members = patients.select(
        "recipient_id",
        "diagnosis_category",
        trunc("initial_enrollment_date", "month").alias("first_month"),
    ).filter(col("first_month") <= last_month)
    months = explode(sequence("first_month", last_month, expr("INTERVAL 1 MONTH")))
    monthly_enrollment = (
        members.groupBy("diagnosis_category", "first_month")
        .count()
        .withColumn("month_start", months)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("members"))
    )
    monthly_costs = (
        facts.groupBy(
            "recipient_id", trunc("service_from_dt", "month").alias("month_start")
        )
        .agg(sum_cost().alias("cost"))
        .join(members, "recipient_id")
        .filter(col("month_start").between(col("first_month"), last_month))
        .groupBy(*group_cols)
        .agg(count("*").alias("active_members"), sum_cost("cost").alias("cost"))
    )
    return (
        monthly_enrollment.join(monthly_costs, group_cols, "left")
        .fillna(0, ["active_members", "cost"])
        .withColumn("cost_per_member", safe_divide(col("cost"), col("members")))
    )


def high_cost_patients(
    patients: DataFrame, facts: DataFrame, top_percent: int = 5
) -> DataFrame:
    """Return the highest-cost patients per service year, with their rank and cumulative share of total cost."""
    annual_costs = (
        facts.dropna(subset="service_from_dt")
        .groupBy(year("service_from_dt").alias("service_year"), "recipient_id")
        .agg(sum_cost().alias("cost"))
        .join(patients.select("recipient_id", "diagnosis_category"), "recipient_id")
    )
    ranked = with_row_numbers(
        annual_costs, [desc("cost"), "recipient_id"], ["service_year"]
    )
    return (
        with_running_total(ranked, "cost", ["service_year"])
        .filter((col("position") - 1) * 100 < col("group_size") * top_percent)
        .select(
            "service_year",
            "recipient_id",
            "diagnosis_category",
            "cost",
            col("position").alias("cost_rank"),
            safe_divide(col("running_total"), col("group_total")).alias(
                "cumulative_share"
            ),
        )
    )


def diagnosis_group_costs(
    claims: DataFrame, diagnoses: DetailTable, code_maps: CodeMaps
) -> DataFrame:
    """Aggregate the cost of all active claims by the diagnosis group of their principal diagnosis."""
    sort_key = struct(col("primary_diag_ind") != "Y", "diag_cd", "icd_version")
    records = diagnoses.records("primary_diag_ind")
    principal = aggregate_per_claim(
        claims, records, diagnoses.key, {"principal": F.min(sort_key)}
    )
    diagnosis_group = coalesce(
        "ccs_category", when(col("diag_cd").isNull(), "NONE").otherwise("UNMAPPED")
    )
    return (
        add_diagnosis_groups(
            principal.select("recipient_id", "adjusted_price_amt", "principal.*"),
            code_maps,
        )
        .groupBy(diagnosis_group.alias("ccs_category"))
        .agg(
            count("*").alias("claims"),
            count_distinct("recipient_id").alias("patients"),
            sum_cost().alias("cost"),
            sum_cost(where=col("chronic_indicator") == 1).alias("chronic_cost"),
        )
    )


def top_drugs(patients: DataFrame, fills: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the highest-cost drugs per diagnosis category, with their share of the category's total drug cost."""
    group_cols = ["diagnosis_category", "national_drug_cd"]
    drug_costs = materialize(
        fills.filter(col("national_drug_cd") != "")
        .groupBy("recipient_id", "national_drug_cd")
        .agg(count("*").alias("fills"), sum_cost().alias("cost"))
        .join(patients.select("recipient_id", "diagnosis_category"), "recipient_id")
        .groupBy(*group_cols)
        .agg(
            F.sum("fills").alias("fills"),
            count("*").alias("patients"),
            sum_cost("cost").alias("cost"),
        )
    )
    window_spec = Window.partitionBy("diagnosis_category").orderBy(
        desc("cost"), "national_drug_cd"
    )
    share = safe_divide(col("cost"), col("label_cost"))
    return (
        drug_costs.withColumn("cost_rank", row_number().over(window_spec))
        .filter(col("cost_rank") <= top_n)
        .join(
            drug_costs.groupBy("diagnosis_category").agg(
                F.sum("cost").alias("label_cost")
            ),
            "diagnosis_category",
        )
        .select(
            *group_cols,
            "cost_rank",
            "fills",
            "patients",
            "cost",
            share.alias("cost_share"),
        )
    )


def price_quantiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 price per claim type and service category.

    Each estimate is an observed price with a rank error of at most the group size divided by ``accuracy``.
    """
    price = col("adjusted_price_amt")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    cents = percentile_approx(
        (price * 100).cast("bigint"), list(quantiles.values()), accuracy
    )
    return (
        claims.filter(price.isNotNull())
        .groupBy("record_id_cd", "catg_of_service_cd")
        .agg(
            count("*").alias("claims"),
            F.min(price).alias("min_price"),
            *(
                (cents[i].cast("decimal(15,0)") / 100).cast(PRICE).alias(name)
                for i, name in enumerate(quantiles)
            ),
            F.max(price).alias("max_price"),
        )
    )


def patient_fact_totals(snapshot: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each snapshot patient's diagnosis category, pregnancy flag, main risk tiers, fact counts and total cost."""
    measures = {
        "medical_facts": count_if(~is_fill()),
        "pharmacy_facts": count_if(is_fill()),
        "cost": sum_cost(),
    }
    totals = facts.groupBy("recipient_id").agg(*alias_columns(measures))
    profile_cols = [
        "recipient_id",
        "release_num",
        "diagnosis_category",
        "preg_flag",
        "current_risk",
        "program_risk",
    ]
    return (
        snapshot.select(*profile_cols)
        .join(totals, "recipient_id", "left")
        .fillna(0, list(measures))
    )
