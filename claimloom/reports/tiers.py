"""Patient risk tier distribution and transition reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, posexplode_outer

from claimloom.functions.money import safe_divide
from claimloom.functions.values import nested_literal
from claimloom.operators.risk import (
    risk_tier,
    compute_tiers_by_release,
    count_utilization_by_release,
    count_utilization,
)
from claimloom.schema.releases import Release


def _patient_shares(
    df: DataFrame, partition_cols: list[str], group_cols: list[str]
) -> DataFrame:
    counts = df.groupBy(*partition_cols, *group_cols).agg(count("*").alias("patients"))
    return counts.withColumn(
        "share",
        safe_divide(
            col("patients"), F.sum("patients").over(Window.partitionBy(*partition_cols))
        ),
    )


def with_program_risk(patients: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``ed_days``, ``ip_days`` and ``program_risk`` as of the program date, dropping patients without one."""
    anchors = patients.drop("program_risk").withColumn(
        "anchor_date", col("program_date")
    )
    return count_utilization(anchors.dropna(subset="anchor_date"), events).withColumn(
        "program_risk", risk_tier()
    )


def program_risk_distribution(patients: DataFrame, events: DataFrame) -> DataFrame:
    """Count patients by diagnosis category, tier at the program date, and alternative tier if High took precedence."""
    tiers = with_program_risk(patients, events).withColumn(
        "high_first_risk", risk_tier(high_wins=True)
    )
    return _patient_shares(
        tiers, ["diagnosis_category"], ["program_risk", "high_first_risk"]
    )


def risk_transitions(
    roster: DataFrame, events: DataFrame, releases: Sequence[Release]
) -> DataFrame:
    """Count patients by risk tier transition between consecutive releases. ``releases`` must be sorted."""
    release_nums = nested_literal(
        [release.number for release in releases], "array<bigint>"
    )
    index = col("step")
    transitions = (
        compute_tiers_by_release(count_utilization_by_release(roster, events, releases))
        .select("tiers", posexplode_outer("tiers").alias("step", "to_tier"))
        .filter(index > 0)
        .select(
            release_nums[index].alias("release_num"),
            get("tiers", index - 1).alias("from_tier"),
            "to_tier",
        )
    )
    return _patient_shares(transitions, ["release_num", "from_tier"], ["to_tier"])
