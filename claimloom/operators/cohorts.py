"""Assign patients to condition cohorts using inclusion and exclusion diagnosis codes."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    when,
)

from claimloom.functions.frames import alias_columns
from claimloom.functions.money import safe_divide
from claimloom.functions.values import as_flag
from claimloom.operators.details import DetailTable
from claimloom.schema.code_maps import PREGNANCY_RULES, PRIMARY_RULES, RULE_MAPS

# Maps each rule group to its flag column.
CONDITIONS = {
    "Asthma": "asthma",
    "Diabetes": "diabetes",
    "Brain_Injury": "brain_injury",
    "Epilepsy": "epilepsy",
    "Prematurity": "prematurity",
    "SCD": "scd",
}
PREGNANCY_GROUPS = {
    "Antenatal_care": "antenatal_care",
    "Delivery": "delivery",
    "Abortive": "abortive",
}
# Roster columns copied to the cohort tables.
PATIENT_COLUMNS = ["recipient_id", "program_age", "gender", "program_date"]
# Columns that identify a diagnosis within a claim.
CODE_COLUMNS = ["diag_cd", "diag_prefix_cd", "icd_version"]
MAX_PREMATURITY_AGE = 3
MIN_PREGNANCY_AGE = 11


@dataclass(frozen=True)
class CohortCriteria:
    """Thresholds for cohort membership.

    Groups not listed in ``min_ratios`` allow no exclusions. By default, sickle cell disease allows one
    exclusion for every three inclusions.
    """

    min_inclusions: int = 1
    min_ratios: Mapping[str, float] = field(default_factory=lambda: {"SCD": 0.75})

    def is_met(self) -> Column:
        """Return whether a row's ``inclusions`` and ``exclusions`` meet the thresholds for its ``group_name``."""
        thresholds = (
            when(col("group_name") == name, min_ratio)
            for name, min_ratio in self.min_ratios.items()
        )
        return (col("inclusions") >= self.min_inclusions) & (
            inclusion_ratio() >= coalesce(*thresholds, lit(1.0))
        )


DEFAULT_CRITERIA = CohortCriteria()


def inclusion_ratio() -> Column:
    """Return inclusions as a fraction of inclusions plus exclusions."""
    return safe_divide(col("inclusions"), col("inclusions") + col("exclusions"))


def exceeds_prematurity_age() -> Column:
    """Return whether a patient's age at program entry exceeds the prematurity limit; false if the age is null."""
    return coalesce(col("program_age") > MAX_PREMATURITY_AGE, lit(False))


def diagnosis_counts(diagnoses: DataFrame) -> DataFrame:
    """Count diagnoses by patient, diagnosis code and ICD version."""
    return diagnoses.groupBy("recipient_id", "diag_cd", "icd_version").agg(
        count("*").alias("icd_count")
    )


def only_ruled_codes(diagnoses: DetailTable, rules: DataFrame) -> DetailTable:
    """Filter diagnoses at scan time to the small subset whose code matches a rule."""
    return diagnoses.transform(lambda df: df.join(rules, "diag_cd", "left_semi"))


def blur_other_codes(diagnoses: DetailTable, rules: DataFrame) -> DetailTable:
    """Null out the code columns of diagnoses that match no rule.

    These rows then only indicate that the claim has a diagnosis, and are deduplicated before the shuffle.
    """
    has_rule = col("diag_cd").isin(rules.select("diag_cd"))
    masked_columns = {name: when(col("has_rule"), col(name)) for name in CODE_COLUMNS}
    return diagnoses.transform(
        lambda df: df.withColumn("has_rule", has_rule).withColumns(masked_columns)
    )


def count_evidence(
    diagnoses: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``inclusions`` and ``exclusions`` per patient, rule group and any additional ``by`` columns.

    Diagnoses that match no rule fall into a null group.
    """
    rule_type = col("incl_excl")
    return (
        diagnoses.join(rules, "diag_cd", "left")
        .groupBy("recipient_id", "map_name", "group_name", *by)
        .agg(
            count_if(rule_type == "I").alias("inclusions"),
            count_if(rule_type == "E").alias("exclusions"),
        )
    )


def cohort_evidence(
    diagnoses: DetailTable,
    rules: DataFrame,
    criteria: CohortCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Return evidence counts, ``ratio`` and ``is_member`` for each patient and rule group with a matching diagnosis."""
    evidence = count_evidence(only_ruled_codes(diagnoses, rules).live(), rules)
    return evidence.withColumns(
        {"ratio": inclusion_ratio(), "is_member": criteria.is_met()}
    )


def with_cohorts(
    roster: DataFrame,
    diagnoses: DetailTable,
    rules: DataFrame,
    criteria: CohortCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Add an array column per rule table listing each patient's groups; null for patients not in ``diagnoses``.

    All groups of all rule tables are evaluated in a single pass over the diagnoses.
    """
    matched_group = when(criteria.is_met(), col("group_name"))
    aggs = {
        name: collect_list(when(col("map_name") == name, matched_group))
        for name in RULE_MAPS
    }
    memberships = (
        count_evidence(diagnoses.live(), rules)
        .groupBy("recipient_id")
        .agg(*alias_columns(aggs))
    )
    return roster.join(memberships, "recipient_id", "left")


def cohort_flags(
    patients: DataFrame, map_name: str, flag_columns: Mapping[str, str]
) -> DataFrame:
    """Convert one rule table's cohorts to 0/1 columns; ``flag_columns`` maps each group to its column name."""
    flags = {
        column: as_flag(array_contains(map_name, group))
        for group, column in flag_columns.items()
    }
    return patients.withColumns(flags).drop(*RULE_MAPS)


def condition_flags(patients: DataFrame) -> DataFrame:
    """Derive the six chronic-condition flags from each patient's cohorts."""
    prematurity = when(exceeds_prematurity_age(), 0).otherwise(col("prematurity"))
    return cohort_flags(patients, PRIMARY_RULES, CONDITIONS).withColumn(
        "prematurity", prematurity
    )


def primary_conditions(patients: DataFrame) -> DataFrame:
    """Add the condition flags, ``icd_list`` ('1' if any diagnosis exists) and each patient's reporting category.

    The cohorts must be built from all diagnoses, not only those that match a rule.
    """
    category = (
        when(~col("is_diagnosed"), "NA")
        .when(col("scd") == 1, "SCD")
        .when(col("prematurity") == 1, "Prematurity")
        .when(greatest("epilepsy", "brain_injury") == 1, "Neurological")
        .when(col("diabetes") == 1, "Diabetes")
        .when(col("asthma") == 1, "Asthma")
        .otherwise("Other")
    )
    return (
        condition_flags(
            patients.withColumn("is_diagnosed", col(PRIMARY_RULES).isNotNull())
        )
        .withColumns(
            {
                "icd_list": as_flag(col("is_diagnosed")).cast("string"),
                "diagnosis_category": category,
            }
        )
        .drop("is_diagnosed")
    )


def pregnancy_flags(patients: DataFrame) -> DataFrame:
    """Derive the three pregnancy flags from the cohorts, plus ``preg_flag``, which also checks age and gender."""
    is_eligible = (col("program_age") >= MIN_PREGNANCY_AGE) & (
        col("gender") == "Female"
    )
    is_pregnant = (greatest(*PREGNANCY_GROUPS.values()) == 1) & is_eligible
    return cohort_flags(patients, PREGNANCY_RULES, PREGNANCY_GROUPS).withColumn(
        "preg_flag", as_flag(is_pregnant)
    )


def build_flag_column_names(groups: Iterable[str]) -> dict[str, str]:
    """Map each group name in a rule table to a sanitized, unique column name."""
    flag_columns: dict[str, str] = {}
    used_names = {*PATIENT_COLUMNS, *RULE_MAPS, "release_num"}
    for group in groups:
        name = re.sub(r"[^0-9a-z]+", "_", group.lower()).strip("_") or "group"
        while name in used_names:
            name += "_"
        used_names.add(name)
        flag_columns[group] = name
    return flag_columns


def unpivot_flags(flags: DataFrame, flag_columns: Mapping[str, str]) -> DataFrame:
    """Unpivot a flag table to long format, with one row per patient and group."""
    groups = lit(list(flag_columns)).cast("array<string>")
    values = array(*flag_columns.values()).cast("array<int>")
    pairs = explode(map_from_arrays(groups, values)).alias("group_name", "flag")
    return flags.select("recipient_id", pairs, "release_num")
