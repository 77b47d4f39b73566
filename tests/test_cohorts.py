"""Tests for cohort membership, the condition label and the pregnancy flag."""

from collections import Counter

import pytest

from claimloom.jobs import profile
from claimloom.operators.cohorts import (
    CONDITIONS,
    PREGNANCY_GROUPS,
    CohortCriteria,
    cohort_evidence,
    unpivot_flags,
)
from claimloom.schema.catalog import PREGNANCY
from claimloom.schema.code_maps import (
    MENTAL_HEALTH_RULES,
    PREGNANCY_RULES,
    PRIMARY_RULES,
    RULE_MAPS,
)
from claimloom.schema.layouts import DIAGNOSIS
from claimloom.schema.releases import Release
from claimloom.sources.warehouse import Warehouse
from claimloom.views import ClaimViews, open_views
from tests.support.claim_set import ClaimSet
from tests.support.results import collect_by_key, values

# (age, diagnosis codes, expected label). A group's inclusion code is its name, and its exclusion code is "no <name>".
LABEL_CASES = {
    "no diagnosis": (5, [], "NA"),
    "no rule": (5, ["COLD", "asthma"], "Other"),
    "three to one": (5, ["SCD"] * 3 + ["no SCD"], "SCD"),
    "two to one": (5, ["SCD"] * 2 + ["no SCD"], "Other"),
    "only excluded": (5, ["no SCD"], "Other"),
    "nine to one": (5, ["Asthma"] * 9 + ["no Asthma"], "Other"),
    "repeated rule": (5, ["TWICE", "SCD", "no SCD"], "SCD"),
    "premature at 3": (3, ["Prematurity", "Epilepsy"], "Prematurity"),
    "premature at 4": (4, ["Prematurity"], "Other"),
    "age unknown": (None, ["Prematurity"], "Prematurity"),
    "everything": (1, list(CONDITIONS), "SCD"),
    "epilepsy": (5, ["Epilepsy", "Asthma", "Diabetes"], "Neurological"),
    "brain injury": (5, ["Brain_Injury"], "Neurological"),
    "diabetes": (5, ["Asthma", "Diabetes"], "Diabetes"),
    "asthma": (5, ["Asthma", "no Diabetes"], "Asthma"),
}
# (gender, age, expected pregnancy flag) for a patient with a delivery diagnosis.
PREGNANCY_CASES = [
    ("Female", 11, 1),
    ("Female", 10, 0),
    ("Female", None, 0),
    ("Male", 20, 0),
    ("female", 20, 0),
    ("Female ", 20, 0),
    (None, 20, 0),
]
MENTAL_HEALTH_GROUPS = ["Mood disorder", "mood.disorder", "gender", "Nobody's"]


@pytest.fixture(scope="module")
def views(spark, store):
    claims = ClaimSet()
    groups = zip(
        RULE_MAPS, (CONDITIONS, PREGNANCY_GROUPS, MENTAL_HEALTH_GROUPS), strict=True
    )
    for map_name, group_names in groups:
        for name in group_names:
            claims.entry(map_name, name, group_name=name, incl_excl="I")
            claims.entry(map_name, f"no {name}", group_name=name, incl_excl="E")
    for _ in range(2):
        claims.entry(PRIMARY_RULES, "TWICE", group_name="SCD", incl_excl="I")
    claims.entry(PRIMARY_RULES, "COLD", group_name="Asthma", incl_excl="i")

    for patient, (age, codes, _) in LABEL_CASES.items():
        claims.patient(patient, program_age=age)
        claims.diagnosed(patient, *codes)
    for number, (gender, age, _) in enumerate(PREGNANCY_CASES):
        claims.patient(f"delivery {number}", gender=gender, program_age=age)
        claims.diagnosed(f"delivery {number}", "Delivery")
    claims.diagnosed(
        "asthma", "mood.disorder", "gender", "Mood disorder", "no Mood disorder"
    )
    claims.diagnosed("off the roster", "SCD")
    return open_views(spark, store(claims))


@pytest.fixture(scope="module")
def cohort_tables(views):
    return profile.diagnose(views)


@pytest.fixture(scope="module")
def conditions(cohort_tables):
    return collect_by_key(cohort_tables[PRIMARY_RULES], "recipient_id")


@pytest.mark.parametrize("patient", LABEL_CASES)
def test_assigns_diagnosis_category(conditions, patient):
    _, codes, label = LABEL_CASES[patient]
    assert (conditions[patient].diagnosis_category, conditions[patient].icd_list) == (
        label,
        "1" if codes else "0",
    )


def test_includes_only_roster_patients(conditions):
    assert len(conditions) == len(LABEL_CASES) + len(PREGNANCY_CASES)


def test_age_and_gender_criteria_apply_to_pregnancy_flag_but_not_components(
    cohort_tables,
):
    patients = collect_by_key(cohort_tables[PREGNANCY_RULES], "recipient_id")
    for number, (_, _, expected) in enumerate(PREGNANCY_CASES):
        patient = patients[f"delivery {number}"]
        assert (patient.antenatal_care, patient.delivery, patient.preg_flag) == (
            0,
            1,
            expected,
        )


def test_supports_arbitrary_mental_health_group_names(views, cohort_tables):
    flags_df = unpivot_flags(
        cohort_tables[MENTAL_HEALTH_RULES], views.mental_health_columns
    )
    assert dict(
        values(flags_df.filter("recipient_id = 'asthma'"), "group_name", "flag")
    ) == {
        "Mood disorder": 0,
        "mood.disorder": 1,
        "gender": 1,
        "Nobody's": 0,
    }


def test_cohort_criteria_are_configurable(views):
    criteria = CohortCriteria(min_inclusions=2, min_ratios={"Asthma": 0.9})
    evidence_df = cohort_evidence(
        views.details(DIAGNOSIS), views.tables.code_maps.rules(PRIMARY_RULES), criteria
    )
    assert values(
        evidence_df.filter("is_member"), "recipient_id", "inclusions", "exclusions"
    ) == [("nine to one", 9, 1)]


def test_overwriting_release_preserves_other_releases(spark, views):
    warehouse = Warehouse.scratch(spark)
    for release_num in (1, 2, 2):
        profile.diagnose(
            ClaimViews(views.tables, Release(release_num, None)),
            warehouse,
            [PREGNANCY_RULES],
        )
    patient_count = len(LABEL_CASES) + len(PREGNANCY_CASES)
    assert Counter(values(warehouse.read(PREGNANCY), "release_num")) == {
        1: patient_count,
        2: patient_count,
    }
