"""Export facts for external analysts, with IDs pseudonymized, calendar dates removed and small groups masked."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    count,
    datediff,
    expr,
    isnotnull,
    spark_partition_id,
)

from claimloom.operators.skew import SkewAwareJoin
from claimloom.reports.tiers import with_program_risk
from claimloom.runtime import materialize
from claimloom.schema.catalog import Table
from claimloom.sources.warehouse import Warehouse
from claimloom.views import ClaimViews

EXTRACT = Table("research_extract")
MIN_GROUP_SIZE = 11
_MEASURES = ["report_category", "adjusted_price_amt", "visit", "visit_inpatient_days"]


def export_extract(
    views: ClaimViews,
    secret: str,
    output_path: str,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Overwrite the extract in a separate warehouse at ``output_path`` and return the written rows.

    The extract has one row per fact of a roster patient, dated as an offset in days from the program date; facts
    without a service or program date are excluded. If fewer than ``min_group_size`` patients in the extract share
    the same quasi-identifiers (condition label, gender and five-year age band), all three are set to null and
    flagged as ``masked``. Masking does not drop rows or change costs.
    """
    service_day = datediff("service_from_dt", "program_date").alias("service_day")
    dated_facts = views.facts.dropna(subset="service_from_dt")
    facts = materialize(
        dated_facts.select("recipient_id", "service_from_dt", *_MEASURES)
    )
    quasi_identifiers = expr(
        "struct(diagnosis_category, if(gender IN ('Female', 'Male'), gender, 'Unknown') AS gender,"
        " program_age - pmod(program_age, 5) AS age_band)"
    )
    patients = materialize(
        with_program_risk(views.patients, views.events)
        .dropna(subset="program_date")
        .join(facts.select("recipient_id").distinct(), "recipient_id")
        .withColumns(
            {"traits": quasi_identifiers, "engaged": isnotnull("engagement_date")}
        )
        .select("recipient_id", "program_date", "traits", "program_risk", "engaged")
    )

    groups = patients.groupBy("traits").agg(
        (count("*") < min_group_size).alias("masked")
    )
    study_patients = SkewAwareJoin(["traits"], patients, groups.count()).join(
        patients, groups, "recipient_id"
    )
    study_patients = study_patients.withColumns(
        {
            "traits": expr("if(masked, NULL, traits)"),
            "study_id": _pseudonymize_recipient_id(secret),
        }
    )
    joined = views.by_patient.join(facts, study_patients, spark_partition_id())
    extract = joined.select(
        "study_id",
        "traits.*",
        "masked",
        "program_risk",
        "engaged",
        service_day,
        *_MEASURES,
    )
    return Warehouse(views.tables.spark, output_path).replace(EXTRACT, extract)


def _pseudonymize_recipient_id(secret: str) -> Column:
    """Return the SHA-256 hash of ``<secret>:<recipient_id>``, computed once per patient.

    The secret is captured in a UDF closure because a literal would expose it in query plans and event logs.
    """

    @arrow_udf("string")
    def pseudonymize(ids: pa.Array) -> pa.Array:
        digests = (
            hashlib.sha256(f"{secret}:{recipient_id}".encode()).hexdigest()
            for recipient_id in ids.to_pylist()
        )
        return pa.array(digests, pa.string())

    return pseudonymize("recipient_id")
