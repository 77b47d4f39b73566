"""Build the fact table of medical claims and pharmacy fills, in month windows relative to each patient's program date.

Two kinds of rows are excluded because they would distort cost comparisons: newborn care for premature patients,
and history older than the two-year lookback period that a patient's first release covers in full.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, date_add, lit, when

from claimloom.functions.dates import month_window
from claimloom.operators.categories import USE_COUNTS
from claimloom.operators.skew import SkewAwareJoin, apply_bloom_filter
from claimloom.runtime import materialize
from claimloom.schema.code_maps import CATEGORIES

NEWBORN_DAYS = 90
RETENTION_MONTHS = 24
FACT_COLUMNS = [
    "pk",
    "recipient_id",
    "month_window",
    "dcn",
    "service_line_nbr",
    "service_from_dt",
    "service_thru_dt",
    *CATEGORIES,
    "report_category",
    "adjusted_price_amt",
    "visit",
    "service_count",
    "procedure_count",
    "encounter",
    "visit_inpatient_days",
    "prematurity_flag",
    "release_num",
]


def is_fill() -> Column:
    """Return whether a fact row is a pharmacy fill. Fill keys are negated to avoid collisions with claim keys."""
    return col("pk") < 0


def union_claims_and_fills(claims: DataFrame, fills: DataFrame) -> DataFrame:
    """Union staged claims and fills in the fact schema, without applying exclusions or adding ``month_window``."""
    fill_facts = fills.withColumns(
        {
            "pk": -col("id"),
            "service_thru_dt": col("service_from_dt"),
            **dict.fromkeys([*CATEGORIES, "report_category"], lit("PHARMACY")),
            **dict.fromkeys(
                ["visit", "encounter", *USE_COUNTS, "prematurity_flag"], lit(0)
            ),
        }
    )
    columns = [name for name in FACT_COLUMNS if name != "month_window"]
    return claims.select(*columns).unionByName(fill_facts.select(*columns))


def get_patient_date_bounds(patients: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the date bounds for each patient's facts, given the roster with its ``prematurity`` flag."""
    release_dates = calendar.select(
        col("release_num").alias("initial_release"), "release_date"
    )
    return patients.join(release_dates, "initial_release", "left").select(
        "recipient_id",
        lit(True).alias("on_roster"),
        "program_date",
        when(col("prematurity") == 1, date_add("dob", NEWBORN_DAYS)).alias(
            "newborn_until"
        ),
        add_months("release_date", -RETENTION_MONTHS).alias("retained_from"),
    )


@dataclass(frozen=True)
class PatientTimelines:
    """Applies the per-patient date bounds from :func:`get_patient_date_bounds` to claims."""

    limits: DataFrame
    by_patient: SkewAwareJoin

    def materialized(self) -> Self:
        """Return a copy with the date bounds materialized, for jobs that reuse them."""
        return replace(self, limits=materialize(self.limits))

    def mark_exclusions(self, df: DataFrame) -> DataFrame:
        """Add the exclusion ``reason`` and ``limit_date`` (null if the row is not excluded), and ``month_window``.

        A rule with a null date bound excludes nothing. Patients not on the roster have no program date and get window 0.
        """
        service_date = col("service_from_dt")
        is_newborn = ~is_fill() & (service_date <= col("newborn_until"))
        is_expired = service_date < col("retained_from")
        return self.by_patient.join(df, self.limits, "pk", "left").select(
            *df.columns,
            when(is_newborn, "newborn").when(is_expired, "retention").alias("reason"),
            when(is_newborn, col("newborn_until"))
            .when(is_expired, col("retained_from"))
            .alias("limit_date"),
            when(col("on_roster"), month_window(service_date, col("program_date")))
            .otherwise(0)
            .alias("month_window"),
        )

    def flag_newborn_care(self, claims: DataFrame) -> DataFrame:
        """Set ``prematurity_flag`` on the newborn claims of premature patients. Existing flags are never cleared."""
        premature = self._premature_patients()
        joined = self.by_patient.join(
            claims, premature, "pk", "left", premature.count()
        )
        flag = when(col("service_from_dt") <= col("newborn_until"), 1).otherwise(
            col("prematurity_flag")
        )
        return joined.withColumn("prematurity_flag", flag).select(*claims.columns)

    def newborn_care(self, claims: DataFrame) -> DataFrame:
        """Filter unflagged claims to newborn care, using a Bloom filter to avoid shuffling other patients' claims."""
        candidates = apply_bloom_filter(
            claims, self._premature_patients(), ["recipient_id"]
        )
        return self.flag_newborn_care(candidates).filter("prematurity_flag = 1")

    def _premature_patients(self) -> DataFrame:
        return self.limits.select("recipient_id", "newborn_until").dropna()

    def facts(self, claims: DataFrame, fills: DataFrame) -> DataFrame:
        """Build fact rows from staged claims and fills."""
        df = self.mark_exclusions(union_claims_and_fills(claims, fills))
        return df.filter(
            col("reason").isNull() & (col("prematurity_flag") == 0)
        ).select(*FACT_COLUMNS)

    def exclusions(self, claims: DataFrame, fills: DataFrame) -> DataFrame:
        """Return the staged claims and fills excluded by the newborn or retention rule, with the reason."""
        excluded = self.mark_exclusions(union_claims_and_fills(claims, fills)).filter(
            col("reason").isNotNull()
        )
        return excluded.select(
            "pk",
            "recipient_id",
            "service_from_dt",
            "adjusted_price_amt",
            "reason",
            "limit_date",
        )
