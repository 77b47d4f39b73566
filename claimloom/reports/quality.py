"""Claim data quality reports: missing details, unmapped codes, inconsistent values and duplicate billing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from claimloom.functions.frames import sort_merge_join, union_all
from claimloom.functions.money import COST_TYPE, sum_cost
from claimloom.operators.categories import (
    TOTAL_REVENUE_CODE,
    ServiceDetails,
    is_facility_claim,
)
from claimloom.operators.details import DetailTable, aggregate_per_claim
from claimloom.operators.lookups import CodeMaps
from claimloom.operators.records import deduplicate_raw_records
from claimloom.schema.catalog import raw_table
from claimloom.schema.layouts import ACCEPTED_KEY, COMPOUND_DRUGS, Field, Layout


def uncategorized_claims(claims: DataFrame, raw_details: ServiceDetails) -> DataFrame:
    """Return active claims that lack the raw detail records required for categorization.

    ``late_release`` is the release in which the missing detail eventually arrived, too late to be staged.
    """

    def build_gap(feed: str) -> Column:
        return struct(
            lit(feed).alias("missing_detail"),
            col(f"{feed}_release").alias("late_release"),
        )

    is_facility = is_facility_claim()
    has_nips = col("has_nips")
    gap = (
        when(is_facility, build_gap("institutional"))
        .when(has_nips, build_gap("procedure"))
        .otherwise(build_gap("nips"))
    )
    return (
        raw_details.mark(claims)
        .filter(
            ~(has_nips & col("has_procedure"))
            & ~(is_facility & col("has_institutional"))
        )
        .withColumn("gap", gap)
        .select(
            "pk",
            "recipient_id",
            "record_id_cd",
            "release_num",
            "adjusted_price_amt",
            "gap.*",
        )
    )


def _unmapped_rows(
    details: DetailTable,
    code_maps: CodeMaps,
    map_name: str,
    code_col: str,
    *extra_keys: str,
) -> DataFrame:
    """Return active rows with unmapped codes. Filtering during the scan limits the shuffle to these few rows."""
    known_codes = code_maps.keys(map_name, code_as=code_col)
    unmapped = details.transform(
        lambda df: df.join(known_codes, [code_col, *extra_keys], "left_anti")
    ).live()
    return unmapped.selectExpr(
        f"'{map_name}' AS map_name",
        f"{code_col} AS code",
        *extra_keys,
        "recipient_id",
        "release_num",
    )


def unmapped_codes(
    procedures: DetailTable,
    revenue_lines: DetailTable,
    diagnoses: DetailTable,
    code_maps: CodeMaps,
) -> DataFrame:
    """Summarize unmapped codes on active detail rows, with row and patient counts and the first and last release."""
    service_lines = revenue_lines.transform(
        lambda df: df.filter(col("revenue_cd") != TOTAL_REVENUE_CODE)
    )
    unmapped = [
        _unmapped_rows(procedures, code_maps, "procedure", "proc_cd"),
        _unmapped_rows(service_lines, code_maps, "revenue", "revenue_cd"),
        _unmapped_rows(diagnoses, code_maps, "grouper", "diag_cd", "icd_version"),
    ]
    return (
        union_all(unmapped)
        .fillna("", "icd_version")
        .groupBy("map_name", "code", "icd_version")
        .agg(
            count("*").alias("row_count"),
            count_distinct("recipient_id").alias("patients"),
            F.min("release_num").alias("first_release"),
            F.max("release_num").alias("last_release"),
        )
    )


def revenue_total_mismatches(
    claims: DataFrame, revenue_lines: DetailTable
) -> DataFrame:
    """Return facility claims whose total line differs from the sum of their service lines."""
    is_total = col("revenue_cd") == TOTAL_REVENUE_CODE
    charge_col = "revenue_total_charge_amt"
    totals = {
        "has_total": bool_or(is_total),
        "service_lines": count_if(~is_total),
        "stated_total": sum_cost(charge_col, is_total),
        "line_total": sum_cost(charge_col, ~is_total),
    }
    difference = (col("stated_total") - col("line_total")).cast(COST_TYPE)
    return (
        aggregate_per_claim(
            claims, revenue_lines.records(charge_col), revenue_lines.key, totals
        )
        .filter(col("has_total") & (difference != 0))
        .select(
            "pk",
            "provider_id",
            "service_lines",
            "stated_total",
            "line_total",
            difference.alias("difference"),
        )
    )


def duplicate_billing(claims: DataFrame, procedures: DetailTable) -> DataFrame:
    """Find procedures billed under multiple documents (DCNs) for the same provider, patient and service date."""
    service_key = ["recipient_id", "provider_id", "service_from_dt", "proc_cd"]
    codes = procedures.transform(lambda df: df.filter("proc_cd <> ''"))
    first_document = F.min(struct("dcn", "cost"))
    return (
        codes.of(claims.filter("provider_id <> '' AND service_from_dt IS NOT NULL"))
        .select(*dict.fromkeys([*codes.key, *service_key, "dcn", "adjusted_price_amt"]))
        .distinct()
        .groupBy(*service_key, "dcn")
        .agg(count("*").alias("claims"), sum_cost().alias("cost"))
        .groupBy(*service_key)
        .agg(
            count("*").alias("documents"),
            F.sum("claims").alias("claims"),
            first_document["dcn"].alias("first_dcn"),
            sum_cost("cost").alias("cost"),
            (sum_cost("cost") - first_document["cost"])
            .cast(COST_TYPE)
            .alias("repeat_cost"),
        )
        .filter(col("documents") > 1)
    )


def _has_multiple_values(field: Field) -> Column:
    """Build an aggregate expression that checks whether a field has more than one distinct value.

    Null counts as a value; only date and numeric fields are nullable.
    """
    is_partially_null = (
        f"count({field.name}) NOT IN (0, count(*))" if field.is_typed else "false"
    )
    return expr(f"min({field.name}) <> max({field.name}) OR {is_partially_null}").alias(
        field.name
    )


def _count_field_conflicts(layout: Layout, df: DataFrame) -> DataFrame:
    value_cols = [field.name for field in layout.value_fields]
    return (
        df.groupBy(*layout.record_key)
        .agg(
            count("*").alias("copies"), *map(_has_multiple_values, layout.value_fields)
        )
        .filter("copies > 1")
        .selectExpr(
            "count(*) AS resent_records",
            *(f"count_if({name}) AS {name}" for name in value_cols),
        )
        .unpivot("resent_records", value_cols, "field_name", "changed_records")
        .select(
            lit(raw_table(layout).name).alias("table_name"),
            "field_name",
            "resent_records",
            "changed_records",
        )
    )


def changed_resends(tables: Mapping[Layout, DataFrame]) -> DataFrame:
    """Count resent records, and those with conflicting values, per raw table and non-key field.

    Deduplication keeps only the first copy of a record, so these changes are never applied.
    """
    return union_all(
        _count_field_conflicts(layout, df)
        for layout, df in tables.items()
        if layout.value_fields
    )


def compound_fills(fills: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Aggregate ingredient count and quantity per compound drug claim, and flag whether a matching fill exists."""
    compounds = (
        deduplicate_raw_records(ingredients, COMPOUND_DRUGS)
        .groupBy(*ACCEPTED_KEY)
        .agg(
            count("*").alias("ingredients"),
            F.sum("ingr_quan").alias("quantity"),
            F.min("release_num").alias("release_num"),
        )
    )
    fill_releases = fills.groupBy(*ACCEPTED_KEY).agg(
        F.min("release_num").alias("fill_release")
    )
    return sort_merge_join(compounds, fill_releases, ACCEPTED_KEY, "left").withColumn(
        "has_fill", col("fill_release").isNotNull()
    )
