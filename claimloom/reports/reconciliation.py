"""Financial reconciliation reports: raw row dispositions and the effect of adjustments on prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from claimloom.functions.frames import sort_merge_join, union_all
from claimloom.functions.money import as_cost, sum_cost
from claimloom.operators import settlement
from claimloom.operators.facts import PatientTimelines
from claimloom.operators.records import deduplicate_raw_records
from claimloom.operators.skew import SkewAwareJoin
from claimloom.schema.layouts import ACCEPTED_KEY, ADJUSTMENTS, MAIN_CLAIMS, PHARMACY


def _union_with_claim_type(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    return union_all(
        [
            medical.withColumn("claim_type", lit("medical")),
            pharmacy.withColumn("claim_type", lit("pharmacy")),
        ]
    )


def reconcile_raw_to_facts(
    headers: DataFrame,
    fills: DataFrame,
    adjustments: DataFrame,
    timelines: PatientTimelines,
) -> DataFrame:
    """Reconcile all raw headers and fills to the fact table, by release and first applicable exclusion reason.

    All rows are first counted as resent. The deduplicated rows are then subtracted and added to their own
    disposition, which avoids shuffling all duplicates of a record to a single task.
    """
    group_cols = ["claim_type", "release_num"]
    deduplicated = _union_with_claim_type(
        settlement.settle(
            deduplicate_raw_records(headers, MAIN_CLAIMS), adjustments, medical=True
        ),
        settlement.settle(
            deduplicate_raw_records(fills, PHARMACY), adjustments, medical=False
        ).withColumn("pk", -col("id")),
    )
    unstaged_reason = (
        when(~settlement.is_accepted(), "rejected")
        .when(settlement.is_accepted() & col("adjudicated_dt").isNull(), "undated")
        .when(col("void_release").isNotNull(), "voided")
    )
    measures = [
        count("*").alias("row_count"),
        sum_cost("net_liability_amt").alias("net_amt"),
    ]
    deduplicated_totals = (
        timelines.mark_exclusions(deduplicated)
        .groupBy(
            *group_cols,
            coalesce(unstaged_reason, "reason", lit("fact")).alias("disposition")
        )
        .agg(*measures, sum_cost(where=unstaged_reason.isNull()).alias("cost"))
    )
    raw_totals = (
        _union_with_claim_type(headers, fills).groupBy(*group_cols).agg(*measures)
    )
    signed_totals = [
        raw_totals.selectExpr("*", "'resent' AS account", "1 AS sign"),
        deduplicated_totals.selectExpr(
            "*", "stack(2, 'resent', -1, disposition, 1) AS (account, sign)"
        ),
    ]
    return (
        union_all(signed_totals)
        .groupBy(*group_cols, col("account").alias("disposition"))
        .agg(
            expr("sum(sign * row_count)").alias("row_count"),
            as_cost(expr("sum(sign * net_amt)")).alias("net_amt"),
            sum_cost("cost", col("sign") > 0).alias("cost"),
        )
        .filter("row_count > 0")
    )


def price_history(headers: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Build each medical claim's price history (SCD Type 2), with the release range and end reason of each version.

    Corrections are first reduced to one per claim and release, which bounds the number of versions per claim.
    """
    key = list(ACCEPTED_KEY)
    per_release = (
        deduplicate_raw_records(adjustments, ADJUSTMENTS)
        .filter(
            col("void_ind").isin(
                settlement.VOID_INDICATOR, settlement.CORRECTION_INDICATOR
            )
        )
        .groupBy(
            *key,
            "release_num",
            (col("void_ind") == settlement.VOID_INDICATOR).alias("is_void")
        )
        .agg(F.max("corrected_net_liability_amt").alias("price"))
    )
    correction = struct(col("release_num").alias("corrected_in"), "price")
    per_claim = per_release.groupBy(*key).agg(
        F.min(when(col("is_void"), col("release_num"))).alias("void_release"),
        collect_list(when(~col("is_void"), correction)).alias("corrections"),
    )
    price = settlement.billed_price(settlement.has_placeholder_price())
    initial_version = struct(
        lit(None).cast("bigint").alias("corrected_in"), price.alias("price")
    )
    price_versions = (
        sort_merge_join(settlement.get_accepted_claims(headers), per_claim, key, "left")
        .withColumn(
            "step",
            explode(
                coalesce(
                    array_append("corrections", initial_version), array(initial_version)
                )
            ),
        )
        .groupBy(
            *key,
            "pk",
            "void_release",
            greatest("release_num", "step.corrected_in").alias("from_release")
        )
        .agg(F.max("step")["price"].alias("adjusted_price_amt"))
        .filter(
            col("void_release").isNull() | (col("from_release") < col("void_release"))
        )
    )
    window_spec = Window.partitionBy(*key).orderBy("from_release")
    is_first = row_number().over(window_spec) == 1
    is_change = is_first | ~col("adjusted_price_amt").eqNullSafe(
        lag("adjusted_price_amt").over(window_spec)
    )
    reprice_release = lead("from_release").over(window_spec)
    end_reason = when(reprice_release.isNotNull(), "repriced").when(
        col("void_release").isNotNull(), "voided"
    )
    return (
        price_versions.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            "pk",
            "from_release",
            coalesce(reprice_release, "void_release").alias("to_release"),
            "adjusted_price_amt",
            end_reason.alias("end_reason"),
        )
    )


def restatement(
    headers: DataFrame, fills: DataFrame, adjustments: DataFrame, release: int | None
) -> DataFrame:
    """Break down each service month's cost change from ``release`` onward into new records, voids and corrections."""
    is_prior_release = coalesce(col("release_num") < lit(release), lit(False))
    active_price = when(
        col("void_release").isNull(), coalesce("adjusted_price_amt", lit(0))
    )

    def with_before_after_prices(records: DataFrame, medical: bool) -> DataFrame:
        """Add each record's ``before`` and ``after`` price, or null where the record is not active."""
        before = settlement.settle(
            records, adjustments.filter(is_prior_release), medical=medical
        )
        records = before.select(
            *records.columns, when(is_prior_release, active_price).alias("before")
        )
        return settlement.settle(records, adjustments, medical=medical).withColumn(
            "after", active_price
        )

    is_added = col("before").isNull()
    is_voided = col("after").isNull()
    return (
        _union_with_claim_type(
            with_before_after_prices(
                settlement.get_accepted_claims(headers), medical=True
            ),
            with_before_after_prices(
                deduplicate_raw_records(fills, PHARMACY), medical=False
            ),
        )
        .filter(~(is_added & is_voided))
        .withColumn("change", col("after") - col("before"))
        .groupBy("claim_type", trunc("service_from_dt", "month").alias("service_month"))
        .agg(
            sum_cost("before").alias("cost_before"),
            count_if(is_added).alias("added_count"),
            sum_cost("after", is_added).alias("added_cost"),
            count_if(is_voided).alias("voided_count"),
            sum_cost("before", is_voided).alias("voided_cost"),
            sum_cost("change").alias("repriced_cost"),
            sum_cost("after").alias("cost_after"),
        )
    )


def adjustment_outcomes(
    headers: DataFrame, fills: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Count adjustments and sum their stated liability change by release and outcome.

    The first matching outcome applies: ``unmatched`` if there is no accepted claim or fill, ``void``,
    ``ignored`` for an unknown indicator, ``moot`` for a correction of a voided record, ``in force`` if it
    sets the current price, and otherwise ``superseded``.
    """
    claim_keys = union_all(
        df.select(*ACCEPTED_KEY) for df in (settlement.filter_accepted(headers), fills)
    ).distinct()
    summaries = sort_merge_join(
        settlement.summarize_adjustments(adjustments),
        claim_keys,
        ACCEPTED_KEY,
        "left_semi",
    )
    indicator = col("void_ind")
    amount = col("corrected_net_liability_amt")
    is_latest = expr("release_num = correction.release_num") & amount.eqNullSafe(
        col("correction.amount")
    )
    outcome = (
        when(col("adjustments").isNull(), "unmatched")
        .when(indicator == settlement.VOID_INDICATOR, "void")
        .when(indicator != settlement.CORRECTION_INDICATOR, "ignored")
        .when(col("void_release").isNotNull(), "moot")
        .when(is_latest, "in force")
        .otherwise("superseded")
    )
    return (
        SkewAwareJoin(ACCEPTED_KEY, adjustments)
        .join(
            deduplicate_raw_records(adjustments, ADJUSTMENTS),
            summaries,
            struct(amount, "delta_net_liability_amt"),
            "left",
        )
        .groupBy("release_num", outcome.alias("outcome"))
        .agg(
            count("*").alias("adjustments"),
            sum_cost("delta_net_liability_amt").alias("stated_change"),
        )
    )
