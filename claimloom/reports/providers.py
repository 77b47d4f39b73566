"""Provider reports covering billing activity, patient volume and provider networks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    lit,
    trunc,
    when,
)

from claimloom.functions.dates import length_of_stay
from claimloom.functions.frames import union_all
from claimloom.functions.money import sum_cost, safe_divide, total
from claimloom.operators import settlement
from claimloom.operators.details import DetailTable
from claimloom.operators.graphs import connected_components, page_rank
from claimloom.operators.ordering import discrete_median
from claimloom.operators.records import deduplicate_raw_records
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import materialize
from claimloom.schema.layouts import MAIN_CLAIMS

ALL_GROUPS = "(all)"


def scorecard(headers: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Count each provider's claims by status, with corrections, cost and adjudication lag for active claims."""
    state = (
        when(~settlement.is_accepted(), "rejected")
        .when(col("void_release").isNotNull(), "voided")
        .when(col("adjudicated_dt").isNotNull(), "live")
    )
    claims = materialize(
        settlement.settle(
            deduplicate_raw_records(headers, MAIN_CLAIMS), adjustments, medical=True
        )
        .withColumns(
            {"state": state, "lag": datediff("adjudicated_dt", "service_thru_dt")}
        )
        .select(
            "provider_id",
            "recipient_id",
            "state",
            "price_rule",
            "adjusted_price_amt",
            "lag",
        )
    )
    is_active = col("state") == "live"
    counts = claims.groupBy("provider_id").agg(
        count("*").alias("submitted"),
        count_if(col("state") == "rejected").alias("rejected"),
        count_if(col("state") == "voided").alias("voided"),
        count_if(is_active).alias("live_claims"),
        count_if(is_active & (col("price_rule") == "correction")).alias("corrected"),
        count_distinct(when(is_active, col("recipient_id"))).alias("patients"),
        sum_cost(where=is_active).alias("cost"),
    )
    medians = discrete_median(claims.filter(is_active), ["provider_id"], "lag")
    return counts.join(
        medians.withColumnRenamed("median", "median_lag_days"), "provider_id", "left"
    )


def patients_served(
    claims: DataFrame, fills: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Count claims and approximate distinct patients by provider type and service month, with subtotals and a total.

    The estimate uses a HyperLogLog++ sketch, which depends only on the set of patients in a group.
    """
    group_cols = ["provider_type_cd", "service_month"]
    return (
        union_all(
            df.select("provider_type_cd", "service_from_dt", "recipient_id")
            for df in (claims, fills)
        )
        .dropna(subset="service_from_dt")
        .withColumn("service_month", trunc("service_from_dt", "month"))
        .cube(*group_cols)
        .agg(
            count("*").alias("claims"),
            approx_count_distinct("recipient_id", relative_error).alias(
                "patients_estimate"
            ),
        )
        .withColumn("service_month", date_format("service_month", "yyyy-MM"))
        .fillna(ALL_GROUPS, group_cols)
    )


def billing_groups(headers: DataFrame, fills: DataFrame) -> DataFrame:
    """Group providers into organizations using connected components over shared payee IDs and NPIs.

    Each provider is linked only to the minimum provider ID for each of its identifiers, avoiding all-pairs edges.
    """
    id_cols = ["payee_id", "provider_npi"]
    billing_ids = union_all(
        df.select("provider_id", *id_cols) for df in (headers, fills)
    )
    id_counts = materialize(
        billing_ids.filter(col("provider_id") != "")
        .groupBy(*billing_ids.columns)
        .count()
    )
    row_count = id_counts.count()

    links = id_counts.unpivot("provider_id", id_cols, "kind", "identifier").filter(
        col("identifier") != ""
    )
    min_provider_ids = links.groupBy("kind", "identifier").agg(
        F.min("provider_id").alias("dst")
    )
    edges = SkewAwareJoin(["kind", "identifier"], links, len(id_cols) * row_count).join(
        links, min_provider_ids, "provider_id"
    )
    groups = connected_components(edges.withColumnRenamed("provider_id", "src")).toDF(
        "provider_id", "group_id"
    )

    members = (
        id_counts.groupBy("provider_id")
        .agg(total("count").alias("rows"))
        .join(groups, "provider_id", "left")
        .withColumn("group_id", coalesce("group_id", "provider_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_size"), total("rows").alias("group_rows")
    )
    members_with_sizes = SkewAwareJoin(["group_id"], groups, row_count).join(
        members, group_sizes, "provider_id"
    )
    return members_with_sizes.select(
        "provider_id", "group_id", "group_size", "group_rows"
    )


def referral_rank(claims: DataFrame, professional: DetailTable) -> DataFrame:
    """Compute provider PageRank on the referral graph, weighting edges by the number of distinct patients referred."""
    src = col("referring_practitioner_id")
    dst = col("provider_id")
    referrals = (
        professional.of(claims, "referring_practitioner_id")
        .filter((src != "") & (dst != "") & (src != dst))
        .groupBy(src.alias("src"), dst.alias("dst"))
        .agg(count_distinct("recipient_id").alias("weight"))
    )
    return page_rank(referrals).withColumnRenamed("node", "provider_id")


def case_mix_comparison(claims: DataFrame, facility: DetailTable) -> DataFrame:
    """Compare each hospital's observed inpatient days and cost with the case-mix-adjusted average of all others.

    Cases are stratified by diagnosis-related group (DRG) and severity. Cases with no peers at other hospitals are
    counted but not compared. Peer totals are the overall totals minus the hospital's own, which avoids a self-join.
    """
    is_valid_stay = "record_id_cd = 'I' AND provider_id <> '' AND adjusted_price_amt IS NOT NULL AND days >= 1"
    stays = claims.withColumn(
        "days", length_of_stay(col("service_from_dt"), col("service_thru_dt"))
    )
    case_mix_cols = ["drg_group_cd", "soi_cd"]
    measures = ["cases", "days", "cost"]
    provider_totals = materialize(
        facility.of(stays.filter(is_valid_stay), *case_mix_cols)
        .filter("drg_group_cd <> ''")
        .groupBy("provider_id", *case_mix_cols)
        .agg(
            count("*").alias("cases"),
            F.sum("days").alias("days"),
            sum_cost().alias("cost"),
        )
    )
    totals = provider_totals.groupBy(*case_mix_cols).agg(
        *(F.sum(name).alias(f"all_{name}") for name in measures)
    )
    peer_totals = {name: col(f"all_{name}") - col(name) for name in measures}
    has_peers = peer_totals["cases"] > 0

    def compare_to_peers(name: str, observed: Column) -> list[Column]:
        expected = coalesce(
            F.sum(col("cases") * safe_divide(peer_totals[name], peer_totals["cases"])),
            lit(0.0),
        )
        ratio = when(expected > 0, safe_divide(observed, expected))
        return [
            observed.alias(f"observed_{name}"),
            expected.alias(f"expected_{name}"),
            ratio.alias(f"{name}_ratio"),
        ]

    return (
        SkewAwareJoin(case_mix_cols, provider_totals, provider_totals.count())
        .join(provider_totals, totals, "provider_id")
        .groupBy("provider_id")
        .agg(
            total("cases").alias("claims"),
            total("cases", has_peers).alias("compared_claims"),
            *compare_to_peers("days", total("days", has_peers)),
            *compare_to_peers("cost", sum_cost("cost", has_peers)),
        )
    )
