"""Diagnosis co-occurrence reports at the claim and patient level."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from claimloom.functions.frames import create_empty_df
from claimloom.functions.values import to_sorted_csv
from claimloom.operators.details import DetailTable
from claimloom.operators.lookups import CodeMaps
from claimloom.operators.similarity import find_similar_sets
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import distinct_values, materialize


def comorbidity_sets(
    diagnoses: DataFrame, min_patients: int = 5, support_denominator: int = 100
) -> DataFrame:
    """Find frequent itemsets of two or more chronic diagnosis groups.

    An itemset must occur in at least ``min_patients`` patients and at least ``1 / support_denominator`` of those
    with any chronic group. Baskets are deduplicated, so their size is bounded by the number of groups in the grouper.
    """
    chronic = diagnoses.filter(col("chronic_indicator") == 1).dropna(
        subset="ccs_category"
    )
    baskets = materialize(
        chronic.groupBy("recipient_id").agg(collect_set("ccs_category").alias("items"))
    )
    patient_count = baskets.count()
    min_count = max(min_patients, math.ceil(patient_count / support_denominator))
    if min_count > patient_count:
        itemsets = create_empty_df(
            diagnoses.sparkSession, "items array<string>, freq bigint"
        )
    else:
        # FPGrowth rounds its minimum count up, so subtract 0.5 to keep floating-point error from raising the threshold.
        parallelism = diagnoses.sparkSession.sparkContext.defaultParallelism
        itemsets = (
            FPGrowth(
                minSupport=(min_count - 0.5) / patient_count, numPartitions=parallelism
            )
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.filter(size("items") > 1).select(
        to_sorted_csv(col("items")).alias("group_set"),
        size("items").alias("set_size"),
        col("freq").alias("patients"),
        (col("freq") / patient_count).alias("support"),
    )


def frequent_pairs(
    diagnoses: DetailTable, support_denominator: int = 5000
) -> DataFrame:
    """Find diagnosis code pairs on at least ``1 / support_denominator`` of coded claims, with exact counts.

    A pair is at most as frequent as its rarer code, so infrequent codes are pruned first. The number of remaining
    codes depends on ``support_denominator`` and the mean codes per claim, not on data volume, which bounds the work
    per claim. Pairs are generated once per distinct code set and partially aggregated before the shuffle.
    """
    coded_rows = diagnoses.live().filter("diag_cd <> ''")
    codes = materialize(
        coded_rows.dropDuplicates([*diagnoses.key, "diag_cd"]).select("pk", "diag_cd")
    )
    row_count, claim_count = codes.agg(count("*"), count_distinct("pk")).first()
    min_count = max(math.ceil(claim_count / support_denominator), 1)
    frequent_codes = (
        codes.groupBy("diag_cd")
        .count()
        .filter(col("count") >= min_count)
        .select("diag_cd")
    )
    return (
        SkewAwareJoin(["diag_cd"], codes, lookup_rows=row_count // min_count)
        .join(codes, frequent_codes, "pk", "left_semi")
        .groupBy("pk")
        .agg(sort_array(collect_list("diag_cd")).alias("codes"))
        .filter(size("codes") > 1)
        .groupBy("codes")
        .count()
        .select("*", posexplode("codes").alias("index", "code_a"))
        .select(
            "code_a",
            explode(F.slice("codes", col("index") + 2, size("codes"))).alias("code_b"),
            "count",
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("claims_estimate"))
        .filter(col("claims_estimate") >= min_count)
        .withColumn("coded_claims", lit(claim_count).cast("bigint"))
    )


def similar_patients(
    roster: DataFrame, diagnoses: DataFrame, code_maps: CodeMaps, min_groups: int = 5
) -> DataFrame:
    """Match roster patients with at least ``min_groups`` diagnosis groups to another patient sharing half or more."""
    groups = distinct_values(code_maps.entries, "ccs_category")
    profiles = diagnoses.select("recipient_id", "ccs_category").dropna().distinct()
    roster_profiles = profiles.join(roster.select("recipient_id"), "recipient_id").toDF(
        "owner", "item"
    )
    return find_similar_sets(roster_profiles, groups, min_groups).toDF(
        "recipient_id", "match_id", "shared_groups", "similarity"
    )
