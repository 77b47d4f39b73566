"""Predict claim line rejections with a model trained on earlier releases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    get,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    when,
)

from claimloom.functions.values import as_flag
from claimloom.models.learning import fit_logistic_regression
from claimloom.operators.records import deduplicate_raw_records
from claimloom.operators.settlement import is_accepted
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import distinct_values, materialize
from claimloom.schema.layouts import MAIN_CLAIMS

# Each value of these columns is encoded as its rejection rate in the training releases.
TARGET_ENCODED_COLUMNS = ("provider_id", "recipient_id", "billing_codes")
FOLDS = 5
PRIOR_ROWS = 30
LATE_FILING_DAYS = (90, 180, 365)


def _line_features() -> dict[str, Column]:
    delay = datediff("adjudicated_dt", "service_from_dt")
    numeric_features = {"delay": delay, "charge": col("provider_charge_amt")}
    binary_features = {
        "approval_denied": col("prior_approval_cd") == "D",
        "is_inpatient": col("record_id_cd") == "I",
        "ends_before_start": col("service_thru_dt") < col("service_from_dt"),
        "delay_unknown": delay.isNull(),
        **{
            f"no_{name}": col(name) == ""
            for name in ("provider_npi", "payee_id", "provider_taxonomy")
        },
        **{f"later_than_{days}": delay > days for days in LATE_FILING_DAYS},
    }
    return {
        **{
            name: log1p(greatest(value, lit(0)))
            for name, value in numeric_features.items()
        },
        **{name: as_flag(condition) for name, condition in binary_features.items()},
    }


def _with_rejection_rate(
    df: DataFrame, claim_lines: DataFrame, column: str, base_rate: float
) -> DataFrame:
    """Add the target encoding of ``column``: the log of its rejection rate, smoothed towards the base rate.

    Training rows use out-of-fold counts to prevent target leakage.
    """
    count_aggs = [
        array(
            *(count_if((col("fold") == fold) & condition) for fold in range(FOLDS))
        ).alias(name)
        for name, condition in {
            "seen": lit(True),
            "rejected": col("label") == 1,
        }.items()
    ]
    fold_counts = materialize(
        claim_lines.dropna(subset="fold").groupBy(column).agg(*count_aggs)
    )

    def count_out_of_fold(name: str) -> Column:
        total_count = sum((col(name)[fold] for fold in range(FOLDS)), lit(0))
        return coalesce(total_count - coalesce(get(name, "fold"), lit(0)), lit(0))

    rate = (count_out_of_fold("rejected") + PRIOR_ROWS * base_rate) / (
        count_out_of_fold("seen") + PRIOR_ROWS
    )
    joined = SkewAwareJoin([column], claim_lines, fold_counts.count()).join(
        df, fold_counts, "pk", "left"
    )
    return joined.select(*df.columns, log(rate).alias(f"{column}_rate"))


def score_rejections(headers: DataFrame, scored_releases: int = 6) -> DataFrame:
    """Return the rejection ``probability`` and true ``label`` of each claim line in the latest releases.

    The model and all rates are fitted on the earlier releases only. Resent records are deduplicated.
    """
    latest_releases = distinct_values(headers, "release_num")[-scored_releases:]
    features = _line_features()
    code_cols = [
        "record_id_cd",
        "catg_of_service_cd",
        "data_type_cd",
        "document_cd",
        "prior_approval_cd",
    ]
    claim_lines = materialize(
        deduplicate_raw_records(headers, MAIN_CLAIMS)
        .withColumns(
            {
                **features,
                "billing_codes": concat_ws("|", *code_cols),
                "label": as_flag(~is_accepted()),
            }
        )
        .withColumn(
            "fold",
            when(
                ~col("release_num").isin(latest_releases),
                pmod(F.hash("pk"), lit(FOLDS)),
            ),
        )
        .select(
            "pk", "release_num", "label", "fold", *TARGET_ENCODED_COLUMNS, *features
        )
    )
    train_count, rejected_count = (
        claim_lines.dropna(subset="fold")
        .agg(count("*"), count_if(col("label") == 1))
        .first()
    )
    encoded = claim_lines
    for column in TARGET_ENCODED_COLUMNS:
        encoded = _with_rejection_rate(
            encoded, claim_lines, column, (rejected_count + 1) / (train_count + 2)
        )
    encoded = materialize(encoded.drop(*TARGET_ENCODED_COLUMNS))

    feature_cols = [*features, *(f"{column}_rate" for column in TARGET_ENCODED_COLUMNS)]
    probability = fit_logistic_regression(
        encoded.dropna(subset="fold"), feature_cols, PRIOR_ROWS
    )
    return encoded.filter(col("fold").isNull()).select(
        "pk", "release_num", "label", probability.alias("probability")
    )
