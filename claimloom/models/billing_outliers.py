"""Rank providers by how far their billing deviates from that of their peers, to identify audit candidates.

Peers are the other providers of the same type. Three signals are measured against them:

* price: how much more, on a log scale, a provider is paid than its peers for the same services;
* mix: how far its distribution of service categories is from theirs;
* volume: how many more claims it bills for a typical patient, on a log scale.

Small providers have high sampling variance, so each signal is divided by its expected standard deviation. This
combines the sampling variance at the provider's size with the between-provider variance estimated from all providers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    greatest,
    lit,
    log,
    nullif,
    regr_avgx,
    regr_r2,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from claimloom.functions.money import sum_cost
from claimloom.operators.ordering import with_row_numbers
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import materialize

PROVIDER_KEY = ["provider_type_cd", "provider_id"]
SIGNALS = ("price", "mix", "volume")
# Prevents zero variance when all peers have the same value for a signal.
MIN_VARIANCE = 1e-4


def _with_peer_totals(
    df: DataFrame, key_cols: list[str], sum_cols: list[str]
) -> DataFrame:
    """Add ``peer_<name>`` for each of ``sum_cols``: its sum over all other rows with the same key."""
    df = materialize(df)
    totals = df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(f"peer_{name}") for name in sum_cols)
    )
    joined = SkewAwareJoin(key_cols, df, totals.count()).join(df, totals, "provider_id")
    return joined.withColumns(
        {f"peer_{name}": col(f"peer_{name}") - col(name) for name in sum_cols}
    )


def _compute_price_and_mix(services: DataFrame) -> DataFrame:
    """Compute each provider's mean excess log price, its sampling variance, and the service mix overlap with peers."""
    with_peers = _with_peer_totals(
        services,
        ["provider_type_cd", "service"],
        ["claims", "priced", "logs", "squares"],
    )
    peer_mean = when(col("peer_priced") > 1, col("peer_logs") / col("peer_priced"))
    peer_var = greatest(
        try_divide("peer_squares", "peer_priced") - peer_mean**2, lit(MIN_VARIANCE)
    )
    priced = when(peer_mean.isNotNull(), col("priced"))
    return with_peers.groupBy(*PROVIDER_KEY).agg(
        try_divide(F.sum(col("logs") - priced * peer_mean), F.sum(priced)).alias(
            "price"
        ),
        try_divide(
            F.sum(priced * peer_var * (1 + try_divide(priced, "peer_priced"))),
            F.sum(priced) ** 2,
        ).alias("price_noise"),
        F.sum(sqrt(col("claims").cast("double") * col("peer_claims"))).alias("overlap"),
    )


def compute_provider_signals(categorized_claims: DataFrame) -> DataFrame:
    """Compute size metrics, signals and their sampling variances per provider and provider type."""
    service = coalesce("category3", lit("UNCATEGORIZED")).alias("service")
    with_provider = categorized_claims.filter(col("provider_id") != "")
    claims = materialize(
        with_provider.select(
            *PROVIDER_KEY, "recipient_id", service, "adjusted_price_amt"
        )
    )
    log_price = log(col("adjusted_price_amt").cast("double"))
    services = claims.groupBy(*PROVIDER_KEY, "service").agg(
        count("*").alias("claims"),
        count(log_price).alias("priced"),
        coalesce(F.sum(log_price), lit(0.0)).alias("logs"),
        coalesce(F.sum(log_price**2), lit(0.0)).alias("squares"),
    )
    # Average log counts so that one patient with very many claims, such as a placeholder id, cannot dominate volume.
    per_patient = claims.groupBy(*PROVIDER_KEY, "recipient_id").agg(
        count("*").alias("claims"), sum_cost().alias("cost")
    )
    volumes = per_patient.groupBy(*PROVIDER_KEY).agg(
        lit(1).alias("providers"),
        F.sum("claims").alias("claims"),
        count("*").alias("patients"),
        F.sum(log("claims")).alias("log_claims"),
        sum_cost("cost").alias("cost"),
    )
    provider_claims = col("claims").cast("double")
    peer_claims = nullif("peer_claims", lit(0))
    return (
        _with_peer_totals(
            volumes,
            ["provider_type_cd"],
            ["providers", "claims", "patients", "log_claims"],
        )
        .join(_compute_price_and_mix(services), PROVIDER_KEY)
        .withColumns(
            {
                "mix": sqrt(
                    F.abs(1 - col("overlap") / sqrt(provider_claims * peer_claims))
                ),
                "mix_noise": 1 / (4 * provider_claims) + 1 / (4 * peer_claims),
                "volume": col("log_claims") / col("patients")
                - try_divide("peer_log_claims", "peer_patients"),
                "volume_noise": 1 / col("patients")
                + try_divide(lit(1), "peer_patients"),
            }
        )
    )


def _standardize_signals(signals: DataFrame) -> dict[str, Column]:
    """Each signal in standard deviations above what is usual for a provider of that size; 0 without peers.

    A small sample looks unlike any mix and sees few patients twice, so the usual level of those two signals
    is a line fitted over the provider's size.
    """
    log_sizes = {"price": lit(0.0), "mix": log("claims"), "volume": log("patients")}
    regression_aggs = [
        struct(
            avg(name),
            regr_avgx(name, log_size),
            regr_slope(name, log_size),
            var_pop(name),
            regr_r2(name, log_size),
            avg(f"{name}_noise"),
        )
        for name, log_size in log_sizes.items()
    ]
    z_scores = {}
    for (name, log_size), stats in zip(
        log_sizes.items(), signals.agg(*regression_aggs).first()
    ):
        mean, mean_log_size, slope, variance, r2, sampling_var = (
            round(value or 0.0, 9) for value in stats
        )
        between_provider_var = max(
            variance * (1 - r2) - sampling_var, variance * (1 - r2) / 4, MIN_VARIANCE
        )
        residual = col(name) - (mean + slope * (log_size - mean_log_size))
        stddev = sqrt(between_provider_var + col(f"{name}_noise"))
        z_scores[f"{name}_z"] = F.round(coalesce(residual / stddev, lit(0.0)), 6)
    return z_scores


def rank_provider_outliers(categorized_claims: DataFrame) -> DataFrame:
    """Rank all providers by a ``score`` that combines their z-scores, with one row per provider and provider type.

    Only positive z-scores contribute. ``main_signal`` names the largest, and is null if none is positive.
    """
    signals = materialize(compute_provider_signals(categorized_claims))
    clipped_z = {name: greatest(f"{name}_z", lit(0.0)) for name in SIGNALS}
    top_signal = greatest(
        *(
            struct(z.alias("z"), lit(name).alias("signal"))
            for name, z in clipped_z.items()
        )
    )
    scored = signals.withColumns(_standardize_signals(signals)).select(
        "provider_id",
        "provider_type_cd",
        col("peer_providers").alias("peers"),
        "claims",
        "patients",
        "cost",
        F.round(exp("price"), 6).alias("price_ratio"),
        F.round("mix", 6).alias("mix_distance"),
        F.round(exp("volume"), 6).alias("volume_ratio"),
        *(f"{name}_z" for name in SIGNALS),
        sqrt(sum(z**2 for z in clipped_z.values())).alias("score"),
        when(top_signal["z"] > 0, top_signal["signal"]).alias("main_signal"),
    )
    ranked = with_row_numbers(
        scored, [desc("score"), "provider_id", "provider_type_cd"]
    )
    return ranked.select(col("position").alias("review_rank"), *scored.columns)
