"""Risk tiers based on a patient's emergency (ED) and inpatient (IP) days in the year before an anchor date.

Claims are first aggregated to one event per patient and day, so downstream steps see at most one row per
patient and calendar day regardless of claim volume.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    struct,
    transform,
    when,
)

from claimloom.functions.dates import LOOKBACK_MONTHS, lookback_start
from claimloom.functions.frames import repartition_for_fanout
from claimloom.functions.values import nested_literal
from claimloom.schema.releases import Release

CURRENT = "Current"
# Maps each anchor to its roster date column. The Current anchor uses the release date instead.
ROSTER_ANCHORS = {
    "Engagement": "engagement_date",
    "Enrollment": "initial_enrollment_date",
    "Randomization": "randomization_date",
    "Program": "program_date",
}
TIER_COLUMNS = {
    anchor: f"{anchor.lower()}_risk" for anchor in (CURRENT, *ROSTER_ANCHORS)
}
DAY_COUNT_COLUMNS = {"ED": "ed_days", "IP": "ip_days"}
MAX_MEDIUM_ED_DAYS = 3
MAX_MEDIUM_IP_DAYS = 1


def event_type() -> Column:
    """Return IP for any inpatient claim, ED for an outpatient facility claim for emergency care, otherwise null."""
    category = col("category1")
    return when(category == "INPATIENT", "IP").when(
        (category == "OUTPATIENT") & (col("report_category") == "ED"), "ED"
    )


def highest_priority_event() -> Column:
    """Return an aggregate that picks one event from categorized claims: IP over ED, then lowest pk; null if none."""
    type_expr = event_type()
    return F.min(
        when(
            type_expr.isNotNull(),
            struct(
                type_expr == "ED",
                "pk",
                type_expr.alias("event_type"),
                "service_thru_dt",
            ),
        )
    )


def get_acute_events(claims: DataFrame) -> DataFrame:
    """Return one ED or IP event per patient and day from categorized claims that have a service date."""
    return (
        claims.filter(event_type().isNotNull() & col("service_from_dt").isNotNull())
        .groupBy("recipient_id", "service_from_dt")
        .agg(highest_priority_event().alias("event"))
        .select(
            "recipient_id",
            "service_from_dt",
            "event.event_type",
            "event.pk",
            "event.service_thru_dt",
        )
    )


def risk_tier(utilization: Column | None = None, high_wins: bool = False) -> Column:
    """Return Low, Medium or High from the ``ed_days`` and ``ip_days`` of the row or of the ``utilization`` struct.

    Null counts give a null tier. A patient with one Medium and one High count is Medium unless ``high_wins`` is set.
    """
    ed_days, ip_days = (
        col(name) if utilization is None else utilization[name]
        for name in DAY_COUNT_COLUMNS.values()
    )
    medium = when(
        ed_days.between(1, MAX_MEDIUM_ED_DAYS) | ip_days.between(1, MAX_MEDIUM_IP_DAYS),
        "Medium",
    )
    high = when((ed_days > MAX_MEDIUM_ED_DAYS) | (ip_days > MAX_MEDIUM_IP_DAYS), "High")
    return coalesce(
        *((high, medium) if high_wins else (medium, high)),
        when(ed_days + ip_days == 0, "Low"),
    )


def count_acute_days(condition: Column | None = None) -> list[Column]:
    """Return aggregates that count ``ed_days`` and ``ip_days`` over the acute events matching ``condition``."""
    type_expr = (
        col("event_type") if condition is None else when(condition, col("event_type"))
    )
    return [
        count_if(type_expr == type_name).cast("int").alias(column)
        for type_name, column in DAY_COUNT_COLUMNS.items()
    ]


def _anchor_dates(roster: DataFrame, release: Release) -> DataFrame:
    dates = (col(column).alias(anchor) for anchor, column in ROSTER_ANCHORS.items())
    return roster.select("recipient_id", release.date_column.alias(CURRENT), *dates)


def get_patient_anchors(roster: DataFrame, release: Release) -> DataFrame:
    """Unpivot each roster patient's five anchor dates into ``anchor`` and ``anchor_date``, dropping nulls."""
    return (
        _anchor_dates(roster, release)
        .unpivot("recipient_id", None, "anchor", "anchor_date")
        .dropna()
    )


def join_lookback_events(
    anchors: DataFrame,
    events: DataFrame,
    how: str = "inner",
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Add ``window_start`` to each anchor and join the patient's events from that date through ``anchor_date``."""
    windows = anchors.withColumn(
        "window_start", lookback_start(col("anchor_date"), months)
    )
    in_window = col("service_from_dt").between(col("window_start"), col("anchor_date"))
    events = events.withColumnRenamed("recipient_id", "patient")
    return windows.join(
        events, (col("recipient_id") == col("patient")) & in_window, how
    ).drop("patient")


def count_utilization(
    anchors: DataFrame, events: DataFrame, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Return each anchor with its ``window_start`` and the ``ed_days`` and ``ip_days`` in its lookback window."""
    event_days = events.select("recipient_id", "service_from_dt", "event_type")
    return (
        join_lookback_events(anchors, event_days, "left", months)
        .groupBy(*anchors.columns, "window_start")
        .agg(*count_acute_days())
    )


def risk_profile(
    roster: DataFrame, events: DataFrame, release: Release, high_wins: bool = False
) -> DataFrame:
    """Compute each roster patient's five tiers in one join and aggregation. A null anchor date gives a null tier."""
    indexed_columns = enumerate(TIER_COLUMNS.items())
    tier_exprs = (
        f"if({anchor} IS NULL, NULL, tiers[{i}]) AS {name}"
        for i, (anchor, name) in indexed_columns
    )
    return (
        _anchor_dates(roster, release)
        .join(events, "recipient_id", "left")
        .groupBy("recipient_id", *TIER_COLUMNS)
        .agg(_risk_tiers(_lookback_utilization(TIER_COLUMNS), high_wins).alias("tiers"))
        .withColumn("release_num", release.number_column)
        .selectExpr("recipient_id", "release_num", *tier_exprs)
    )


def count_utilization_by_release(
    roster: DataFrame, events: DataFrame, releases: Sequence[Release]
) -> DataFrame:
    """Return each roster patient with a ``use`` array of ED and IP day counts as of each release date.

    Each patient is still a single row during the shuffle, regardless of the number of releases.
    """
    utilization = _lookback_utilization(
        f"DATE '{release.date}'" for release in releases
    )
    return (
        roster.join(events, "recipient_id", "left")
        .groupBy("recipient_id")
        .agg(utilization.alias("use"))
    )


def build_risk_history(
    utilization: DataFrame, releases: Sequence[Release], high_wins: bool = False
) -> DataFrame:
    """Explode :func:`count_utilization_by_release` output to one row per patient and release, adding ``risk_tier``."""
    release_dates = [
        {"release_num": release.number, "release_date": release.date}
        for release in releases
    ]
    calendar = nested_literal(
        release_dates, "array<struct<release_num:bigint,release_date:date>>"
    )
    return (
        repartition_for_fanout(utilization, "recipient_id")
        .select(
            "recipient_id", inline(arrays_zip(calendar, "use")).alias("release", "use")
        )
        .select(
            "recipient_id",
            "release.*",
            "use.*",
            risk_tier(col("use"), high_wins).alias("risk_tier"),
        )
    )


def compute_tiers_by_release(
    utilization: DataFrame, high_wins: bool = False
) -> DataFrame:
    """Compute each patient's ``tiers`` array from the output of :func:`count_utilization_by_release`."""
    return repartition_for_fanout(utilization, "recipient_id").select(
        "recipient_id", _risk_tiers(col("use"), high_wins).alias("tiers")
    )


def build_wide_risk_history(
    utilization: DataFrame, releases: Sequence[Release], high_wins: bool = False
) -> DataFrame:
    """Return each patient with a ``risk_<number>`` column per release, from :func:`count_utilization_by_release`."""
    tier_exprs = (
        f"tiers[{i}] AS `risk_{release.number}`" for i, release in enumerate(releases)
    )
    return compute_tiers_by_release(utilization, high_wins).selectExpr(
        "recipient_id", *tier_exprs
    )


def _lookback_utilization(anchor_exprs: Iterable[str]) -> Column:
    """Return an aggregate that builds an array of ED and IP lookback day counts, one per SQL anchor expression."""

    def build_counts_sql(anchor: str) -> str:
        in_window = f"service_from_dt >= add_months({anchor}, -{LOOKBACK_MONTHS}) AND service_from_dt <= {anchor}"
        return ", ".join(
            f"count_if(event_type = '{type_name}' AND {in_window})"
            for type_name in DAY_COUNT_COLUMNS
        )

    structs_sql = ", ".join(
        f"struct({build_counts_sql(anchor)})" for anchor in anchor_exprs
    )
    return expr(f"array({structs_sql})").cast("array<struct<ed_days:int,ip_days:int>>")


def _risk_tiers(utilization: Column, high_wins: bool) -> Column:
    return transform(utilization, lambda counts: risk_tier(counts, high_wins))
