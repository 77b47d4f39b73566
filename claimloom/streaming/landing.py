"""Start streaming jobs by name on a landing directory with one subdirectory of Parquet files per table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimloom.schema.catalog import FEED_LINE_SCHEMA, FEED_LINES, raw_table
from claimloom.schema.layouts import (
    ADJUSTMENTS,
    DIAGNOSIS,
    MAIN_CLAIMS,
    REVENUE,
    Layout,
)
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import claims, feeds, patients
from claimloom.streaming.runner import read_parquet_stream, stream_settings
from claimloom.views import ClaimViews

# Maps each stream name to the function that reads its output table.
STREAM_RESULTS = {
    "feed-load": feeds.feed_load_counts,
    "claim-ledger": claims.read_ledger,
    "claim-assembly": claims.MATCHES.read,
    "weekly-volume": claims.read_weekly_volume,
    "cohort-registry": patients.read_registry,
    "current-risk": patients.CURRENT_RISK.read,
}


def start_stream(
    name: str,
    landing_dir: str,
    views: ClaimViews,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a stream listed in :data:`STREAM_RESULTS`. ``views`` provides its static tables.

    A stream opens one state store per shuffle partition in every micro-batch, and its partition count is fixed
    on the first run. ``partitions`` overrides the session setting, which is usually sized for batch jobs.
    """
    spark = warehouse.spark

    def read_stream(layout: Layout) -> DataFrame:
        return read_parquet_stream(
            spark,
            f"{landing_dir}/{raw_table(layout).name}",
            layout.schema,
            files_per_batch,
        )

    with stream_settings(
        spark, {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    ):
        match name:
            case "feed-load":
                lines = read_parquet_stream(
                    spark,
                    f"{landing_dir}/{FEED_LINES.name}",
                    FEED_LINE_SCHEMA,
                    files_per_batch,
                )
                return feeds.start_feed_load(lines, warehouse, trigger_interval)
            case "claim-ledger":
                return claims.start_ledger(
                    read_stream(MAIN_CLAIMS),
                    read_stream(ADJUSTMENTS),
                    warehouse,
                    trigger_interval,
                )
            case "claim-assembly":
                return claims.start_assembly(
                    read_stream(MAIN_CLAIMS),
                    read_stream(REVENUE),
                    warehouse,
                    trigger_interval,
                )
            case "weekly-volume":
                return claims.start_weekly_volume(
                    read_stream(MAIN_CLAIMS), warehouse, trigger_interval
                )
            case "cohort-registry":
                return patients.start_cohort_registry(
                    read_stream(DIAGNOSIS), views, warehouse, trigger_interval
                )
            case "current-risk":
                headers = read_stream(MAIN_CLAIMS)
                adjustments = read_stream(ADJUSTMENTS)
                return patients.start_current_risk(
                    headers,
                    adjustments,
                    views.tables,
                    views.release,
                    warehouse,
                    trigger_interval,
                )
    raise ValueError(f"Unknown stream {name}; choose from {', '.join(STREAM_RESULTS)}.")
