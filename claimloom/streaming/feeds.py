"""Streaming ingestion of feed lines as releases arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimloom.functions.frames import union_all
from claimloom.functions.money import total
from claimloom.jobs.load import Delivery, append_new_records, create_raw_tables
from claimloom.runtime import distinct_values, materialize, run_concurrently
from claimloom.schema.catalog import Table, raw_table
from claimloom.schema.layouts import LAYOUTS, Layout
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.runner import start_job

LINE_COUNTS = Table("streamed_line_counts")


def start_feed_load(
    lines: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends new records to the twelve raw tables, using the same rules as the batch load.

    Records are deduplicated against the raw tables, so a resend is ignored no matter how late it arrives, even
    if the original came from a batch load. For claims, only the months present in the micro-batch are scanned.
    Releases are expected in ascending order.
    """
    spark = warehouse.spark
    with warehouse.publishing():
        warehouse.create(
            LINE_COUNTS,
            StructType.fromDDL("release_num bigint, feed string, lines_read bigint"),
        )
        create_raw_tables(warehouse)

    def load_feed(layout: Layout, staged_df: DataFrame) -> None:
        append_new_records(warehouse, layout, Delivery.parse(staged_df, layout))

    def load_batch(batch_df: DataFrame) -> None:
        # Sort by feed so that each feed's scan can skip the Parquet pages of other feeds.
        staged_df = materialize(batch_df.sortWithinPartitions("feed"), spark)
        line_counts = staged_df.groupBy("release_num", "feed").agg(
            count("*").alias("lines_read")
        )
        feeds = distinct_values(warehouse.append(LINE_COUNTS, line_counts), "feed")
        layouts = [layout for layout in LAYOUTS if layout.feed in feeds]
        run_concurrently(
            spark, *(partial(load_feed, layout, staged_df) for layout in layouts)
        )

    known_feed_lines = lines.filter(
        col("feed").isin([layout.feed for layout in LAYOUTS])
    )
    return start_job(
        "feed_load", known_feed_lines, warehouse, load_batch, trigger_interval
    )


def feed_load_counts(warehouse: Warehouse) -> DataFrame:
    """Count the lines read by the stream and the rows in the raw table, per release and feed."""
    raw_dfs = [
        warehouse.read(raw_table(layout)).selectExpr(
            "release_num", f"'{layout.feed}' AS feed", "1 AS stored_rows"
        )
        for layout in LAYOUTS
    ]
    return (
        union_all([warehouse.read(LINE_COUNTS), *raw_dfs])
        .groupBy("release_num", "feed")
        .agg(
            total("lines_read").alias("lines_read"),
            total("stored_rows").alias("stored_rows"),
        )
    )
