"""Quarantine invalid feed lines for the sender to review."""

from pyspark.sql import DataFrame

from claimloom.functions.frames import repartition_for_write
from claimloom.reports.feeds import find_invalid_lines


def quarantine_invalid_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Write invalid lines unchanged, with their failure reasons, to a new folder and return them.

    The output is partitioned by release and feed. Failing validation does not prevent a line from being loaded.
    """
    invalid_lines = find_invalid_lines(lines)
    repartition_for_write(invalid_lines, "release_num", "feed").write.partitionBy(
        "release_num", "feed"
    ).parquet(output_path)
    return (
        lines.sparkSession.read.schema(invalid_lines.schema)
        .parquet(output_path)
        .select(*invalid_lines.columns)
    )
