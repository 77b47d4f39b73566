"""Discover fixed-width feed files and read their lines in order.

A delivery directory has one subdirectory per release, named by release number, with one file per feed. A
large feed may instead be a directory of part files, ordered by name. Both levels also accept Hive-style
partition names, such as ``release_num=25/feed=diagnosis``.
"""

from codecs import BOM_UTF8
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    monotonically_increasing_id,
    struct,
    when,
)

from claimloom.filesystem import FileEntry, HadoopFileSystem
from claimloom.functions.frames import create_literal_df, create_empty_df, union_all
from claimloom.operators.ordering import number_sorted_rows
from claimloom.operators.skew import SkewAwareJoin

# A single-byte encoding keeps field positions correct even when a name contains non-ASCII bytes.
FEED_ENCODING = "ISO-8859-1"
_LINE_SCHEMA = "line_id struct<part:int,split:bigint,ordinal:bigint>, release_num bigint, feed string, line_text string"


class FeedFile(NamedTuple):
    """A single file or part file of a feed in a release."""

    release_num: int
    feed: str
    uri: str


def release_folders(
    spark: SparkSession, delivery_dir: str, releases: Iterable[int] | None = None
) -> dict[int, str]:
    """Map release numbers to their directories, optionally limited to ``releases``, which must all exist."""
    fs = HadoopFileSystem(spark)
    if not fs.exists(delivery_dir):
        raise FileNotFoundError(f"{delivery_dir} does not exist.")
    subdirs = {
        entry.name.removeprefix("release_num="): entry
        for entry in fs.entries(delivery_dir)
        if entry.is_folder
    }
    release_dirs = {
        int(name): entry.uri
        for name, entry in subdirs.items()
        if name.removeprefix("-").isdecimal()
    }
    selected = sorted(release_dirs if releases is None else releases)
    if missing := [release for release in selected if release not in release_dirs]:
        raise FileNotFoundError(f"{delivery_dir} has no folder for releases {missing}.")
    return {release: release_dirs[release] for release in selected}


def find_feed_files(
    spark: SparkSession,
    release_dirs: Mapping[int, str],
    feed_names: Mapping[str, str] | None = None,
) -> list[FeedFile]:
    """List the files in each release directory, including unexpected feeds. Hidden files are skipped.

    ``feed_names`` maps file names to feed names where the two differ.
    """
    fs, feed_names = HadoopFileSystem(spark), feed_names or {}

    def list_visible_entries(path: str) -> list[FileEntry]:
        return [
            entry for entry in fs.entries(path) if not entry.name.startswith((".", "_"))
        ]

    return [
        FeedFile(
            release,
            feed_names.get(name := feed.name.removeprefix("feed="), name),
            part.uri,
        )
        for release, release_dir in release_dirs.items()
        for feed in list_visible_entries(release_dir)
        for part in (list_visible_entries(feed.uri) if feed.is_folder else [feed])
        if not part.is_folder
    ]


def read_lines(spark: SparkSession, files: Sequence[FeedFile]) -> DataFrame:
    """Read each line's ``line_id``, ``release_num``, ``feed`` and ``line_text`` in a single splittable scan.

    ``line_id`` is a sort key for a feed's original line order, computed without a shuffle or a second pass. It
    consists of the file index, the byte offset of the split, and an ordinal that increases within the split.
    """
    if not files:
        return create_empty_df(spark, _LINE_SCHEMA)
    fs = HadoopFileSystem(spark)
    file_metadata = [
        {"url": fs.as_url(file.uri), "part": part, **file._asdict()}
        for part, file in enumerate(files)
    ]
    metadata_df = create_literal_df(
        spark, file_metadata, "url string, part int, release_num bigint, feed string"
    )
    bom_uris = {file.uri for file in files if fs.starts_with(file.uri, BOM_UTF8)}
    non_bom_uris = [file.uri for file in files if file.uri not in bom_uris]
    scans = [_restore_bom(_scan(spark, [uri])) for uri in bom_uris] + (
        [_scan(spark, non_bom_uris)] if non_bom_uris else []
    )
    lines_df = union_all(scans)
    joined_df = SkewAwareJoin(["url"], lines_df, len(files)).join(
        lines_df, metadata_df, "split"
    )
    return joined_df.select(
        struct("part", "split", "ordinal").alias("line_id"),
        "release_num",
        "feed",
        "line_text",
    )


def _scan(spark: SparkSession, uris: list[str]) -> DataFrame:
    return spark.read.text(uris).select(
        col("_metadata.file_path").alias("url"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("ordinal"),
        decode(col("value").cast("binary"), FEED_ENCODING).alias("line_text"),
    )


def _restore_bom(lines_df: DataFrame) -> DataFrame:
    """Restore a file's first three bytes, which the text reader strips if they match the UTF-8 byte-order mark.

    The file is scanned separately, so its first line starts a partition and the low 33 bits of its ordinal are 0.
    """
    is_first_line = (col("split") == 0) & (col("ordinal") % (1 << 33) == 0)
    bom_prefix = when(is_first_line, BOM_UTF8.decode(FEED_ENCODING)).otherwise("")
    return lines_df.withColumn("line_text", concat(bom_prefix, "line_text"))


def read_numbered_lines(spark: SparkSession, files: Sequence[FeedFile]) -> DataFrame:
    """Read the files' lines with a 1-based ``line_no`` within each release and feed."""
    split_key = struct("line_id.part", "line_id.split")
    numbered_df = number_sorted_rows(
        read_lines(spark, files), split_key, group=["release_num", "feed"]
    )
    return numbered_df.select(
        "release_num", "feed", col("position").alias("line_no"), "line_text"
    )
