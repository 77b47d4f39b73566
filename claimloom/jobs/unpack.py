"""Unpack each release's archive into feed files."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimloom.filesystem import HadoopFileSystem
from claimloom.schema.layouts import EXPECTED_FEEDS
from claimloom.sources.archives import DEFAULT_MEMBERS, extract_members, find_archive
from claimloom.sources.feeds import FeedFile, find_feed_files, read_numbered_lines

log = logging.getLogger(__name__)

UNPACKED_MARKER = "_UNPACKED"


class UnpackedRelease(NamedTuple):
    """A release's feed files and outcome: ``unpacked``, ``skipped`` (already unpacked) or ``no archive``."""

    release_num: int
    outcome: str
    files: list[FeedFile]

    @property
    def missing_feeds(self) -> list[str]:
        """The expected feeds that are missing from the release."""
        return sorted(set(EXPECTED_FEEDS) - {file.feed for file in self.files})


def unpack_releases(
    spark: SparkSession,
    release_dirs: Mapping[int, str],
    delivery_dir: str,
    suffix: str,
    password: str,
    members: Mapping[str, str] = DEFAULT_MEMBERS,
) -> list[UnpackedRelease]:
    """Unpack the archive in each release directory to ``<delivery_dir>/<release>/<feed>``, in parallel.

    The archive is the file whose name ends in ``suffix``; multiple matches raise an error before anything
    is written. ``members`` maps archive member names to feeds, and other members are ignored. A marker file is
    written once a release is fully extracted, so later runs skip it.
    """
    fs = HadoopFileSystem(spark)
    targets = {
        release: fs.qualify(f"{delivery_dir}/{release}") for release in release_dirs
    }
    pending = [
        release
        for release, target in targets.items()
        if not fs.exists(f"{target}/{UNPACKED_MARKER}")
    ]
    archives = {
        release: find_archive(spark, release_dirs[release], suffix)
        for release in pending
    }
    target_by_archive = {
        archive: targets[release] for release, archive in archives.items() if archive
    }

    extract_members(spark, target_by_archive, password, members)
    for archive, target in target_by_archive.items():
        fs.create_text(f"{target}/{UNPACKED_MARKER}", f"{archive}\n")

    outcomes = {
        release: "unpacked" if archive else "no archive"
        for release, archive in archives.items()
    }
    feed_files = [
        file for file in find_feed_files(spark, targets) if file.feed in EXPECTED_FEEDS
    ]
    results = [
        UnpackedRelease(
            release,
            outcomes.get(release, "skipped"),
            [f for f in feed_files if f.release_num == release],
        )
        for release in targets
    ]
    for result in results:
        if result.missing_feeds:
            log.warning(
                "Release %d lacks the feeds %s.",
                result.release_num,
                ", ".join(result.missing_feeds),
            )
    return results


def read_unpacked_lines(
    spark: SparkSession, releases: Sequence[UnpackedRelease]
) -> DataFrame:
    """Read the releases' feed files as numbered lines, with a ``complete`` flag set if the release has every feed."""
    complete_releases = [
        release.release_num for release in releases if not release.missing_feeds
    ]
    lines = read_numbered_lines(
        spark, [file for release in releases for file in release.files]
    )
    return lines.withColumn("complete", col("release_num").isin(complete_releases))
