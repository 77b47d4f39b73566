"""Tests for unpacking password-protected archives."""

import zipfile
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from claimloom.jobs.unpack import unpack_releases, read_unpacked_lines
from claimloom.schema.layouts import EXPECTED_FEEDS
from claimloom.sources.archives import ArchiveError
from tests.support.results import values

# Dummy password for these tests, not a real credential.
PASSWORD = "open-sesame"


def encrypt_zipcrypto(data: bytes) -> bytes:
    """Encrypt data with the legacy ZipCrypto cipher, which the standard library can only decrypt."""
    keys = [0x12345678, 0x23456789, 0x34567890]

    def update_crc32(key: int, byte: int) -> int:
        return zlib.crc32(bytes([byte]), key ^ 0xFFFFFFFF) ^ 0xFFFFFFFF

    output = bytearray()
    for byte in PASSWORD.encode() + bytes(11) + bytes([zlib.crc32(data) >> 24]) + data:
        mask = keys[2] | 2
        output.append(byte ^ (mask * (mask ^ 1) >> 8) % 256)
        keys[0] = update_crc32(keys[0], byte)
        keys[1] = ((keys[1] + keys[0] % 256) * 134775813 + 1) % 2**32
        keys[2] = update_crc32(keys[2], keys[1] >> 24)
    return bytes(output[len(PASSWORD) :])


def write_archive(path: Path, members: dict[str, bytes]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, encrypt_zipcrypto(data))
            entry = archive.getinfo(name)
            entry.flag_bits, entry.CRC, entry.file_size = 1, zlib.crc32(data), len(data)
    return str(path.parent)


def test_extracts_feed_files_and_skips_them_on_rerun(spark, tmp_path, caplog):
    all_feeds = {f"{feed}.out": b"caf\xe9 \n\n" for feed in EXPECTED_FEEDS}
    folders = {
        1: write_archive(tmp_path / "in/1/jan_m.zip", all_feeds),
        2: write_archive(
            tmp_path / "in/2/feb_m.zip",
            {"nips.out": b"one\n", "readme.txt": b"ignored\n"},
        ),
        3: write_archive(tmp_path / "in/3/other.zip", all_feeds),
    }
    first = unpack_releases(spark, folders, str(tmp_path / "out"), "_m.zip", PASSWORD)
    assert [(r.outcome, len(r.missing_feeds)) for r in first] == [
        ("unpacked", 0),
        ("unpacked", 12),
        ("no archive", 13),
    ]
    lines_df = read_unpacked_lines(spark, first).filter("feed = 'nips'")
    expected = [(1, 1, "café ", True), (1, 2, "", True), (2, 1, "one", False)]
    assert (
        values(lines_df, "release_num", "line_no", "line_text", "complete") == expected
    )
    assert "Release 2 lacks" in caplog.text
    assert PASSWORD not in caplog.text

    rerun = unpack_releases(
        spark, folders, str(tmp_path / "out"), "_m.zip", "not needed any more"
    )
    assert [release.outcome for release in rerun] == [
        "skipped",
        "skipped",
        "no archive",
    ]
    assert [release.files for release in rerun] == [release.files for release in first]


def test_failed_unpack_leaves_no_partial_files_and_can_be_retried(spark, tmp_path):
    folders = {1: write_archive(tmp_path / "in/1/a.zip", {"CLAIMS.TXT": b"line\n"})}
    member_to_feed = {"CLAIMS.TXT": "main_claims"}
    with pytest.raises(PythonException, match="Bad password") as exc_info:
        unpack_releases(
            spark,
            folders,
            str(tmp_path / "out"),
            ".zip",
            "a wrong guess",
            member_to_feed,
        )
    assert "a wrong guess" not in str(exc_info.value)
    assert not list((tmp_path / "out/1").iterdir())

    unpack_releases(
        spark, folders, str(tmp_path / "out"), ".zip", PASSWORD, member_to_feed
    )
    assert (tmp_path / "out/1/main_claims").read_bytes() == b"line\n"


def test_rejects_folder_with_multiple_archives(spark, tmp_path):
    write_archive(tmp_path / "in/1/a.zip", {})
    with pytest.raises(ArchiveError, match="a.zip, b.zip"):
        unpack_releases(
            spark,
            {1: write_archive(tmp_path / "in/1/b.zip", {})},
            str(tmp_path / "out"),
            ".zip",
            PASSWORD,
        )
    assert not (tmp_path / "out").exists()
