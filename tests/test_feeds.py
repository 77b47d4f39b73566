"""Reading feed files and parsing their fixed-width lines into typed records."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.functions.frames import create_literal_df
from claimloom.jobs.review import quarantine_invalid_lines
from claimloom.operators.intake import parse_lines
from claimloom.reports.feeds import find_invalid_lines
from claimloom.schema import layouts
from claimloom.schema.catalog import FEED_LINE_SCHEMA
from claimloom.schema.layouts import ADJUSTMENTS, PHARMACY
from claimloom.sources.feeds import (
    find_feed_files,
    read_numbered_lines,
    release_folders,
)
from claimloom.sources.tables import SourceTables
from tests.support.claim_set import format_fixed_width
from tests.support.results import values

LINE_COLUMNS = ("line_id", "release_num", "feed", "line_text")


def create_feed_lines_df(spark, feed, lines):
    rows = [
        dict(zip(LINE_COLUMNS, (line_id, 1, feed, line)))
        for line_id, line in enumerate(lines)
    ]
    return create_literal_df(spark, rows, FEED_LINE_SCHEMA)


def parse_and_collect(spark, layout, *lines):
    return sorted(
        parse_lines(create_feed_lines_df(spark, layout.feed, lines), layout).collect(),
        key=lambda row: row.line_id,
    )


def test_layouts_have_expected_field_counts_and_widths():
    assert {
        layout.feed: (len(layout.fields), layout.width) for layout in layouts.LAYOUTS
    } == {
        "adjustments": (7, 59),
        "compound_drugs": (8, 60),
        "diagnosis": (11, 51),
        "immunization": (4, 63),
        "institutional": (23, 106),
        "lead_tests": (8, 62),
        "main_claims": (22, 170),
        "nips": (13, 86),
        "pharmacy": (35, 274),
        "procedure": (15, 69),
        "recipient_flags": (2, 11),
        "revenue_codes": (23, 157),
    }


def test_layout_schemas_match_sample_tables(spark, sample_folder):
    for layout in layouts.CLAIM_LAYOUTS:
        stored_df = spark.read.parquet(
            f"{sample_folder('sf0.001')}/raw_{layout.feed}.parquet"
        )
        assert stored_df.schema.simpleString() == layout.schema.simpleString()


@pytest.mark.parametrize(
    "layout", layouts.CLAIM_LAYOUTS, ids=lambda layout: layout.feed
)
def test_resent_sample_lines_parse_to_stored_rows(spark, sample_folder, layout):
    tables = SourceTables(spark, sample_folder("sf0.1"))
    parsed_df = parse_lines(tables.feed_lines, layout)
    stored_df = tables.raw(layout)
    key_match_count, row_match_count = (
        parsed_df.select(*fields).intersect(stored_df.select(*fields)).count()
        for fields in (layout.record_key, layout.names)
    )
    assert row_match_count > key_match_count / 2


# One example line per feed, with pipes marking the field boundaries. Every value fills its field's full width.
_KEY = "DCN456789012345|01|N|PATIENT09|2016-12-01"
_DRUG_KEY = "DCN456789012345|01|PATIENT09|2016-12-01"
LITERAL_LINES = {
    "main_claims": f"{_KEY}|2016-06-01|2016-06-03|020|I|PROVIDER0012|030|D|CL|PAYEE00000000016|Y|NPI0000010"
    "|00001234.50|-0000020.00|MEDICARE10|TAXONOMY10|00009999.99|00000003.90",
    "pharmacy": f"{_DRUG_KEY}|2016-06-01|040|P|PROVIDER0012|060|D|RX|PAYEE00000000016|N|00002143380|030|000060.500|H2A"
    "|PRIMARYCARE1|NPI0000010|PRESCRIBER12|RXNUMBER0012|1|02|05|0|2016-05-30|PRESCRIBER NAME"
    "|A LABEL NAME OF THIRTY LETTERS|12345|500 MG/5ML|G|654321|00000012.00|00000011.00|00000002.00",
    "adjustments": f"{_DRUG_KEY}|00000080.00|-0000020.00|Y",
    "diagnosis": f"{_KEY}|J4520XXA|Y|N|B|U|10",
    "institutional": f"{_KEY}|1|07|3|141|D|2016-06-01|2016-06-03|01|DRG0007|111|2A|APL05|V30|2|001|00003|R0602XXX|10",
    "nips": f"{_KEY}|11|REFERRER0012|HOM|HOS|002.500|000003.000|NPI0000010|01",
    "procedure": f"{_KEY}|0DTJ4ZZX|P|2016-06-02|Y|25|59|LT|RT|10|01",
    "revenue_codes": f"{_KEY}|0450|HCPCS008|25|59|LT|RT|NDC00000001|0000001.500|NDC00000002|0000002.500|NDC00000003"
    "|0000003.500|00000010.00|00000250.75|001|00410|02|12",
    "compound_drugs": f"{_DRUG_KEY}|00002143380|G|CR|000012.250",
    "immunization": "PATIENT09|2016-06-01|DTAP|A DESCRIPTION THAT IS FORTY LETTERS LONG",
    "lead_tests": "PATIENT09|LABORATORY000016|2016-06-01|2014-02-03|012|V|009|2016-06-20",
    "recipient_flags": "PATIENT09|AB",
}


@pytest.mark.parametrize("layout", layouts.LAYOUTS, ids=lambda layout: layout.feed)
def test_parses_every_field_of_literal_line(spark, layout):
    raw_values = LITERAL_LINES[layout.feed].split("|")
    (row,) = parse_and_collect(spark, layout, "".join(raw_values))
    parsers = {str: str, int: int, Decimal: Decimal, date: date.fromisoformat}
    assert list(row[2:]) == [
        parsers[type(value)](raw_value)
        for value, raw_value in zip(row[2:], raw_values, strict=True)
    ]


def test_preserves_leading_bytes_resembling_byte_order_mark(spark, tmp_path):
    session = spark.newSession()
    bom_lines = [f"ï»¿{i}" for i in range(50)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    for feed, lines in [
        ("marked", bom_lines),
        ("also marked", bom_lines[:1]),
        ("plain", ["A", *bom_lines]),
    ]:
        (tmp_path / feed).write_bytes("\n".join(lines).encode("ISO-8859-1"))
    lines = read_numbered_lines(session, find_feed_files(session, {1: str(tmp_path)}))
    assert [line for *_, line in values(lines, "feed", "line_no", "line_text")] == [
        bom_lines[0],
        *bom_lines,
        "A",
        *bom_lines,
    ]


def test_parses_complete_truncated_empty_and_overlong_lines(spark):
    line = "000000000000001010000000072019-03-0100000080.00-0000020.00Y"
    rows = parse_and_collect(spark, ADJUSTMENTS, line, line[:36], "", line + "?")
    complete, truncated, empty, overlong = (tuple(row)[2:] for row in rows)
    key = ("000000000000001", "01", "000000007", date(2019, 3, 1))
    assert complete == overlong == (*key, Decimal("80.00"), Decimal("-20.00"), "Y")
    assert truncated == (*key, None, None, "")
    assert empty == ("", "", "", None, None, None, "")


@pytest.mark.parametrize(
    ("field", "valid", "malformed"),
    [
        (
            "service_from_dt",
            {
                "2016-02-29": date(2016, 2, 29),
                " 2017-1-5": date(2017, 1, 5),
                "0001-01-01": date(1, 1, 1),
            },
            [
                "0000-00-00",
                "0000-01-01",
                "2017-02-30",
                "2017-13-01",
                "2017",
                "20170105",
                "17-01-05",
                "2017-1-5\t",
            ],
        ),
        (
            "copay_amt",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "+.5": Decimal("0.50"),
                "  007.": Decimal(7),
            },
            [
                "NA",
                "1,250.00",
                "1e3",
                ".",
                "-",
                "1.2.3",
                "1 2",
                "5-",
                "\t5",
                "NaN",
                "²",
            ],
        ),
        ("drug_days_supply_nbr", {"030": 30, " -5": -5, "+7": 7}, ["3.0", "3.", "x"]),
    ],
)
def test_valid_values_parse_and_malformed_values_become_null(
    spark, field, valid, malformed
):
    raw_values = [*valid, "", *malformed]
    rows = parse_and_collect(
        spark,
        PHARMACY,
        *(format_fixed_width(PHARMACY, {field: raw_value}) for raw_value in raw_values),
    )
    assert {
        raw_value: row[field] for raw_value, row in zip(raw_values, rows, strict=True)
    } == dict.fromkeys(raw_values) | valid


def field_value_strategy(field):
    match field.data_type.typeName():
        case "date":
            return st.none() | st.dates()
        case "decimal":
            return st.none() | st.decimals(-99, 999, places=field.data_type.scale)
        case "integer":
            return st.none() | st.integers(-9, 99)
    characters = st.characters(codec="latin-1", exclude_characters="\r\n")
    return st.text(characters, max_size=field.width).map(lambda text: text.strip(" "))


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(layout=st.sampled_from(layouts.LAYOUTS), data=st.data())
def test_fixed_width_record_round_trips(spark, layout, data):
    record = {
        field.name: data.draw(field_value_strategy(field)) for field in layout.fields
    }
    (row,) = parse_and_collect(spark, layout, format_fixed_width(layout, record))
    assert row.asDict() == {"line_id": 0, "release_num": 1, **record}


def test_find_invalid_lines_reports_shape_and_bad_fields(spark):
    # These lines are corrupted on purpose.
    valid_line = format_fixed_width(
        layouts.LEAD_TESTS, {"recipient_id": "P1", "collected_date": "2017-01-01"}
    )
    invalid_line = format_fixed_width(
        layouts.LEAD_TESTS, {"confirm_date": "soon", "collected_date": "2017-02-30"}
    )
    invalid_df = find_invalid_lines(
        create_feed_lines_df(
            spark,
            "lead_tests",
            [
                valid_line,
                valid_line + "  ",
                "   ",
                valid_line[:30],
                valid_line + " x",
                invalid_line,
            ],
        )
    )
    assert values(invalid_df, "line_id", "shape", "bad_fields") == [
        (2, "empty", ""),
        (3, "short", "collected_date"),
        (4, "long", ""),
        (5, "ok", "collected_date,confirm_date"),
    ]


def test_invalid_lines_are_quarantined_unchanged(spark, tmp_path):
    quarantine_invalid_lines(
        create_feed_lines_df(spark, "recipient_flags", ["P1       AB", " é\t"]),
        str(tmp_path / "review"),
    )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "review/release_num=1/feed=recipient_flags")
    )
    assert values(quarantined_df, "line_text", "shape") == [(" é\t", "short")]


def test_preserves_bytes_and_line_order_across_splits_and_part_files(spark, tmp_path):
    source_lines = [f"{i} é\t\\ \x85 " if i % 7 else "" for i in range(600)] + [
        "x" * 20_000
    ]
    delivery = tmp_path / "a delivery"
    (delivery / "3/diagnosis").mkdir(parents=True)
    lines_by_file = {
        "3/nips": source_lines,
        "3/diagnosis/part-1": source_lines[250:],
        "3/diagnosis/part-0": source_lines[:250],
        "3/_SUCCESS": ["-"],
    }
    for filename, lines in lines_by_file.items():
        (delivery / filename).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode("ISO-8859-1")
        )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = read_numbered_lines(
        session, find_feed_files(session, release_folders(session, str(delivery)))
    )
    expected = [
        (3, feed, line_no, line)
        for feed in ("diagnosis", "nips")
        for line_no, line in enumerate(source_lines, 1)
    ]
    assert values(lines, "release_num", "feed", "line_no", "line_text") == expected


def test_missing_release_raises_file_not_found(spark, tmp_path):
    (tmp_path / "release_num=4").mkdir()
    assert list(release_folders(spark, str(tmp_path))) == [4]
    with pytest.raises(FileNotFoundError, match=r"\[5\]"):
        release_folders(spark, str(tmp_path), [4, 5])
    with pytest.raises(FileNotFoundError):
        release_folders(spark, str(tmp_path / "elsewhere"))
