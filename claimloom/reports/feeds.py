"""Checks on delivered feed lines, to be run before they are loaded.

The layouts are data here: each line looks up the field list of its feed, so one scan serves all twelve.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    nullif,
    rtrim,
    size,
    when,
)

from claimloom.functions.money import total
from claimloom.functions.values import (
    to_sorted_csv,
    nested_literal,
    extract_field,
    is_malformed,
    translate,
)
from claimloom.schema.layouts import EXPECTED_FEEDS, LAYOUTS

MIN_USABLE_FEEDS = 11
_FIELD_SPECS_SCHEMA = (
    "map<string,array<struct<field_name:string,kind:string,start:int,width:int>>>"
)


def release_manifest(
    lines: DataFrame, calendar: DataFrame, min_usable_feeds: int = MIN_USABLE_FEEDS
) -> DataFrame:
    """Per release: the feeds that are present, missing or unexpected, and whether it is fit to load."""
    expected = lit(list(EXPECTED_FEEDS))
    present = size(array_intersect("feeds", expected))
    status = when(present == len(EXPECTED_FEEDS), "complete").when(
        present >= min_usable_feeds, "usable"
    )
    return (
        lines.groupBy("release_num", "feed")
        .count()
        .groupBy("release_num")
        .agg(collect_list("feed").alias("feeds"), total("count").alias("line_count"))
        .join(calendar, "release_num", "left")
        .select(
            "release_num",
            "release_date",
            present.alias("feeds_present"),
            to_sorted_csv(array_except(expected, "feeds")).alias("missing_feeds"),
            to_sorted_csv(array_except("feeds", expected)).alias("unexpected_feeds"),
            "line_count",
            status.otherwise("incomplete").alias("status"),
        )
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """The lines that are empty, short or long for their layout or hold malformed values, with the reasons."""
    line = col("line_text")
    width = translate(col("feed"), {layout.feed: layout.width for layout in LAYOUTS})
    length = F.length(line)
    used = F.length(rtrim(line))
    shape = (
        when(used == 0, "empty")
        .when(length < width, "short")
        .when(used > width, "long")
        .otherwise("ok")
    )
    bad_fields = F.filter(
        _feed_field_specs(typed_only=True),
        lambda f: _is_malformed(extract_field(line, f["start"], f["width"]), f["kind"]),
    )
    return (
        _filter_known_feeds(lines)
        .withColumns(
            {
                "line_length": length,
                "shape": shape,
                "bad_fields": array_join(bad_fields["field_name"], ","),
            }
        )
        .filter("shape <> 'ok' OR bad_fields <> ''")
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Per release and field: how many values are blank, malformed and distinct, and the least and greatest.

    Equal texts are counted first, so each is validated once and a very common one is a single row.
    """
    field = ["release_num", "feed", "field_name"]
    text = col("text")
    filled = nullif(text, lit(""))
    return (
        _filter_known_feeds(lines)
        .select("*", inline(_feed_field_specs(typed_only=False)))
        .groupBy(
            *field,
            "kind",
            extract_field(col("line_text"), col("start"), col("width")).alias("text")
        )
        .count()
        .groupBy(*field)
        .agg(
            total("count").alias("line_count"),
            total("count", text == "").alias("blank_count"),
            total("count", _is_malformed(text, col("kind"))).alias("invalid_count"),
            count(filled).alias("distinct_count"),
            F.min(filled).alias("min_text"),
            F.max(filled).alias("max_text"),
        )
    )


def _filter_known_feeds(lines: DataFrame) -> DataFrame:
    return lines.filter(col("feed").isin([layout.feed for layout in LAYOUTS]))


def _feed_field_specs(typed_only: bool) -> Column:
    """The name, kind and position of all fields in each line's feed, or of its dates and numbers only."""
    fields = {
        layout.feed: [
            {
                "field_name": field.name,
                "kind": field.data_type.simpleString(),
                "start": start,
                "width": field.width,
            }
            for field, start in (
                layout.typed_positions if typed_only else layout.positions
            )
        ]
        for layout in LAYOUTS
    }
    return nested_literal(fields, _FIELD_SPECS_SCHEMA)[col("feed")]


def _is_malformed(text: Column, kind: Column) -> Column:
    """Whether a text is malformed for a field of that kind; null for text fields."""
    data_types = dict.fromkeys(
        field.data_type
        for layout in LAYOUTS
        for field in layout.fields
        if field.is_typed
    )
    return coalesce(
        *(
            when(kind == each.simpleString(), is_malformed(text, each))
            for each in data_types
        )
    )
