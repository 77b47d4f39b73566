"""SQL statements that are generated rather than stored as files because they depend on the feed layouts."""

from pyspark.sql.types import DataType

from claimloom.schema.layouts import CLAIM_LAYOUTS, LAYOUTS, Layout

_TYPE_PATTERNS = {
    "date": "[0-9]{4}-[0-9][0-9]?-[0-9][0-9]?",
    "decimal": "[-+]?[0-9]*([0-9][.]?|[.][0-9])[0-9]*",
    "integer": "[-+]?[0-9]+",
}


def _safe_cast_sql(expr: str, data_type: DataType) -> str:
    type_name = data_type.typeName()
    if type_name == "string":
        return expr
    is_valid = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[type_name]}')" + (
        f" AND {expr} >= '0001'" if type_name == "date" else ""
    )
    return (
        f"CASE WHEN {is_valid} THEN try_cast({expr} AS {data_type.simpleString()}) END"
    )


def _parsed_lines_sql(layout: Layout) -> str:
    select_exprs = [
        f"{_safe_cast_sql(f"trim(substring(line_text, {start}, {field.width}), ' ')", field.data_type)} AS {field.name}"
        for field, start in layout.positions
    ]
    return f"SELECT line_id, release_num, {', '.join(select_exprs)} FROM feed_lines WHERE feed = '{layout.feed}'"


def _is_first_row_sql(layout: Layout) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(layout.record_key)} ORDER BY release_num, line_id) = 1"


def _keyed_lines_sql(layout: Layout) -> str:
    key = ", ".join(f"{name}::VARCHAR" for name in layout.record_key)
    columns = f"release_num, '{layout.feed}' AS feed, [{key}] AS record_key, {_is_first_row_sql(layout)} AS is_first"
    return f"SELECT {columns} FROM ({_parsed_lines_sql(layout)})"


def _changed_resends_sql(layout: Layout, field_name: str) -> str:
    duplicates_clause = f"FROM raw_{layout.feed} GROUP BY {', '.join(layout.record_key)} HAVING count(*) > 1"
    return (
        f"SELECT 'raw_{layout.feed}' AS table_name, '{field_name}' AS field_name, count(*) AS resent_records, "
        f"count(*) FILTER (n > 1) AS changed_records FROM (SELECT count(DISTINCT [{field_name}]) AS n {duplicates_clause})"
    )


_FIELD_SPECS_SQL = ", ".join(
    f"('{layout.feed}', '{field.name}', {start}, {field.width}, '{field.data_type.simpleString()}')"
    for layout in LAYOUTS
    for field, start in layout.positions
)
_PARSES_AS_NULL_CASES = " ".join(
    f"WHEN '{data_type.simpleString()}' THEN {_safe_cast_sql('field_text', data_type)} IS NULL"
    for data_type in dict.fromkeys(
        field.data_type for layout in LAYOUTS for field in layout.fields
    )
)

# Per feed: all lines parsed into typed rows, and a deduplicated version keeping the first line per record key.
PARSED_LINES = {
    f"parsed_{layout.feed}": _parsed_lines_sql(layout) for layout in LAYOUTS
}
FIRST_LINES = {
    f"first_{layout.feed}_lines": f"SELECT * FROM ({_parsed_lines_sql(layout)}) QUALIFY {_is_first_row_sql(layout)}"
    for layout in LAYOUTS
}
# Lines from all feeds with their record key and a flag marking the key's first occurrence.
KEYED_LINES = "\nUNION ALL\n".join(map(_keyed_lines_sql, LAYOUTS))
# One row per line and field, with the field's text and whether it is malformed.
FIELD_TEXTS = f"""
SELECT
    *,
    trim(substring(line_text, start, width), ' ') AS field_text,
    field_text <> '' AND CASE data_type {_PARSES_AS_NULL_CASES} END AS is_malformed
FROM feed_lines JOIN (VALUES {_FIELD_SPECS_SQL}) fields (feed, field_name, start, width, data_type) USING (feed)
"""

# Per raw table and non-key field: counts of resent records and of those with conflicting values in that field.
CHANGED_RESENDS = "\nUNION ALL\n".join(
    _changed_resends_sql(layout, field.name)
    for layout in CLAIM_LAYOUTS
    for field in layout.value_fields
)

FEED_STATEMENTS = {
    **PARSED_LINES,
    **FIRST_LINES,
    "keyed_lines": KEYED_LINES,
    "field_texts": FIELD_TEXTS,
    "changed_resends": CHANGED_RESENDS,
}
