"""Turning text, conditions and Python constants into column values."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    create_map,
    from_json,
    lit,
    sort_array,
    substring,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

# A plain cast is too lenient: it would accept "2017", "1e3", year 0 and tabs as padding.
_PATTERNS = {
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z",
    DecimalType: r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z",
    IntegerType: r"\A[+-]?[0-9]+\z",
}


def extract_field(line: Column, start: Column | int, width: Column | int) -> Column:
    """A field's characters without the spaces around them; blank if the line ends before it."""
    return trim(substring(line, start, width))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Trimmed text as ``data_type``. Blank or malformed dates and numbers become null."""
    if isinstance(data_type, StringType):
        return text
    return when(text.rlike(_PATTERNS[type(data_type)]), text.try_cast(data_type))


def is_malformed(text: Column, data_type: DataType) -> Column:
    """Whether trimmed text holds something, yet no value of ``data_type``."""
    return (text != "") & parse_value(text, data_type).isNull()


def digits_as_int(text: Column) -> Column:
    """The number that a code spells if it is all digits, otherwise null."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def to_sorted_csv(values: Column) -> Column:
    """An array of text, sorted and joined by commas."""
    return array_join(sort_array(values), ",")


def as_flag(condition: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is unknown."""
    return when(condition, 1).otherwise(0)


def translate(value: Column, table: Mapping) -> Column:
    """What a short table gives for a value, or null."""
    return create_map(*(lit(item) for entry in table.items() for item in entry))[value]


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """A nested Python value as one literal; dates may be given as such."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )
