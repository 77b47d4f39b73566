"""Schemas for the code lookup and rule tables, whose entries are all stored in a single table."""

from typing import NamedTuple

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

CODE_MAP_SCHEMA = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("map_name", StringType()),
        StructField("code", StringType()),
        StructField("icd_version", StringType()),
        StructField("category1", StringType()),
        StructField("category2", StringType()),
        StructField("category3", StringType()),
        StructField("category2_rank", IntegerType()),
        StructField("category3_rank", IntegerType()),
        StructField("report_category", StringType()),
        StructField("visit", IntegerType()),
        StructField("ccs_category", StringType()),
        StructField("chronic_indicator", IntegerType()),
        StructField("group_name", StringType()),
        StructField("incl_excl", StringType()),
    ]
)

CATEGORIES = ["category1", "category2", "category3"]
CATEGORY_MAPS = ("procedure", "revenue", "hcpcs", "report")
PRIMARY_RULES = "rules_primary"
PREGNANCY_RULES = "rules_pregnancy"
MENTAL_HEALTH_RULES = "rules_mental_health"
RULE_MAPS = (PRIMARY_RULES, PREGNANCY_RULES, MENTAL_HEALTH_RULES)


class MapColumns(NamedTuple):
    """The key and value columns of a code map, in file order."""

    key: list[str]
    values: list[str]


MAP_COLUMNS = {
    "procedure": MapColumns(["code"], ["category2"]),
    "revenue": MapColumns(["code"], [*CATEGORIES, "category2_rank", "category3_rank"]),
    "hcpcs": MapColumns(["code", "category3"], []),
    "report": MapColumns(CATEGORIES, ["report_category", "visit"]),
    "grouper": MapColumns(
        ["code", "icd_version"], ["ccs_category", "chronic_indicator"]
    ),
    **dict.fromkeys(RULE_MAPS, MapColumns(["group_name", "code"], ["incl_excl"])),
}
