"""Derive the three-level service category, report category and utilization counts for medical claims.

All claim-to-detail joins use the same join key, so each table is shuffled on it once. The code maps have
one row per key, so lookups never duplicate a claim.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from claimloom.functions.dates import length_of_stay
from claimloom.functions.frames import alias_columns, union_all
from claimloom.functions.values import digits_as_int, translate
from claimloom.operators.details import (
    DetailTable,
    add_detail_flags,
    aggregate_per_claim,
)
from claimloom.operators.lookups import CodeMaps
from claimloom.schema.code_maps import CATEGORIES
from claimloom.schema.layouts import (
    INSTITUTIONAL,
    PROCEDURE,
    PROFESSIONAL,
    REVENUE,
    Layout,
)

USE_COUNTS = ["service_count", "procedure_count", "visit_inpatient_days"]
CATEGORY_TYPES = {
    **dict.fromkeys([*CATEGORIES, "report_category"], "string"),
    **dict.fromkeys(["visit", *USE_COUNTS], "int"),
}
# The record_id_cd values that identify facility claims.
INPATIENT_RECORD_TYPE = "I"
OUTPATIENT_RECORD_TYPE = "O"

# Professional claims: level 3 category by procedure code and place of service.
TELEPHONE_CODES = [*map(str, range(99441, 99450)), "G0425", "G0426", "G0427"]
VISIT_BY_PLACE = {
    "A": "OFFICE_VISIT",
    "C": "HOSPITAL_OUTPATIENT_VISIT",
    "F": "RURAL_HEALTH_CLINIC_VISIT",
    "K": "HOME_VISIT",
}
CONSULT_BY_PLACE = {
    "A": "OFFICE_CONSULT",
    "B": "INPATIENT_CONSULT",
    "C": "OUTPATIENT_CONSULT",
}
SUFFIXED_SERVICES = [
    "EMERGENCY",
    "IMMUNIZATION",
    "INPATIENT",
    "LABORATORY",
    "OTHER",
    "RADIOLOGY",
    "SURGERY",
]

# Facility claims: revenue codes for the total line and emergency care, and bill type ranges by facility type.
TOTAL_REVENUE_CODE = "0001"
EMERGENCY_REVENUE_CODES = ["0450", "0451", "0452", "0456", "0459", "0981"]
BILL_TYPE_RANGES = {"INPATIENT": (111, 129), "SNF": (211, 289), "HOSPICE": (811, 829)}

# Outpatient lines: level 2 category and rank for each HCPCS code set, and the defaults for unmatched lines.
HCPCS_SETS = {
    "OUTPATIENT_OP": ("OUTPATIENT", 3),
    "AMBULANCE_OP": ("ANCILLARY", 8),
    "DME_OP": ("ANCILLARY", 9),
    "HOME_HEALTH_OP": ("ANCILLARY", 10),
}
UNCLASSIFIED = "UNCLASSIFIED"
UNCLASSIFIED_RANK = 15
# Sort order for a claim's lines, highest priority first.
LINE_ORDER = ["category2_rank", "category3_rank", "category3", "category2"]


class ServiceDetails(NamedTuple):
    """The four detail tables that determine a claim's service category."""

    professional: DetailTable
    facility: DetailTable
    procedures: DetailTable
    revenue_lines: DetailTable

    @classmethod
    def read_with(cls, read_table: Callable[[Layout], DetailTable]) -> Self:
        """Load the tables by calling ``read_table`` with each layout."""
        return cls(*map(read_table, (PROFESSIONAL, INSTITUTIONAL, PROCEDURE, REVENUE)))

    @property
    def key(self) -> list[str]:
        """The claim join key shared by all four tables."""
        return self.professional.key

    def mark(self, claims: DataFrame) -> DataFrame:
        """Flag whether each claim has professional, facility and procedure details; see :func:`.add_detail_flags`."""
        return add_detail_flags(
            claims, self.professional, self.facility, self.procedures
        )


def is_facility_claim() -> Column:
    """Return whether a header belongs to an inpatient or outpatient facility claim."""
    return col("record_id_cd").isin(INPATIENT_RECORD_TYPE, OUTPATIENT_RECORD_TYPE)


def is_uncategorized() -> Column:
    """Return whether a staged claim has no category yet."""
    return col("category1").isNull()


def add_staging_defaults(claims: DataFrame) -> DataFrame:
    """Add defaults for columns populated downstream: null categories, ``encounter`` 1 and ``prematurity_flag`` 0."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in CATEGORY_TYPES.items()
    )
    return claims.selectExpr(
        "*", *null_exprs, "1 AS encounter", "0 AS prematurity_flag"
    )


def categorize_lines(lines: DataFrame, code_maps: CodeMaps) -> DataFrame:
    """Add level 2 and 3 categories, their ranks and their source (``decided_by``) to outpatient revenue lines.

    A HCPCS code set takes precedence over the revenue code, even if it lowers the line's priority (a higher rank).
    """
    rank_by_set = {name: rank for name, (_, rank) in HCPCS_SETS.items()}
    code_sets = code_maps.code_sets(
        "hcpcs", translate(col("category3"), rank_by_set), "revenue_hcpcs_cd"
    )
    revenue = (
        code_maps.lookup("revenue", "revenue_cd")
        .drop("category1")
        .withColumn("decided_by", lit("revenue"))
    )
    set_rank = col("set_rank")
    column_rules = {
        "category2": (
            translate(set_rank, {rank: level for level, rank in HCPCS_SETS.values()}),
            UNCLASSIFIED,
        ),
        "category3": (
            translate(set_rank, {rank: name for name, rank in rank_by_set.items()}),
            UNCLASSIFIED,
        ),
        "category2_rank": (set_rank, UNCLASSIFIED_RANK),
        "category3_rank": (set_rank, UNCLASSIFIED_RANK),
        "decided_by": (when(set_rank.isNotNull(), "hcpcs"), "default"),
    }
    resolved = {
        name: coalesce(override, name, lit(default))
        for name, (override, default) in column_rules.items()
    }
    return (
        lines.join(revenue, "revenue_cd", "left")
        .join(code_sets, "revenue_hcpcs_cd", "left")
        .withColumns(resolved)
    )


def categorize(
    claims: DataFrame,
    details: ServiceDetails,
    code_maps: CodeMaps,
    floor_at_zero: bool = False,
) -> DataFrame:
    """Set the category columns of every claim in one pass: as professional, else outpatient, else inpatient.

    A claim that lacks the details for all three stays, with nulls. ``floor_at_zero`` counts 0 services
    instead of -1 for an outpatient claim without revenue lines.
    """
    lines = union_all([_ranked_procedures(details), _ranked_lines(details, code_maps)])
    df = aggregate_per_claim(
        claims,
        lines,
        details.key,
        _procedure_aggs() | _line_count_aggs() | _top_line_aggs(),
    )

    df = details.professional.add_to(
        _with_procedure_service(df, code_maps), "place_of_service_cd"
    )
    df = df.withColumn(
        "as_professional",
        when(expr("has_nips AND procedures > 0"), _professional_category()),
    )

    df = _with_facility_type(df, details)
    facility_type = when(col("has_institutional"), col("record_id_cd"))
    category = coalesce(
        "as_professional",
        when(
            facility_type == OUTPATIENT_RECORD_TYPE, _outpatient_category(floor_at_zero)
        ),
        when(facility_type == INPATIENT_RECORD_TYPE, _inpatient_category()),
    )
    return _with_category(df, category, code_maps).select(
        *dict.fromkeys([*claims.columns, *CATEGORY_TYPES])
    )


def categorize_uncategorized(
    claims: DataFrame,
    details: ServiceDetails,
    code_maps: CodeMaps,
    floor_at_zero: bool = False,
) -> DataFrame:
    """Categorize staged claims that have no category yet, leaving categorized claims unchanged."""
    categorized = recategorize(
        claims.filter(is_uncategorized()), details, code_maps, floor_at_zero
    )
    return claims.filter(~is_uncategorized()).unionByName(categorized)


def recategorize(
    claims: DataFrame,
    details: ServiceDetails,
    code_maps: CodeMaps,
    floor_at_zero: bool = False,
) -> DataFrame:
    """Categorize staged claims, overwriting any existing categories and preserving all other columns."""
    # Pack the many pass-through columns into one struct, which is much cheaper to copy through the joins.
    input_columns = [
        *details.key,
        "release_num",
        "record_id_cd",
        "service_from_dt",
        "service_thru_dt",
    ]
    packed = claims.drop(*CATEGORY_TYPES).select(
        *input_columns, struct("*").alias("stored")
    )
    return categorize(packed, details, code_maps, floor_at_zero).select(
        "stored.*", *CATEGORY_TYPES
    )


def categorize_professional(
    claims: DataFrame, details: ServiceDetails, code_maps: CodeMaps
) -> DataFrame:
    """Classify the claims that have professional detail and a procedure, whatever their record type."""
    professional = details.professional.add_to(claims, "place_of_service_cd").filter(
        "has_nips"
    )
    df = aggregate_per_claim(
        professional, _ranked_procedures(details), details.key, _procedure_aggs()
    )
    df = _with_procedure_service(df.filter("procedures > 0"), code_maps)
    return _with_category(df, _professional_category(), code_maps).select(
        "pk", "proc_cd", "place_of_service_cd", *CATEGORIES, "report_category", "visit"
    )


def categorize_outpatient(
    claims: DataFrame,
    details: ServiceDetails,
    code_maps: CodeMaps,
    floor_at_zero: bool = False,
) -> DataFrame:
    """Categorize outpatient facility claims by their highest-priority revenue line, and count their services."""
    outpatient = _outpatient_claims(claims, details)
    df = aggregate_per_claim(
        outpatient,
        _ranked_lines(details, code_maps),
        details.key,
        _line_count_aggs() | _top_line_aggs(),
    )
    return _with_category(df, _outpatient_category(floor_at_zero), code_maps).select(
        "pk", *CATEGORIES, "report_category", "visit", "service_count"
    )


def categorize_outpatient_lines(
    claims: DataFrame, details: ServiceDetails, code_maps: CodeMaps
) -> DataFrame:
    """Categorize every revenue line of the outpatient facility claims."""
    outpatient = _outpatient_claims(claims, details)
    columns = [
        "pk",
        "seq_line_nbr",
        "revenue_cd",
        "revenue_hcpcs_cd",
        "revenue_total_charge_amt",
    ]
    return categorize_lines(
        details.revenue_lines.of(outpatient, *columns).select(*columns), code_maps
    ).select(
        *columns,
        "category2",
        "category3",
        "category2_rank",
        "category3_rank",
        "decided_by",
    )


def categorize_inpatient(
    claims: DataFrame, details: ServiceDetails, code_maps: CodeMaps
) -> DataFrame:
    """Categorize inpatient claims by facility type and emergency origin, and count services, procedures and days."""
    inpatient = claims.filter(col("record_id_cd") == INPATIENT_RECORD_TYPE)
    stays = _with_facility_type(inpatient, details).filter("has_institutional")
    lines = union_all([_ranked_procedures(details), details.revenue_lines.records()])
    df = aggregate_per_claim(
        stays, lines, details.key, _procedure_aggs() | _line_count_aggs()
    )
    return _with_category(df, _inpatient_category(), code_maps).select(
        "pk", *CATEGORY_TYPES
    )


def classify_facility_care(
    claims: DataFrame, details: ServiceDetails, code_maps: CodeMaps
) -> DataFrame:
    """Return the claims :func:`categorize` treats as facility care, categorized just enough to identify acute care.

    All claims get ``category1``; outpatient claims also get ``report_category``. For three of the detail tables only
    the earliest release per claim is needed, so this reads and shuffles far less than a full categorization.
    """
    df = details.mark(claims.filter(is_facility_claim()))
    df = df.filter("has_institutional AND NOT (has_nips AND has_procedure)")
    df = aggregate_per_claim(
        df,
        _ranked_lines(details, code_maps),
        details.key,
        _line_count_aggs() | _top_line_aggs(),
    )
    category = when(
        col("record_id_cd") == OUTPATIENT_RECORD_TYPE, _outpatient_category()
    )
    return _with_category(df, category, code_maps).fillna("INPATIENT", "category1")


def _outpatient_claims(claims: DataFrame, details: ServiceDetails) -> DataFrame:
    outpatient = claims.filter(col("record_id_cd") == OUTPATIENT_RECORD_TYPE)
    return add_detail_flags(outpatient, details.facility).filter("has_institutional")


def _with_facility_type(claims: DataFrame, details: ServiceDetails) -> DataFrame:
    """Derive ``facility_class`` from the bill type; bill types ending in 0 map to ``OTHER``."""
    class_exprs = (
        when(
            col("ub_type_of_bill_cd").isin(
                [str(n) for n in range(first, last + 1) if n % 10]
            ),
            name,
        )
        for name, (first, last) in BILL_TYPE_RANGES.items()
    )
    with_bill_type = details.facility.add_to(claims, "ub_type_of_bill_cd")
    return with_bill_type.withColumn(
        "facility_class", coalesce(*class_exprs, lit("OTHER"))
    )


def _with_procedure_service(claims: DataFrame, code_maps: CodeMaps) -> DataFrame:
    service_lookup = code_maps.lookup("procedure", "proc_cd").withColumnRenamed(
        "category2", "procedure_service"
    )
    return claims.join(service_lookup, "proc_cd", "left")


def _ranked_lines(details: ServiceDetails, code_maps: CodeMaps) -> DataFrame:
    lines = categorize_lines(
        details.revenue_lines.records("revenue_hcpcs_cd"), code_maps
    )
    return lines.select(
        *details.key, "release_num", "revenue_cd", struct(*LINE_ORDER).alias("line")
    )


def _top_line_aggs() -> dict[str, Column]:
    return {"top_line": F.min("line")}


def _line_count_aggs() -> dict[str, Column]:
    revenue_code = col("revenue_cd")
    return {
        "lines": count(revenue_code),
        "service_lines": count_if(revenue_code != TOTAL_REVENUE_CODE),
        "has_emergency_line": bool_or(revenue_code.isin(EMERGENCY_REVENUE_CODES)),
    }


def _ranked_procedures(details: ServiceDetails) -> DataFrame:
    """Build the sort key that selects a claim's primary procedure: sequence number (nulls last), then code."""
    sequence = digits_as_int(col("seq_line_nbr"))
    sort_key = struct(sequence.isNull(), sequence, "proc_cd").alias("procedure")
    return details.procedures.records().select(*details.key, "release_num", sort_key)


def _procedure_aggs() -> dict[str, Column]:
    return {"procedures": count("procedure"), "proc_cd": F.min("procedure")["proc_cd"]}


def _category_struct(
    level1: str, level2: Column, level3: Column, **counts: Column
) -> Column:
    """Build a struct of the three category levels and three utilization counts; omitted counts default to 0."""
    levels = dict(zip(CATEGORIES, (lit(level1), level2, level3), strict=True))
    utilization = {
        name: counts[name].cast("int") if name in counts else lit(0)
        for name in USE_COUNTS
    }
    return struct(*alias_columns(levels | utilization))


def _professional_category() -> Column:
    proc_code = col("proc_cd")
    place_of_service = col("place_of_service_cd")
    service = coalesce("procedure_service", lit("OTHER"))
    visit = coalesce(
        when(proc_code.isin(TELEPHONE_CODES), "TELEPHONE_VISIT"),
        translate(place_of_service, VISIT_BY_PLACE),
        lit("OTHER_OUTPATIENT_VISIT"),
    )
    consult = coalesce(
        translate(place_of_service, CONSULT_BY_PLACE), lit("OTHER_CONSULT")
    )
    mental_health = when(proc_code.startswith("H"), "COMMUNITY_HEALTH_PROF").otherwise(
        "MENTAL_HEALTH_PROF"
    )
    level3 = (
        when(service == "OUTPATIENT_VISIT", visit)
        .when(service == "CONSULTATION", consult)
        .when(service == "MENTAL_COMMUNITY_HEALTH", mental_health)
        .when(service.isin(SUFFIXED_SERVICES), concat(service, lit("_PROF")))
        .otherwise(service)
    )
    return _category_struct("NIPS", service, level3)


def _outpatient_category(floor_at_zero: bool = False) -> Column:
    # Assume one line is the total line, unless it is the only one. A claim with no lines therefore gets -1.
    line_count = col("lines")
    service_count = when(line_count == 1, 1).otherwise(line_count - 1)
    return _category_struct(
        "OUTPATIENT",
        coalesce("top_line.category2", lit(UNCLASSIFIED)),
        coalesce("top_line.category3", lit(UNCLASSIFIED)),
        service_count=(
            greatest(service_count, lit(0)) if floor_at_zero else service_count
        ),
    )


def _inpatient_category() -> Column:
    facility = col("facility_class")
    return _category_struct(
        "INPATIENT",
        facility,
        when(col("has_emergency_line"), "EMERGENCY_IP").otherwise(
            concat(facility, lit("_IP"))
        ),
        service_count=col("service_lines"),
        procedure_count=col("procedures"),
        visit_inpatient_days=length_of_stay(
            col("service_from_dt"), col("service_thru_dt")
        ),
    )


def _with_category(
    claims: DataFrame, category: Column, code_maps: CodeMaps
) -> DataFrame:
    """Overwrite the category columns from ``category``, then left join ``report_category`` and ``visit``."""
    categorized = (
        claims.drop(*CATEGORY_TYPES)
        .withColumn("category", category)
        .select("*", "category.*")
    )
    return categorized.join(code_maps.lookup("report"), CATEGORIES, "left")
