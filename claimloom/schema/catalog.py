"""Table definitions for the claims warehouse."""

from typing import NamedTuple

from claimloom.schema.layouts import (
    DETAIL_LAYOUTS,
    DIAGNOSIS,
    MAIN_CLAIMS,
    PHARMACY,
    Layout,
)


class Table(NamedTuple):
    """A table name and its optional partition column, which holds release numbers or months."""

    name: str
    release_column: str | None = None


def raw_table(layout: Layout) -> Table:
    """Return the raw table that a feed's records are loaded into."""
    return Table(f"raw_{layout.feed}", "release_num")


def waiting_table(layout: Layout) -> Table:
    """Return the table of detail records that had no matching claim yet in each staging run."""
    return Table(f"waiting_{layout.feed}", "staged_in")


def amendment_table(layout: Layout) -> Table:
    """Return the table of later voids and price corrections for a staged feed. Detail feeds share the one for claims."""
    return Table(
        f"amended_{(MAIN_CLAIMS if layout in DETAIL_LAYOUTS else layout).feed}",
        "staged_in",
    )


def stage_table(layout: Layout) -> Table:
    """Return the staging table for a feed's active records. Details are partitioned by their claim's release."""
    return Table(
        f"stage_{layout.feed}",
        "claim_release" if layout in DETAIL_LAYOUTS else "release_num",
    )


def pruned_table(layout: Layout) -> Table:
    """Return the table of detail records filtered to a subset of claims."""
    return Table(f"pruned_{layout.feed}")


FEED_LINES = Table("feed_lines", "release_num")
FEED_LINE_SCHEMA = "line_id bigint, release_num bigint, feed string, line_text string"
ROSTER = Table("patient_roster")
ROSTER_SCHEMA = (
    "recipient_id string, gender string, program_age int, dob date, program_date date, "
    "initial_enrollment_date date, engagement_date date, randomization_date date, initial_release bigint"
)
CALENDAR = Table("release_calendar")
CALENDAR_SCHEMA = "release_num bigint, release_date date"
CODE_MAPS = Table("code_maps")

STAGED_CLAIMS = stage_table(MAIN_CLAIMS)
STAGED_FILLS = stage_table(PHARMACY)
STAGED_DIAGNOSES = stage_table(DIAGNOSIS)
LINKED_ADJUSTMENTS = Table("linked_adjustments", "staged_in")
AMENDMENT_SCHEMA = (
    "pk bigint, release_num bigint, change_type string, old_price decimal(13,2), new_price decimal(13,2), "
    "price_rule string, void_release bigint, staged_in bigint"
)
LOAD_AUDIT = Table("load_audit")
STAGE_AUDIT = Table("stage_audit")

CONDITIONS = Table("patient_conditions", "release_num")
PREGNANCY = Table("patient_pregnancy", "release_num")
MENTAL_HEALTH = Table("patient_mental_health", "release_num")
RISK = Table("patient_risk", "release_num")
RISK_HISTORY = Table("patient_risk_history")
RISK_HISTORY_WIDE = Table("patient_risk_by_release")
SNAPSHOT = Table("patient_snapshot", "release_num")
SNAPSHOT_HISTORY = Table("patient_snapshot_history", "release_num")
FACTS = Table("total_claims")
