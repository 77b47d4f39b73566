"""Patient snapshot: the full profile of each roster patient as of one release."""

from pyspark.sql import DataFrame

from claimloom.operators.cohorts import CONDITIONS
from claimloom.operators.risk import TIER_COLUMNS
from claimloom.schema.releases import Release

PROFILE_COLUMNS = [
    *CONDITIONS.values(),
    "diagnosis_category",
    "preg_flag",
    *TIER_COLUMNS.values(),
]


def patient_snapshot(
    roster: DataFrame,
    conditions: DataFrame,
    pregnancy: DataFrame,
    risk: DataFrame,
    release: Release,
) -> DataFrame:
    """Left join a release's conditions, diagnosis category, pregnancy flag and risk tiers onto the roster."""
    snapshot = roster
    for table in (conditions, pregnancy, risk):
        release_rows = table.filter(table["release_num"].eqNullSafe(release.number))
        profile_cols = [name for name in PROFILE_COLUMNS if name in table.columns]
        snapshot = snapshot.join(
            release_rows.select("recipient_id", *profile_cols), "recipient_id", "left"
        )
    return snapshot.select(*roster.columns, release.number_column, *PROFILE_COLUMNS)
