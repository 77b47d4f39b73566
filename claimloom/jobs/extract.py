"""A single flat extract of all claims and fills, for users who need the records as originally submitted."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimloom.schema.catalog import Table
from claimloom.sources.warehouse import Warehouse

SUBMITTED = Table("submitted_claims")
SUBMITTED_SCHEMA = (
    "recipient_id string, dcn string, service_line_nbr string, rejection_status_cd string, service_from_dt date, "
    "service_thru_dt date, national_drug_cd string, drug_quan_allow decimal(14,3), "
    "net_liability_amt decimal(13,2), release_num bigint"
)


def append_submitted(warehouse: Warehouse, *source_dfs: DataFrame) -> list[int]:
    """Append each DataFrame to the extract using their shared columns, and return each one's inserted row count."""
    with warehouse.publishing():
        warehouse.create(SUBMITTED, StructType.fromDDL(SUBMITTED_SCHEMA))
        return [warehouse.insert(SUBMITTED, df) for df in source_dfs]


def read_submitted(
    warehouse: Warehouse, first_release: int | None, last_release: int | None
) -> DataFrame:
    """Read the extract for an inclusive range of releases."""
    query = (
        "SELECT * FROM {submitted_claims} WHERE release_num BETWEEN :first AND :last"
    )
    return warehouse.sql(query, first=first_release, last=last_release)
