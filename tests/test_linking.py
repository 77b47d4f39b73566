"""Detail linking must scale its partition count with the input so that rows per task stay bounded."""

from claimloom.operators.linking import build_link_report
from claimloom.schema.layouts import CLAIM_KEY, DETAIL_LAYOUTS
from tests.support.plans import get_shuffle_partitionings


def test_join_partition_count_scales_with_row_count(spark):
    def count_shuffle_partitions(num_claims):
        df = spark.range(num_claims).selectExpr(
            *(f"id AS {name}" for name in CLAIM_KEY), "id AS pk", "id AS release_num"
        )
        partitionings = get_shuffle_partitionings(
            build_link_report(dict.fromkeys(DETAIL_LAYOUTS, df), df)
        )
        return int(partitionings[0].removesuffix(")").rpartition(" ")[2])

    assert count_shuffle_partitions(10_000_000) > 9 * count_shuffle_partitions(
        1_000_000
    )
