"""Tests for warehouse table storage, atomic publishing, and JDBC reads and writes."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, spark_partition_id, upper
from pyspark.sql.types import StructType

from claimloom.functions.frames import create_literal_df, create_empty_df
from claimloom.schema.catalog import Table
from claimloom.sources.jdbc import Database
from claimloom.sources.warehouse import Warehouse
from tests.support.results import values

COUNTS = Table("counts", "release_num")


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    warehouse.replace(COUNTS, create_counts_df(spark, (1, "a"), (2, "b"), (3, "c")))
    return warehouse


def create_counts_df(spark, *rows):
    records = [{"release_num": release, "name": name} for release, name in rows]
    return create_literal_df(spark, records, "release_num bigint, name string")


def read_published_counts(warehouse):
    return values(
        Warehouse(warehouse.spark, warehouse.root).read(COUNTS), "release_num", "name"
    )


def test_replace_releases_overwrites_only_requested_partitions(spark, warehouse):
    original_location = warehouse.locations(COUNTS)[0]
    warehouse.replace_releases(
        COUNTS, create_counts_df(spark, (2, "x"), (2, "y"), (1, "not asked for")), [2]
    )
    warehouse.replace_releases(COUNTS, create_counts_df(spark), [3])
    assert read_published_counts(warehouse) == [(1, "a"), (2, "x"), (2, "y")]
    assert warehouse.locations(COUNTS)[0] == original_location
    assert [
        folder[-13:] for folder in warehouse.unused_folders() if "release_num" in folder
    ] == [
        "release_num=2",
        "release_num=3",
    ]


def test_vacuum_removes_only_data_written_and_replaced_in_same_run(
    spark, warehouse, tmp_path
):
    warehouse.replace_releases(COUNTS, create_counts_df(spark, (2, "x")), [2])
    table_dir = tmp_path / "a warehouse" / COUNTS.name
    (table_dir / "_notes").mkdir()
    assert len(warehouse.vacuum()) == 1
    assert values(
        spark.read.parquet(str(table_dir)), "release_num", "name"
    ) == read_published_counts(warehouse)

    existing_paths = set(table_dir.rglob("*"))
    reopened_warehouse = Warehouse(spark, warehouse.root)
    for name in ("y", "z"):
        reopened_warehouse.replace(COUNTS, create_counts_df(spark, (1, name)))
    assert len(reopened_warehouse.vacuum()) == 1
    assert table_dir / "_notes" in existing_paths < set(table_dir.rglob("*"))
    assert read_published_counts(warehouse) == [(1, "z")]


def test_replace_supports_reading_from_target_table(warehouse):
    warehouse.replace(
        COUNTS,
        warehouse.read(COUNTS)
        .withColumn("name", upper("name"))
        .filter("release_num > 1"),
    )
    assert read_published_counts(warehouse) == [(2, "B"), (3, "C")]


def test_write_parallelism_scales_with_release_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    warehouse = Warehouse(session, str(tmp_path))
    df = session.range(60_000, numPartitions=8)
    warehouse.replace(
        COUNTS,
        df.selectExpr("if(id < 50, 2, 1) AS release_num", "md5(string(id)) AS name"),
    )
    assert [
        len(warehouse.read(COUNTS, [release]).inputFiles()) for release in (1, 2)
    ] == [8, 1]


def test_added_column_is_null_in_other_releases(spark, warehouse):
    warehouse.replace_releases(
        COUNTS, create_counts_df(spark, (3, "c")).withColumn("flag", lit(1)), [3]
    )
    assert values(warehouse.read(COUNTS), "release_num", "flag") == [
        (1, None),
        (2, None),
        (3, 1),
    ]


def test_publishing_is_atomic(spark, warehouse):
    original_rows = read_published_counts(warehouse)
    with pytest.raises(ZeroDivisionError), warehouse.publishing():
        warehouse.append(COUNTS, create_counts_df(spark, (4, "d")))
        warehouse.set_note("progress", 1)
        assert read_published_counts(warehouse) == original_rows
        raise ZeroDivisionError
    assert (
        read_published_counts(warehouse)
        == values(warehouse.read(COUNTS), "release_num", "name")
        == original_rows
    )
    assert warehouse.note("progress") is None


def test_stale_writer_cannot_overwrite_published_changes(spark, warehouse):
    stale_warehouse = Warehouse(spark, warehouse.root)
    warehouse.drop_releases(COUNTS, [1])
    with pytest.raises(FileExistsError):
        stale_warehouse.drop_releases(COUNTS, [2])
    assert read_published_counts(warehouse) == [(2, "b"), (3, "c")]


def test_insert_aligns_columns_to_table_schema(spark, warehouse):
    table = Table("scores")
    warehouse.create(table, StructType.fromDDL("name string, score double, day date"))
    df = spark.sql(
        "VALUES (double('NaN'), 'dropped', '007'), (1.5D, 'dropped', '') AS t (score, extra, name)"
    )
    assert [warehouse.insert(table, df), warehouse.insert(table, df.limit(0))] == [2, 0]
    assert values(warehouse.read(table), *warehouse.read(table).columns) == [
        ("", 1.5, None),
        ("007", None, None),
    ]


def test_query_parameters_are_bound_not_interpolated(warehouse):
    query = "SELECT name FROM {counts} WHERE release_num >= :first OR name = :name"
    assert values(warehouse.sql(query, first=3, name="' OR '' = '"), "name") == ["c"]
    with pytest.raises(LookupError, match="no table absent"):
        warehouse.sql("SELECT * FROM {absent}")


def test_jdbc_round_trip(spark):
    # Derby runs embedded in the Spark process, so it starts no server and opens no port.
    database = Database(
        spark,
        "jdbc:derby:memory:claims;create=true",
        {"password": "made-up"},
        connections=3,
    )
    create_empty_df(spark, "ID bigint, PRICE decimal(13,2), SCORE double").write.jdbc(
        database.url, "FACTS"
    )
    assert database.read("FACTS", split_by="ID").count() == 0

    df = spark.range(10).selectExpr(
        "nullif(id, 0) AS id", "double('NaN') AS score", "1.25 AS price", "0 AS extra"
    )
    assert database.append("FACTS", df) == 10
    stored_df = database.read("FACTS", split_by="ID")
    assert values(stored_df, "ID", "PRICE", "SCORE") == [
        (n or None, Decimal("1.25"), None) for n in range(10)
    ]
    assert stored_df.select(spark_partition_id()).distinct().count() == 3
    assert "made-up" not in repr(database)
