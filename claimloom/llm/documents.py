"""Column expressions and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from claimloom.llm.arrays import release_memory
from claimloom.runtime import ship_package

type Batches = Iterator[pa.RecordBatch]

DOCUMENT_KEY = ["id_key", "text_key"]


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def document_key() -> list[Column]:
    """Return the key for joining results back: two non-null longs shared only by rows with the same id and text."""
    return [
        coalesce(doc_id(), lit(-(1 << 63))).alias("id_key"),
        xxhash64(text_bytes()).alias("text_key"),
    ]


def wrap_in_struct(docs: DataFrame, *working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the working columns."""
    return docs.select(struct("*").alias("row"), *working_columns)


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key. Each task shuffles only its local first row, so hot keys do not cause skew."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def tie_breaker() -> Column:
    """Serialize the ``row`` struct without its text to JSON, giving a tie-breaker that works for any column types."""
    return to_json(col("row").dropFields("text"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to the Arrow batches of each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
