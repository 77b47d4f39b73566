"""Helpers for reading file streams and applying each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimloom.runtime import scratch_scope
from claimloom.sources.warehouse import Warehouse

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Without a watermark, keys are never evicted from the state store, so keep state on disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit one row per key: the first by ``order_by`` in the micro-batch where the key first appears.

    Unlike ``dropDuplicates``, this is deterministic and pre-aggregates duplicates before the shuffle. In a
    stream, ``current_timestamp`` is the micro-batch timestamp, which stays the same when the batch is replayed.
    """
    value_cols = dict.fromkeys(
        [*order_by, *(name for name in stream.columns if name not in key)]
    )
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*key)
        .agg(
            F.min(struct("batch_time", *value_cols)).alias("first"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter(col("first.batch_time") == col("last_seen"))
        .select(*key, *(f"first.{name}" for name in value_cols))
    )


@contextmanager
def stream_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Queries started in the block keep their own copy of the overrides."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_job(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch's new or updated rows and commits its changes.

    The batch ID is committed atomically with the changes, so a batch replayed after a restart is not applied
    twice. ``trigger_interval`` is a processing-time interval such as "5 minutes"; by default the query processes
    all available data and stops.
    """
    last_batch_key = f"{name}.last_batch"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.note(last_batch_key, -1):
            # Spark only commits a batch's state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.publishing(), scratch_scope(warehouse.spark):
            process_batch(batch_df)
            warehouse.set_note(last_batch_key, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    spark = stream.sparkSession
    with stream_settings(
        spark,
        {key: spark.conf.get(key, value) for key, value in STATE_DEFAULTS.items()},
    ):
        return writer.start()
