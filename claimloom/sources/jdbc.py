"""Read and write relational database tables over parallel JDBC connections."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.frames import conform_to_schema
from claimloom.runtime import materialize, scratch_scope


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds the credentials and is excluded from ``repr``."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_rows: int = 50_000

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a table, range-partitioned on the integer or date column ``split_by``.

        Filters on the result are pushed down to the database, so use ``where`` with literals instead of
        query parameters. Table and column names are interpolated into the SQL unescaped and must be trusted.
        """
        bounds_query = f"SELECT MIN({split_by}) AS low_end, MAX({split_by}) AS high_end FROM {table}"
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        if lower_bound is None:
            return self._load(dbtable=table)
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }
        return self._load(
            dbtable=table,
            numPartitions=self.connections,
            fetchsize=self.batch_rows,
            **partition_options,
        )

    def append(self, table: str, df: DataFrame) -> int:
        """Append ``df`` to an existing table using their common columns, and return the row count.

        Each connection commits independently, so the table needs a unique key for a failed run to be retried safely.
        """
        with scratch_scope(self.spark):
            conformed_df = materialize(
                conform_to_schema(df, self._load(dbtable=table).schema)
            )
            options = self._options(
                dbtable=table, numPartitions=self.connections, batchsize=self.batch_rows
            )
            conformed_df.write.save(format="jdbc", mode="append", **options)
            return conformed_df.count()

    def _options(self, **options: object) -> dict[str, object]:
        return {"url": self.url, **self.properties, **options}

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self._options(**options))
