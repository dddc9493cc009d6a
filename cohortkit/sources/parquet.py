"""Parquet Bloom filters and bucketing for efficient lookups and joins."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Erasure and incremental jobs run point lookups on these columns in large tables.
ID_COLUMNS = ("user_id", "idfv", "synthetic_id", "idfa", "user_key", "id")


def indexed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with Bloom filters on the ID columns, sized adaptively per row group.

    IDs are not clustered, so min/max statistics cannot prune row groups. Bloom filters let a
    pushed-down ``IN`` predicate skip row groups that do not contain the IDs.
    """
    options = {"parquet.bloom.filter.adaptive.enabled": "true"}
    for column in set(ID_COLUMNS).intersection(df.columns):
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.fpp#{column}"] = "0.001"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = "10"
    return df.write.options(**options)


class BucketSpec(NamedTuple):
    """Bucketing and sorting by one column. Tables with the same spec join without a shuffle."""

    column: str
    count: int

    def write(self, df: DataFrame, path: str) -> None:
        # Use one task per bucket so that each bucket is written as a single sorted file.
        writer = indexed_writer(df.repartition(self.count, self.column))
        with _temporary_catalog_table(df.sparkSession) as table_name:
            bucketed_writer = writer.bucketBy(self.count, self.column).sortBy(
                self.column
            )
            bucketed_writer.saveAsTable(table_name, "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.count} BUCKETS "
                f"LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
    """
    table_name = f"cohortkit_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
