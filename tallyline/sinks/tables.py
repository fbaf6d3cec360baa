"""Parquet tables with atomic writes.

Spark's overwrite mode deletes the existing table before writing the new one, so a failure loses both, and a job
cannot read the table it is replacing. Here, each write commits a new subdirectory instead, and readers see
only committed data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.folders import Folder
from tallyline.operators.joins import join_on_keys


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
        )
        .limit(0)
    )


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else empty_table(spark, schema)
    )


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Atomically replace the table at ``path`` with ``df`` and return the stored data.

    The current version is ``path/version=N`` with the highest N. Older versions are retained for readers that
    are still using them.
    """
    spark = df.sparkSession
    version_dir = Folder(spark, next_version_path(spark, path))
    version_dir.create_once(df.write.partitionBy(*partition_by).parquet)
    return spark.read.schema(df.schema).parquet(version_dir.path).select(*df.columns)


def read_published(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version of a published table."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/version={_current_version(spark, path)}")


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Publish a new version that overwrites the partitions present in ``df`` and retains all others."""
    spark = df.sparkSession
    if _current_version(spark, path):
        existing_df = read_published(spark, path, df.schema)
        df = df.unionByName(
            join_on_keys(
                existing_df, df.select(*partition_by).distinct(), partition_by, "anti"
            )
        )
    return publish(df, path, partition_by)


def next_version_path(spark: SparkSession, path: str) -> str:
    return f"{path}/version={_current_version(spark, path) + 1}"


def _current_version(spark: SparkSession, path: str) -> int:
    return max(map(int, Folder(spark, path).labels("version")), default=0)


class AppendTable:
    """An append-only table with one ``batch=N`` partition per micro-batch, compatible with any Parquet reader."""

    def __init__(self, path: str, schema: str):
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, unless a previous attempt already committed it, and return the stored batch."""
        batch_dir = Folder(df.sparkSession, f"{self.path}/batch={batch_id}")
        batch_dir.create_once(df.select(*self.columns).write.parquet)
        return df.sparkSession.read.schema(self.schema).parquet(batch_dir.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_if_present(spark, self.path, self.schema).select(*self.columns)
