"""Message topics backed by Kafka or a Parquet directory. Both produce the ``schemas.MESSAGES`` schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.schemas import MESSAGES
from tallyline.sources.tables import stream_parquet, table_path

KAFKA_SCHEME = "kafka://"
MAX_TOPIC_PARTITIONS = 65_536


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with sequence numbers that are global across partitions."""

    path: str
    arrival_order = ("seq",)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(MESSAGES)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession, **limits: int) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGES, **limits)

    def step_order(self, by_partition: bool = False) -> str:
        """Return the ordering column used to split a backlog into steps."""
        return "seq"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed to it and may contain credentials.

    A new job starts from the latest offsets, and a restarted job resumes from its checkpoint. Offsets only
    order messages within a partition, so timestamps are used to order them across partitions.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    arrival_order = ("arrival_ms", "seq")

    def reader_options(self) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
        }
        return {**defaults, **self.options}

    def step_order(self, by_partition: bool = False) -> str:
        """Return the timestamp column, or ``seq`` for strict partition order, which producer clock skew can break."""
        return "seq" if by_partition else "arrival_ms"

    def read(self, spark: SparkSession) -> DataFrame:
        options = {**self.reader_options(), "startingOffsets": "earliest"}
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession, **limits: int) -> DataFrame:
        # Set minPartitions so that a skewed partition is not read and parsed by a single task.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            reader.options(**limits | self.reader_options()).load()
        )


Topic = FolderTopic | KafkaTopic


def resolve_topic(
    address: str, kafka_options: Mapping[str, str] | None = None
) -> Topic:
    """Resolve ``kafka://host:port[,host:port]/name`` to a Kafka topic, and any other path to a Parquet topic."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic")
    return KafkaTopic(servers, name, kafka_options or {})


def stored_topic(data_dir: str, table: str) -> FolderTopic:
    """Return a topic backed by one of the stored tables."""
    return FolderTopic(table_path(data_dir, table))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is unique within the topic and increases within each partition."""
    return records.select(
        (F.col("offset") * MAX_TOPIC_PARTITIONS + F.col("partition") + 1).alias("seq"),
        F.col("partition").alias("partition_no"),
        F.unix_millis("timestamp").alias("arrival_ms"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )
