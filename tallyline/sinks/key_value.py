"""Key-value stores for serving results. Writes overwrite the entire value, so they are idempotent."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from typing import Any, Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyline.sinks.keyed_table import KeyedTable

REDIS_PORT = 6379
PASSWORD_ENV_VAR = "REDIS_PASSWORD"


class KeyValueStore(Protocol):
    def set_hash_fields(self, fields: DataFrame) -> None:
        """For each row, set ``field`` to ``value`` in the hash stored at ``key``."""

    def set_expiring(self, entries: DataFrame) -> None:
        """For each row, set ``key`` to ``value`` with a TTL of ``ttl_ms``."""


@dataclass(frozen=True)
class RedisAddress:
    """Redis client factory. The password is read from the executor's environment, never serialized with a task."""

    host: str
    port: int = REDIS_PORT
    tls: bool = False

    def __call__(self) -> Any:
        try:
            import redis
        except ImportError as exc:
            raise ImportError(
                "writing to Redis needs the redis package on every executor"
            ) from exc
        return redis.Redis(
            self.host,
            self.port,
            password=os.environ.get(PASSWORD_ENV_VAR),
            ssl=self.tls,
        )


@dataclass(frozen=True)
class RedisStore:
    """Writes to Redis from the executors, using one connection per task and pipelined commands."""

    connect: Callable[[], Any]
    commands_per_request: int = 1000

    def set_hash_fields(self, fields: DataFrame) -> None:
        self._send(
            fields.select("key", "field", "value"),
            lambda pipe, row: pipe.hset(row.key, row.field, row.value),
        )

    def set_expiring(self, entries: DataFrame) -> None:
        df = entries.select("key", "value", "ttl_ms")
        self._send(df, lambda pipe, row: pipe.set(row.key, row.value, px=row.ttl_ms))

    def _send(self, df: DataFrame, enqueue_command: Callable[[Any, Row], Any]) -> None:
        connect = self.connect
        chunk_size = self.commands_per_request

        def send_partition(partition: Iterator[Row]) -> None:
            if not (chunk := list(islice(partition, chunk_size))):
                return
            with closing(connect()) as client:
                while chunk:
                    pipe = client.pipeline(transaction=False)
                    for row in chunk:
                        enqueue_command(pipe, row)
                    pipe.execute()
                    chunk = list(islice(partition, chunk_size))

        df.dropna().foreachPartition(send_partition)


class TableStore:
    """Key-value store backed by Parquet tables in a shared directory, for backfills and deployments without Redis."""

    def __init__(self, path: str):
        self._hashes = KeyedTable(
            f"{path}/hashes", "key string, field string, value string", ["key", "field"]
        )
        self._expiring = KeyedTable(
            f"{path}/expiring",
            "key string, value string, ttl_ms bigint, written_ms bigint",
            ["key"],
        )

    def set_hash_fields(self, fields: DataFrame) -> None:
        self._hashes.merge_next(fields.dropna(subset=["key", "field", "value"]))

    def set_expiring(self, entries: DataFrame) -> None:
        timestamped_df = entries.withColumn(
            "written_ms", F.unix_millis(F.current_timestamp())
        )
        self._expiring.merge_next(
            timestamped_df.dropna(subset=["key", "value", "ttl_ms"]),
            on_rewrite=_filter_unexpired,
        )

    def hash_fields(self, spark: SparkSession) -> DataFrame:
        return self._hashes.read(spark)

    def live_entries(self, spark: SparkSession) -> DataFrame:
        return _filter_unexpired(self._expiring.read(spark))


def _filter_unexpired(entries: DataFrame) -> DataFrame:
    return entries.filter(
        F.unix_millis(F.current_timestamp()) - F.col("written_ms") < F.col("ttl_ms")
    )


def resolve_store(address: str) -> KeyValueStore:
    """Return a Redis store for ``redis://host[:port]`` (``rediss://`` for TLS), or a table store for any other path."""
    url = urlsplit(address)
    if url.scheme not in ("redis", "rediss"):
        return TableStore(address)
    if url.password:
        raise ValueError(
            f"pass the password in {PASSWORD_ENV_VAR}; addresses end up in logs"
        )
    return RedisStore(
        RedisAddress(url.hostname, url.port or REDIS_PORT, tls=url.scheme == "rediss")
    )
