"""Relational input and output over JDBC: partitioned scans, SELECT results as text, appends and polling.

Connection settings and credentials are always supplied by the caller. Reads are split into id ranges so several
connections read in parallel (one per partition) and Spark pushes filters and column pruning into each range's
query. Errors raise: a failed query never looks like an empty or short table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from threading import Event
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.functions.text import encode_row


@dataclass(frozen=True)
class Connection:
    """Where and how to connect; ``properties`` carries user, password, driver and any dialect options."""

    url: str
    properties: dict = field(default_factory=dict)

    def options(self) -> dict:
        return {"url": self.url, **self.properties}


def read_by_ranges(spark: SparkSession, conn: Connection, table: str, *, column: str, lower: int, upper: int,
                   partitions: int, fetch_size: int = 10_000) -> DataFrame:
    """``table`` (or ``(query) alias``) read as ``partitions`` parallel id ranges over [lower, upper].

    Rows outside the bounds are still read (by the first and last range); the bounds only shape the split, so the
    result never depends on them.
    """
    reader = spark.read.format("jdbc").options(**conn.options())
    return (reader.option("dbtable", table).option("partitionColumn", column)
            .option("lowerBound", str(lower)).option("upperBound", str(upper))
            .option("numPartitions", str(partitions)).option("fetchsize", str(fetch_size)).load())


def id_bounds(spark: SparkSession, conn: Connection, table: str, column: str) -> tuple[int, int]:
    """Smallest and largest ``column`` value, from one aggregate query run by the database."""
    row = (spark.read.format("jdbc").options(**conn.options())
           .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").load().first())
    return (int(row[0]) if row[0] is not None else 0, int(row[1]) if row[1] is not None else 0)


def read_table_parallel(spark: SparkSession, conn: Connection, table: str, *, column: str,
                        partitions: int) -> DataFrame:
    """The whole table, split into ``partitions`` id ranges between its actual bounds."""
    lo, hi = id_bounds(spark, conn, table, column)
    return read_by_ranges(spark, conn, table, column=column, lower=lo, upper=hi + 1, partitions=partitions)


def select_rows(spark: SparkSession, conn: Connection, sql: str, *, column: str | None = None,
                lower: int | None = None, upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Run a SELECT and return every row encoded as ``name_value:`` text (column order, null as ``null``).

    With ``column`` and bounds the query is read as parallel ranges of that column. Result column names must be
    unique.
    """
    table = f"({sql}) q"
    if column is None:
        df = spark.read.format("jdbc").options(**conn.options()).option("dbtable", table).load()
    else:
        df = read_by_ranges(spark, conn, table, column=column, lower=lower, upper=upper, partitions=partitions)
    return encode_result(df)


def encode_result(df: DataFrame) -> DataFrame:
    """A query result with ``line`` added: every column as ``name_value:`` text; column names must be unique."""
    if len({c.lower() for c in df.columns}) != len(df.columns):
        raise ValueError(f"result columns must be unique: {df.columns}")
    return df.select(*df.columns, encode_row(df).alias("line"))


def append(df: DataFrame, conn: Connection, table: str, *, batch_size: int = 1_000,
           max_connections: int | None = None) -> None:
    """Plain INSERT of every row (no upsert); ``max_connections`` caps concurrent writers."""
    out = df.repartition(max_connections) if max_connections else df  # the work before keeps all its tasks
    (out.write.format("jdbc").options(**conn.options()).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode("append").save())


def append_new(df: DataFrame, existing: DataFrame, conn: Connection, table: str, *, key: str, **options) -> None:
    """Append only rows whose ``key`` is not already in ``existing`` (the target), so a replay adds nothing."""
    append(df.join(existing.select(key), key, "left_anti"), conn, table, **options)


def poll(spark: SparkSession, read: Callable[[SparkSession], DataFrame],
         sink: Callable[[DataFrame, int], None], checkpoint: str, interval: str = "1 second"):
    """Start a query that reads the whole table every ``interval`` and hands each snapshot to ``sink``.

    Each tick is one micro-batch; its batch id becomes the snapshot's ``poll_id``. Unchanged rows are emitted
    again (a snapshot, not a change feed). A read error fails the query. ``StreamingQuery.stop()`` ends it.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def each_tick(_: DataFrame, batch_id: int) -> None:
        snapshot = read(spark).withColumn("poll_id", F.lit(batch_id).cast("long"))
        sink(snapshot, batch_id)

    return (ticks.writeStream.foreachBatch(each_tick).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


def poll_times(spark: SparkSession, read: Callable[[SparkSession], DataFrame], path: str, times: int,
               interval: str = "1 second") -> DataFrame:
    """Poll a table ``times`` times, a read each ``interval``, and return all snapshots with their ``poll_id``.

    Snapshots are landed in the folder ``path``. Another call with the same folder, after a stop, goes on with the polls
    that are missing; what a stopped poll had written doesn't count.
    """
    done, schema = Event(), read(spark).withColumn("poll_id", F.lit(0).cast("long")).schema

    def land(snapshot: DataFrame, number: int) -> None:
        if number < times:
            snapshot.drop("poll_id").write.mode("append").parquet(f"{path}/polls/try={time.time_ns()}/poll_id={number}")
        if number >= times - 1:
            done.set()

    query = poll(spark, read, land, f"{path}/checkpoint", interval)
    while not done.wait(0.05):
        if not query.isActive:
            query.awaitTermination()  # raises what ended it
            break
    query.stop()
    landed = spark.read.schema(StructType([*schema.fields, StructField("try", LongType())])).parquet(f"{path}/polls")
    # Of a poll that was repeated after a stop, only the last try is whole.
    tries = landed.groupBy("poll_id").agg(F.max("try").alias("try"))
    return landed.join(F.broadcast(tries), ["poll_id", "try"]).select(schema.names)
