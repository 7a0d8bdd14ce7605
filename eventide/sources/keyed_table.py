"""A stored table with one row per key, kept current by merging batch after batch into it.

Keys are dealt into buckets. A merge reads and writes only the buckets that its batch touches, into a folder of its own,
and then adds a line to the record of merges. Only what the record names counts, so a merge that is stopped
leaves no trace, and one that is repeated does nothing. Nothing stored is ever changed or removed; what newer merges have
replaced may be removed by the table's owner. One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from functools import reduce
from operator import or_
from typing import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_RECORD = "number long, batch string, merge string, current map<string, string>"


def replaced(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """The stored rows with those of ``updates`` in place of rows with the same key."""
    return stored.join(updates.select(key), key, "left_anti").select(updates.columns).unionByName(updates)


class KeyedTable:
    """The keyed table in the folder ``path``; ``schema`` names its columns, ``key`` the one that is never null.

    ``buckets`` should be so many that one of them fits a task, and must stay the same for one table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = 32):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets
        self.schema, self._merged = StructType.fromDDL(schema), None

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def record(self) -> DataFrame | None:
        """The merges so far: number, batch, name, and for each bucket the merge that wrote it last."""
        try:
            return self.spark.read.schema(_RECORD).parquet(f"{self.path}/record")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _known(self) -> tuple[set[str], int, dict[int, str]]:
        """The batches merged, how many they are, and each bucket's latest merge; read once, as there is one writer."""
        if self._merged is None:
            record = self.record()
            lines = [] if record is None else record.select("batch", "number").collect()
            number = max((r["number"] for r in lines), default=0)
            last = record.where(F.col("number") == number).first()["current"] if lines else {}
            current = {int(bucket): merge for bucket, merge in last.items()}
            self._merged = {r["batch"] for r in lines}, number, current
        return self._merged

    def _read(self, current: dict[int, str]) -> DataFrame:
        """The rows of the given buckets, each as its merge wrote it."""
        if not current:
            return self.spark.createDataFrame([], self.schema)
        own = defaultdict(list)
        for bucket, merge in current.items():
            own[merge].append(bucket)
        schema = StructType([*self.schema.fields, StructField("merge", StringType()), StructField("key_bucket", IntegerType())])
        rows = (self.spark.read.schema(schema).option("basePath", f"{self.path}/rows")
                .parquet(*[f"{self.path}/rows/merge={merge}" for merge in own]))
        latest = reduce(or_, [(F.col("merge") == merge) & F.col("key_bucket").isin(buckets) for merge, buckets in own.items()])
        return rows.where(latest).select(self.schema.names)

    def rows(self) -> DataFrame:
        """The table as it is now."""
        return self._read(self._known()[2])

    def has(self, batch: str) -> bool:
        """Whether the batch of this name was merged."""
        return batch in self._known()[0]

    def merge(self, batch: str, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
              emitted: DataFrame | None = None) -> bool:
        """Merge ``updates`` under the name ``batch``; False if that was done before.

        ``combine(stored, updates)`` makes the new rows from the stored ones of the touched buckets; by default updates
        replace rows with their key, of which they have one each. ``emitted`` are results to be kept along with the merge,
        for :meth:`results`: they count only if the merge does. Updates without a key are left out.
        """
        if self.has(batch):
            return False
        merge, (batches, number, current) = uuid.uuid4().hex, self._known()
        # Read three times below; what made them may be a long job.
        updates = updates.where(F.col(self.key).isNotNull()).persist(StorageLevel.DISK_ONLY)
        touched = [r[0] for r in updates.select(self._bucket()).distinct().collect()]  # at most ``buckets``
        if emitted is not None:
            emitted.write.parquet(f"{self.path}/results/merge={merge}")
        if touched:
            stored = self._read({b: current[b] for b in touched if b in current})
            new = combine(stored, updates) if combine else replaced(stored, updates, self.key)
            (new.select(self.schema.names).withColumn("key_bucket", self._bucket()).repartition("key_bucket")
             .write.partitionBy("key_bucket").parquet(f"{self.path}/rows/merge={merge}"))
        updates.unpersist()
        current = {**current, **dict.fromkeys(touched, merge)}
        line = [F.lit(number + 1).cast("long").alias("number"), F.lit(batch).alias("batch"), F.lit(merge).alias("merge"),
                F.from_json(F.lit(json.dumps(current)), "map<string, string>").alias("current")]
        self.spark.range(0, 1, 1, 1).select(*line).write.mode("append").parquet(f"{self.path}/record")
        self._merged = batches | {batch}, number + 1, current
        return True

    def results(self, schema: str) -> DataFrame:
        """What the recorded merges emitted, with the columns of ``schema``."""
        record, fields = self.record(), StructType.fromDDL(schema)
        if record is None:
            return self.spark.createDataFrame([], fields)
        every = self.spark.read.schema(StructType.fromDDL(f"{schema}, merge string")).parquet(f"{self.path}/results")
        return every.join(record.select("merge"), "merge", "left_semi").select(fields.names)


def merge_stream(stream: DataFrame, table: KeyedTable, checkpoint: str,
                 step: Callable[[DataFrame, DataFrame], tuple[DataFrame | None, DataFrame]],
                 combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Take ``stream`` batch by batch into ``table`` until its present end.

    ``step(batch, stored)`` returns what the batch emits and the rows it updates, from the batch and the table before it;
    ``combine`` is as for :meth:`KeyedTable.merge`.
    A query that stopped goes on from ``checkpoint``; a batch that it repeats was either recorded or left no trace.
    """
    def merge(batch: DataFrame, number: int) -> None:
        if not table.has(str(number)):
            emitted, updates = step(batch, table.rows())
            table.merge(str(number), updates, combine, emitted)

    (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())
