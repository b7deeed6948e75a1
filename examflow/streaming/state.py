"""Append-only targets for ``foreachBatch`` sinks, and the stream runner.

Every micro-batch writes only the rows it produces, into a partition named after its
id, so a retried micro-batch replaces exactly its own output (an exactly-once effect
on at-least-once delivery) and its cost does not grow with the table. The current
state is resolved when read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from examflow.session import scratch_path


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stream, under the shared checkpoint folder."""
    return scratch_path(spark, f"streams/{name}-{uuid.uuid4().hex[:12]}")


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop. Rerunning with the same
    checkpoint resumes after the last committed micro-batch."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


class AppendLog:
    """Append-only table with one partition per micro-batch id (``<path>/micro_batch=<n>``).

    A micro-batch writes only its own rows; a retry overwrites only its own partition,
    so replays add nothing, and the cost of a micro-batch is that of its own rows,
    whatever the size of the table. ``read(upto=n)`` returns the rows of micro-batches
    up to n.
    """

    PART = "micro_batch"

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{self.PART}={batch_id}")

    def written(self, batch_id: int) -> DataFrame:
        """Rows that this micro-batch wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{self.PART}={batch_id}")

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read_tagged(self, upto: int | None = None) -> DataFrame:
        """Rows with the id of the micro-batch that wrote them (column ``micro_batch``)."""
        from pyspark.sql.utils import AnalysisException

        empty = self._empty()
        # The declared schema spares reading every file footer on each micro-batch.
        full = StructType([*empty.schema.fields, StructField(self.PART, IntegerType())])
        try:
            df = self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        except AnalysisException:
            return empty.withColumn(self.PART, F.lit(None).cast("int"))
        if upto is not None:
            df = df.where(F.col(self.PART) <= upto)
        return df

    def read(self, upto: int | None = None) -> DataFrame:
        return self.read_tagged(upto).select(*self._empty().columns)


class KeyedLog:
    """Rows recomputed per key, stored append-only: each micro-batch writes the rows of
    the keys it touched (``rows/``) and the touched keys themselves (``keys/``).

    A key's current rows are those written by the newest micro-batch that touched it,
    so a key may lose rows (or all of them) in a later micro-batch. Resolving that is
    one aggregate over the key log and one join; no micro-batch rewrites the rows of
    keys it did not touch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keys: list[str]):
        self.rows = AppendLog(spark, f"{path.rstrip('/')}/rows", schema)
        key_types = ", ".join(f"{k} {t}" for k, t in ((f.name, f.dataType.simpleString())
                                                      for f in self.rows._empty().schema.fields) if k in keys)
        self.keys = AppendLog(spark, f"{path.rstrip('/')}/keys", key_types)
        self.key_names = list(keys)

    def write(self, rows: DataFrame, touched: DataFrame, batch_id: int) -> None:
        # Keys first: should the rows write fail, the retry rewrites both.
        self.keys.write(touched.select(*self.key_names).distinct(), batch_id)
        self.rows.write(rows, batch_id)

    def written(self, batch_id: int) -> DataFrame:
        """Rows of all keys that this micro-batch touched, as it wrote them."""
        return self.rows.written(batch_id)

    def current(self, upto: int | None = None) -> DataFrame:
        part = AppendLog.PART
        newest = self.keys.read_tagged(upto).groupBy(*self.key_names).agg(F.max(part).alias(part))
        rows = self.rows.read_tagged(upto)
        return rows.join(newest, [*self.key_names, part], "left_semi").select(*self.rows._empty().columns)


class KeyedHistory:
    """All rows seen so far, laid out by a hash of their key.

    A micro-batch adds its rows to the buckets of its keys (``bucket=<b>/micro_batch=<n>``)
    and reads back just those buckets, so its cost follows the keys that it touches and not
    the stream's age. A retry overwrites only what its first attempt wrote. Choose
    ``buckets`` so that one bucket's history is read in seconds; it can't be changed later.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, key: str, buckets: int = 16):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets
        self.schema = spark.createDataFrame([], schema).schema

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        placed = rows.select(*self.schema.names, self._bucket().alias("bucket"), F.lit(batch_id).alias(AppendLog.PART))
        (placed.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", AppendLog.PART).parquet(self.path))

    def of(self, keys: DataFrame, upto: int) -> DataFrame:
        """Rows of these keys from micro-batches up to ``upto``."""
        keys = keys.select(self.key).distinct()
        touched = sorted(r[0] for r in keys.select(self._bucket()).distinct().collect())
        if not touched:
            return self.spark.createDataFrame([], self.schema)
        # Naming the buckets spares listing the files of all others.
        only = f"{self.path}/bucket={{{','.join(map(str, touched))}}}"
        full = StructType([*self.schema.fields, StructField("bucket", IntegerType()), StructField(AppendLog.PART, IntegerType())])
        rows = self.spark.read.schema(full).option("basePath", self.path).parquet(only)
        return rows.where(F.col(AppendLog.PART) <= upto).join(keys, self.key, "left_semi").select(*self.schema.names)
