"""A table kept current by a stream, of which each micro-batch rewrites only what it touches.

Rows lie in buckets by the hash of their key.  Batch ``n`` merges its rows into the
buckets that they fall into, as the newest committed batches before ``n`` left them, and
writes these to ``<base>/batch=<n>-<attempt>/bucket=<k>/``.  One append to the log
``<base>/_log`` commits them all.  A batch that is re-run after a failure starts again
from the same earlier buckets, so it gives the same table, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Part of the layout on disk: a table keeps the number that it was begun with.
BUCKETS = 64
# Ends the logged path of a bucket that a batch left without rows, and so without a folder.
EMPTY = "/empty"

LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                           T.StructField("bucket", T.IntegerType()),
                           T.StructField("path", T.StringType())])


class StateTable:
    def __init__(self, spark: SparkSession, base: str, schema: T.StructType, key: str = "email"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.key = key

    @property
    def log_path(self) -> str:
        return f"{self.base}/_log"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int")

    def _log(self) -> DataFrame | None:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
            log.limit(1).collect()
            return log
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def bucket_paths(self, before_batch: int | None = None) -> dict[int, str]:
        """The newest committed folder of each bucket (before ``before_batch`` if given)."""
        log = self._log()
        if log is None:
            return {}
        if before_batch is not None:
            log = log.where(F.col("batch_id") < before_batch)
        newest = log.groupBy("bucket").agg(F.max(F.struct("batch_id", "path")).alias("last"))
        return {row["bucket"]: row["last"]["path"] for row in newest.collect()
                if not row["last"]["path"].endswith(EMPTY)}

    def next_batch(self) -> int:
        """A number after all committed batches, for changes that no stream numbers."""
        log = self._log()
        return 0 if log is None else log.agg(F.max("batch_id")).first()[0] + 1

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return [row["bucket"] for row in rows.select(self._bucket().alias("bucket")).distinct().collect()]

    def snapshot(self, keys: DataFrame | None = None) -> DataFrame:
        """The table as the newest committed batches left it; only the buckets of ``keys`` if given."""
        paths = self.bucket_paths()
        buckets = paths if keys is None else self._buckets_of(keys)
        return self._read([paths[bucket] for bucket in buckets if bucket in paths])

    def merger(self, merge: Callable[[DataFrame, DataFrame], DataFrame]):
        """A ``foreachBatch`` function applying ``merge(previous, batch)``.

        ``previous`` holds the rows of all buckets that the batch touches.  ``merge`` may
        change, replace or remove a key's rows.
        """

        def run(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                touched = self._buckets_of(batch)
                if not touched:
                    return
                known = self.bucket_paths(before_batch=batch_id)
                previous = self._read([known[bucket] for bucket in touched if bucket in known])
                merged = merge(previous, batch).select(*self.schema.names, self._bucket().alias("bucket"))
                path = f"{self.base}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
                # Few files for each bucket, and several tasks for a large one.
                merged.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(path)
                written = self.spark.read.schema(merged.schema).parquet(path).select("bucket").distinct().collect()
                filled = {row["bucket"] for row in written}
                entries = [(batch_id, bucket, f"{path}/bucket={bucket}" + ("" if bucket in filled else EMPTY))
                           for bucket in touched]
                self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
            finally:
                batch.unpersist()

        return run
