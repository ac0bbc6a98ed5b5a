"""Versioned output folders with an append-only run log."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()), T.StructField("rows", T.LongType())])


@dataclass
class Run:
    run_id: str
    path: str


class VersionedOutput:
    """``<base>/run=<id>/`` per run, and ``<base>/_runs`` logging committed runs."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.base}/_runs"

    def new_run(self) -> Run:
        now = dt.datetime.now(dt.timezone.utc)
        run_id = now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        return Run(run_id, f"{self.base}/run={run_id}")

    def commit(self, run: Run, rows: int | None = None) -> None:
        """Publish a finished run by appending it to the run log."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(run.run_id, run.path, now, rows)], RUN_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def latest(self) -> Run | None:
        """The newest committed run, or None before the first commit."""
        try:
            log = self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.log_path)
            row = log.agg(F.max_by(F.struct("run_id", "path"), "run_id").alias("r")).first()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        if row is None or row["r"] is None:
            return None
        return Run(row["r"]["run_id"], row["r"]["path"])
