"""Spark session settings and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or publish versioned outputs write
below the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
on shared storage (HDFS, object store) so that any executor can read what another one
wrote, and so that work survives the loss of an executor.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from runtime sizes, splits
# skewed shuffle partitions and coalesces small ones, so the shuffle partition count
# can be set for the largest input and still give small tasks on small inputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (seen sign-in pairs) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# For a cluster reading on the order of 100 TB: enough shuffle partitions that each
# holds roughly the advisory size before AQE coalesces them.
CLUSTER_CONF = {"spark.sql.shuffle.partitions": "20000"}


def build_session(master: str = "local[*]", app_name: str = "cohortlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a machine-local folder would not survive the
    loss of the executor that wrote it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running "
            "jobs that keep checkpoints or publish outputs")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable by pointing the context at ``shared_dir``."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for one job and one input, below the shared folder.

    ``identity`` (for example the source folder and the course) is hashed, so runs
    over different inputs never share checkpoints or outputs.
    """
    digest = hashlib.sha1("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/cohortlens/{job}/{digest}"
