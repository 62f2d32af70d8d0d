"""Spark session settings and the shared checkpoint folder.

The settings below are the ones the queries are tuned for: adaptive execution (runtime
broadcast of small join sides, skew splitting, partition coalescing), UTC time, and Arrow
for the few pandas-backed operators. On a cluster the session is usually built by the
platform; `recommended_conf` lists what to ask for.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime broadcast is decided on measured shuffle sizes, so a join side is only
    # broadcast once its real size is known to be below this bound.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Python workers (the blocked matrix operators) get one math-library thread each:
    # Spark already runs one task per core, and idle BLAS threads spinning beside busy
    # tasks slow everything else on the executor.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def recommended_conf() -> dict[str, str]:
    """Settings the queries assume; merge them into a cluster's session configuration."""
    return dict(RECOMMENDED_CONF)


def build_session(
    master: str | None = None,
    app_name: str = "marquee",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = recommended_conf()
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Checkpoints, streaming state and intermediate tables go below it, so they survive the
    loss of an executor. The setting must point to storage every node can read.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        # A local session is one machine: its own temporary folder is shared by all tasks.
        root = tempfile.mkdtemp(prefix="marquee-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it to a folder shared by all executors"
        )
    root = root.rstrip("/")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing path below the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet below the checkpoint folder and read back. Later steps neither
    compute it again nor depend on the executors that made it."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scale_conf(
    input_bytes: int,
    total_cores: int,
    target_partition_bytes: int = 512 * 1024 * 1024,
) -> dict[str, str]:
    """Partition settings for a given input size on a given cluster.

    Shuffle partitions start at about one per `target_partition_bytes` of input (at least
    two per core); adaptive execution then merges small ones and
    splits skewed ones at runtime. Scan splits are sized the same way, so a task reads and
    shuffles amounts that fit in executor memory at any scale.
    """
    n = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    size = f"{target_partition_bytes // (1024 * 1024)}MB"
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * target_partition_bytes // (1024 * 1024)}MB",
    }
