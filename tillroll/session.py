"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def recommended_conf(cores: int = 8) -> dict[str, str]:
    """Settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time (a small side becomes a
    broadcast once its real size is known), coalesces small shuffle
    partitions and splits skewed ones.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, 2 * cores)),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming state (first arrival per transaction ID) can outgrow the
        # heap at scale; RocksDB keeps it on local disk, checkpointed.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str = "local[*]", app: str = "tillroll",
                  cores: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**recommended_conf(cores), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or streaming checkpoints put them
    there, never in a machine-local temporary folder, so that they survive
    the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared working folder for one run."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder with a reliable checkpoint and
    return a DataFrame that reads it back, cutting its lineage.

    Used where one intermediate feeds several passes (sampling for bucket
    boundaries, counts, joins) so the raw data is read and deduplicated only
    once, and a lost executor costs a re-read of the checkpoint rather than a
    recomputation from the raw table.  Never a machine-local checkpoint.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(df.sparkSession), "checkpoints"))
    return df.checkpoint(eager=True)
