"""Session settings and the shared working folder used by jobs that store tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library expects: UTC session time (all timestamps
# of the source tables are UTC), adaptive execution for runtime re-planning of
# joins and skew, and the Spark UI off for batch runs.
#
# forceOptimizeSkewedJoin lets adaptive execution split a skewed join even when
# a later join of the same stage needs the original partitioning (it adds the
# one shuffle that restores it).  The enriched view chains two joins on the same
# keys, so without it a product key holding a large share of all patent rows
# would be joined by a single task.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tildeflow") -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; a
    job that needs it fails loudly when it is missing.  In local mode, where
    the driver and executors share one machine, an unset value is filled with
    a fresh folder of this run.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tildeflow-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tildeflow/{purpose}-{uuid.uuid4().hex}"
