"""Session settings and the shared work area.

Jobs that write (raw-zone snapshots, processed exports, stream checkpoints,
replaced tables) put their files under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. A job never falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a deployment should carry; build_session applies them for local
# runs and tests. AQE re-plans joins from runtime sizes and splits skewed
# shuffle partitions; the session time zone is pinned so that dates derived
# from timestamps do not depend on the machine; stream state (all distinct
# rows ever seen, for instance) lives in RocksDB on local disk rather than
# in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "pitchside", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the session sets none, the work area goes under the catalog's
    warehouse folder (``spark.sql.warehouse.dir``), which a cluster shares
    for its managed tables, and that folder becomes the checkpoint folder
    for the rest of the session.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_pitchside_work"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint()`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared work area."""
    return f"{checkpoint_root(spark)}/pitchside/{purpose}-{uuid.uuid4().hex}"


def new_table_name(purpose: str) -> str:
    return f"{purpose}_{uuid.uuid4().hex[:12]}"
