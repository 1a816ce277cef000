"""Session settings the library relies on, and its shared scratch area.

Every job calls :func:`configure` first. Timestamps are stored as
``TIMESTAMP_NTZ`` holding UTC wall-clock values; parsing offsets and epochs
passes through zoned ``TIMESTAMP`` values, so the session zone must be UTC.
JSON payloads keep the last value of a repeated key, which the variant parser
only does when duplicate keys are allowed. Cached intermediate results may be
re-partitioned by adaptive execution.

Intermediate tables (global orderings, snapshots) are written below the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``. On a cluster the
library never invents a machine-local folder: when the setting is missing it
raises. Only a local-mode session, whose tasks all run on one machine, falls
back to a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Jobs that keep an intermediate result for several outputs (quarantine
    # and accepted rows, report and rows) let adaptive execution size the
    # kept data's partitions, as it does for uncached shuffles.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; the SparkContext checkpoint folder
    is used when only that one was set programmatically.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # Local mode runs every task on this machine, so a private folder is shared.
        root = tempfile.mkdtemp(prefix="usagelake-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the scratch root for one intermediate table."""
    return f"{scratch_root(spark)}/usagelake/{name}-{uuid.uuid4().hex}"
