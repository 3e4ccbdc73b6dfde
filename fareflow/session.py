"""Session helpers: a configured SparkSession and the shared working folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or stage intermediate tables
need a folder every executor can reach. On a cluster that folder is named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Only
when the session names none (a local or test session) is one chosen here, under
the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "fareflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the queries assume.

    Adaptive execution stays on so that shuffle partitions coalesce and skewed
    joins split at run time. The Spark UI is off: batch jobs need no web page.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove checkpoint files once the DataFrames that use them are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if value:
        return value
    try:
        value = spark.conf.get(CHECKPOINT_CONF, None)
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared working folder, making sure checkpoints go there.

    The folder named by ``spark.checkpoint.dir`` is used as is. When the session
    names none, a folder under ``spark.sql.warehouse.dir`` is set as the
    checkpoint folder for this session.
    """
    sc = spark.sparkContext
    base = _configured_checkpoint_dir(spark)
    if base is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_fareflow_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    shared_dir(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared working folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
