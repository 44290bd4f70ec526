"""Spark session settings and the shared scratch folder for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written against.  AQE re-plans joins
# at run time (broadcast only when the measured side is small, skew-join
# splitting for hot shops), and the session zone is pinned so that casts
# between zoned and wall-clock times never depend on the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fieldsales",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``master`` and ``shuffle_partitions`` those of ``spark-submit`` and
    the cluster's configuration hold.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    Jobs that cut lineage or keep streaming progress write below it.  A
    cluster names it with ``spark.checkpoint.dir`` (or
    ``SparkContext.setCheckpointDir``); without one, a cluster job fails
    loudly instead of writing to a machine-local folder.  Only a local-mode
    session, whose executors all run in this process, gets a fresh folder on
    this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            # Local mode: every executor is a thread of this one process, so a
            # fresh folder on this machine is shared by all of them.
            import tempfile
            root = tempfile.mkdtemp(prefix="fieldsales-checkpoints-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the session")
    return root


_given: list[str] = []   # every scratch folder that this process has named


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root, unique to this call."""
    path = f"{checkpoint_root(spark).rstrip('/')}/fieldsales-{name}-{uuid.uuid4().hex}"
    _given.append(path)
    return path


def clear_scratch(spark: SparkSession) -> None:
    """Delete the intermediate tables that jobs of this process have left in the checkpoint folder.

    Results that were not written or collected yet read from them, so call this last.
    """
    for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, _given):
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _given.clear()
