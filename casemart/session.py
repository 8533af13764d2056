"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their working tables there.  It must be set by
    the deployment; a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: configure a shared folder (for example on HDFS or an object store)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> bool:
    """Point ``DataFrame.checkpoint`` at ``spark.checkpoint.dir`` if nothing else is set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
    return True


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the checkpoint folder for a job's own output."""
    suffix = "/".join(p.strip("/") for p in parts if p)
    return f"{checkpoint_root(spark)}/casemart/{suffix}/{uuid.uuid4().hex}" if suffix else \
        f"{checkpoint_root(spark)}/casemart/{uuid.uuid4().hex}"
