"""Session settings and the shared work folder.

Jobs that write intermediate tables (CSV round trips, materialized scans,
stream checkpoints) put them under the folder named by the session's
``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of any executor.  Only local sessions without that
setting get a private scratch folder, created once per process.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs rely on.

    UTC session time keeps timestamp formatting stable in CSV output;
    the time functions themselves do not depend on it.  AQE coalesces
    small shuffle partitions and splits skewed ones at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for materialized tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh scratch folder, which
    is also registered as its checkpoint folder.  A cluster session
    without one is an error: a machine-local folder would not survive
    executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running plume jobs")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="plume-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, unique to this call, under the shared folder."""
    return os.path.join(checkpoint_dir(spark), "plume-work", f"{name}-{uuid.uuid4().hex[:12]}")
