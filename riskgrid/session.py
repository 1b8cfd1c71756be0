"""Session helpers: a ready SparkSession and shared output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one with settings this package relies on.

    ANSI mode stays on; the session time zone is pinned to UTC so that
    wall-clock timestamps (``timestamp_ntz``) never shift, and adaptive query
    execution is enabled so that joins and shuffles re-plan at run time.
    """
    builder = SparkSession.builder.appName("riskgrid")
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and outputs below it. When it is unset
    and Spark runs in local mode (a single machine), a fresh folder is made
    and registered; on a cluster an unset value is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="riskgrid-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/riskgrid/{name}-{uuid.uuid4().hex[:12]}"
