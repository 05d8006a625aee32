"""Session settings and storage locations for the jobs."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analyses rely on: UTC dates, adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting) and no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "wardbook", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only
    in local mode, when it is unset, a fresh local folder is taken and set as
    the session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if root:
        if context is not None and context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if context is not None and context.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="wardbook-")
        context.setCheckpointDir(local)
        spark.conf.set("spark.checkpoint.dir", local)
        return local
    raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def _context(spark: SparkSession):
    # Sessions connected to a remote server have no local SparkContext.
    try:
        return spark.sparkContext
    except Exception:
        return None


def run_location(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/wardbook-runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size range-partitioned steps."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200") or "200"
    try:
        return max(1, int(value))
    except ValueError:
        return 200
