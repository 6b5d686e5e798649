"""Session settings and the shared work folder.

Jobs that write (stores, exports, stream checkpoints, lineage cuts) put their
files under the cluster's shared checkpoint folder, `spark.checkpoint.dir`.
On a cluster that setting must name a shared file system. Only a local-mode
session without it gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on or benefits from. UTC keeps date partitions and
# printed times independent of the machine; AQE coalesces small shuffles,
# splits skewed join partitions and turns small joins into broadcasts at run
# time, after the real sizes are known.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "fleetpulse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts.

    Reads `spark.checkpoint.dir` (or a folder set on the context). A local-mode
    session without one gets a fresh temporary folder; any other session must
    name a shared one, because executors on other machines cannot see a
    machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
