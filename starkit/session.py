"""Session settings and the shared folder jobs write their intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and splits skewed
# partitions at run time; the session time zone is UTC because every timestamp is UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starkit", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables: the session's checkpoint folder.

    It comes from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``). A local
    session without one gets a fresh folder of its own, since its only machine is the
    cluster; any other session without one is a configuration error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="starkit-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/starkit/{job}/{uuid.uuid4().hex}"
