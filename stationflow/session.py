"""Session settings and the shared folder jobs write intermediate state to.

Jobs that write (stream checkpoints, quarantine folders, published messages) need
a folder every executor and a restarted driver can see. They use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session with that setting
unset gets a fresh folder of its own; a cluster session without it is an error,
because a machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a verification job benefits from at scale. The parse is CPU-bound, so
# input splits are kept moderate; AQE coalesces the few shuffles the reports have;
# zstd shrinks shuffled JSON text (duplicate detection shuffles payloads) several-fold.
RECOMMENDED_CONF = {
    "spark.io.compression.codec": "zstd",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stationflow", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the recommended settings; entries of ``conf`` override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (see the module docstring)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no SparkContext; only the setting counts.
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set") from None
    root = sc.getCheckpointDir() or configured
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their "
            "checkpoints and intermediate tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
