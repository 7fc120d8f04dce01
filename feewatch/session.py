"""Session construction and the shared working folder.

Jobs that must write intermediate or published data (reports, stored tables, stream checkpoints)
put it under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, so work written there survives the loss of any single machine.  Only in local mode,
and only when the setting is absent, does the library fall back to a fresh local folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that make plans hold up at scale: adaptive execution re-plans joins and shuffle sizes at
# runtime, splits skewed partitions, and the session time zone is pinned so dates never shift.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def sizing_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Partition sizes for a run over ``input_bytes`` of Parquet input.

    Scan splits and shuffle partitions both aim at ``partition_bytes`` (256 MiB by default), a size
    one task sorts or hashes in executor memory without spilling much.  The shuffle partition
    count is an upper bound: adaptive execution coalesces small partitions at run time and splits
    skewed ones.  At 100 TB this gives about 400,000 shuffle partitions before coalescing.
    """
    partitions = max(8, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(app_name: str = "feewatch", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings.

    With ``input_bytes`` the partition sizes follow ``sizing_settings``; an explicit
    ``shuffle_partitions`` still wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    for key, value in (sizing_settings(input_bytes) if input_bytes else {}).items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_scale_settings(spark)
    return spark


def apply_scale_settings(spark: SparkSession) -> None:
    """Apply the runtime settings of ``SCALE_SETTINGS`` to an existing session."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (tests, a laptop), a fresh local
    folder is created and registered as the checkpoint folder.  On a cluster the setting is
    required, because a machine-local folder would be lost with its executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="feewatch-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def run_id() -> str:
    """A sortable, unique id for one run: UTC time stamp plus a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared root, for one run of one job."""
    return "/".join([shared_root(spark), "feewatch", *parts, run_id()])


__all__ = [
    "SCALE_SETTINGS", "sizing_settings", "build_session", "apply_scale_settings", "shared_root",
    "ensure_checkpoint_dir", "run_id", "fresh_dir",
]
