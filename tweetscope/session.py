"""Session helpers: where jobs write their working files, and tuning.

Jobs that write files or cut lineage need a folder every executor can reach.
That is the cluster's checkpoint folder (`spark.checkpoint.dir`), read from the
session.  Only a local session without one falls back to a folder beside its
warehouse; on a cluster that would be each executor's own disk, so a job raises
an error there.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

_FALLBACK_FOLDER = "tweetscope-work"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared working folder; a local session gets one if it has none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/{_FALLBACK_FOLDER}"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return spark.sparkContext.getCheckpointDir()


# Settings suggested for large runs.  Adaptive execution re-plans at run time:
# it coalesces small shuffle partitions, splits skewed join partitions and
# turns joins whose side proves small into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Target size of one task's input and of one shuffle partition.  Parsed
# tweets are several times larger in memory than on disk, so partitions are
# kept well inside an executor core's share of memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def conf_for_input(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings sized for a capture of `input_bytes` on `cores` executor cores.

    Scan splits and shuffle partitions aim at TARGET_PARTITION_BYTES each,
    and never fall below two per core so every core has work.  Adaptive
    execution then coalesces partitions that turn out small and splits
    skewed ones.
    """
    partitions = max(2 * cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * TARGET_PARTITION_BYTES),
    }
