"""Session settings for running the jobs at scale.

The jobs leave the session's configuration as it is; the cluster's session decides.
:func:`tune_for_input` applies the settings the plans are designed around:
adaptive execution (runtime broadcast of small per-area tables, coalescing
of small shuffle partitions, splitting of skewed join partitions) and
shuffle and scan partition sizes derived from the input volume.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per scan split.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Largest per-area or per-borough table adaptive execution may broadcast.
RUNTIME_BROADCAST_BYTES = 64 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target: int = TARGET_PARTITION_BYTES, minimum: int = 8) -> int:
    """Initial shuffle partitions so each holds about ``target`` bytes of input;
    adaptive execution coalesces them when the shuffled data is smaller."""
    return max(minimum, -(-input_bytes // target))


def tune_for_input(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Apply partition sizing and adaptive-execution settings for ``input_bytes``
    of raw input; returns the settings applied."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(RUNTIME_BROADCAST_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


def tune_streaming(spark: SparkSession, state_partitions: int = 200) -> dict[str, str]:
    """Settings for the streaming jobs: the sales deduplication state holds the
    copy key of every row ever loaded, so it lives in RocksDB (on local disk,
    checkpointed incrementally) rather than on the JVM heap.  Set before the
    first stream starts; ``state_partitions`` is fixed once a checkpoint exists."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(state_partitions),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
