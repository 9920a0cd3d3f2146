"""SparkSession helpers, with defaults tuned for local mode. The library works in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Local filesystem tuning. Without Hadoop's native library, Spark's default checkpoint file manager
# spawns several processes per rename. Listing on the driver is faster than launching a listing job.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Reduce the fixed overhead that dominates small jobs in local mode.
_LOCAL_SETTINGS = {
    **LOCAL_DISK_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Skip writing .crc checksum files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Let a restarted stream reuse the generated code compiled for its previous run.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Do not record a Python stack trace for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, defaulting to one shuffle partition per core."""
    config = {
        **_LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("spokehouse")
    return builder.config(map=config).getOrCreate()


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the parent's config plus ``settings``, leaving the parent unchanged."""
    child = spark.newSession()
    parent_overrides = dict(spark.conf.getAll.items() - child.conf.getAll.items())
    for name, value in (parent_overrides | dict(settings)).items():
        child.conf.set(name, value)
    return child


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot adjust it.

    Uses ``spark.sql.shuffle.partitions`` if explicitly set, otherwise the default parallelism,
    because Spark's default of 200 does not reflect the cluster size.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(shuffle_partitions or spark.sparkContext.defaultParallelism)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
