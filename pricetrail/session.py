"""Spark session builders with settings tuned for the jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution handle skewed join keys, even when splitting them adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job generates more classes than the default cache size of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # A long-running stream would otherwise retain the checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local files are cheap to open and list, and even small amounts of compressed JSON are expensive to process,
# so local mode performs best with smaller tasks than the defaults produce.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master configured by spark-submit."""
    return (
        SparkSession.builder.appName("pricetrail")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a session in local mode."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **resource_settings})


def enable_concurrent_writers(spark: SparkSession, max_open_files: int = 100) -> None:
    """Let write tasks keep one file open per output partition, falling back to a sort beyond ``max_open_files``.

    A limit already set on the session is preserved. The setting is never reverted, because that would fail any
    write that another thread has planned without a sort.
    """
    if not int(spark.conf.get(OPEN_FILES_SETTING)):
        spark.conf.set(OPEN_FILES_SETTING, max_open_files)
