"""SparkSession builder with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Capturing the Python call site adds several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Gradient boosting checkpoints every few trees; clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every broadcast lookup allocates at least one memory page, which defaults to 64 MB on a large heap.
    "spark.buffer.pageSize": "4m",
    # A workflow generates several hundred classes; the default cache size of 100 would force many recompilations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Readings compress well and are expensive to parse, so even a megabyte of input justifies a separate task.
    "spark.sql.files.openCostInBytes": "1536k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``.

    ``extra_conf`` overrides ``DEFAULT_SPARK_CONF``, and both override the same keys passed to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("cellcast").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
