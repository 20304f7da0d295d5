"""SparkSession configuration and helpers."""

from pyspark.sql import SparkSession

# Performance tuning for the jobs. These settings do not affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs run many small query plans with common fragments, so minimize plan construction and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def get_session(app_name: str = "kindred") -> SparkSession:
    """Get or create the CLI's SparkSession; the master and resource settings come from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"
