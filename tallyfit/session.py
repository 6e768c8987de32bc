"""SparkSession setup for the CLI and local development. Every job also accepts a user-provided session."""

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyfit",
    local_cores: int | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Start a session on the ``spark-submit`` master or on ``local_cores`` threads, with optional driver ``memory``."""
    builder = SparkSession.builder.appName(app_name).config(map=_SPARK_CONF)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    if memory is not None:
        builder = builder.config("spark.driver.memory", memory)
    return builder.getOrCreate()
