"""Spark session setup for the CLI and tests. The library itself works with any session."""

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", memory: str = "8g", **settings: str
) -> SparkSession:
    """Get or create a local Spark session with shuffle partitions tuned for a few cores."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        # Multi-step jobs exceed the default codegen cache size of 100 classes, causing repeated recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("signalyard")
    return builder.config(map=defaults | settings).getOrCreate()
