"""Spark session configuration for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_DEFAULT_SETTINGS = {
    # Optimise skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "unitbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying library defaults to settings the cluster leaves unset."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
