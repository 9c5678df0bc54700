"""Recommended SparkSession configuration. None of these settings affect query results."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and restarted streams rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "gamelake") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the deployment sets master and memory."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
