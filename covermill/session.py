"""SparkSession setup for the CLI. The jobs can also run in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single micro-batch or graph pass compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "covermill",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Cluster size and partition counts are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SPARK_CONFIG, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
