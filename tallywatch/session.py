"""Recommended Spark configuration. It does not affect results, so jobs can run in any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    # Skip whole-stage codegen for methods too large to JIT-compile, e.g. with very many features.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Folds and micro-batches reuse more query plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each application runs a single job, so its sessions can share compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Clean up training data checkpoints once fitting finishes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended config. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SPARK_CONF)
