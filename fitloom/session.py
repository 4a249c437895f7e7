"""SparkSession setup with the recommended settings for fitloom jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The moments of a dozen columns exceed the default limit of 100 fields for whole-stage codegen.
    "spark.sql.codegen.maxFields": "200",
    # The JVM does not JIT-compile larger methods, so keep generated methods within this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job compiles a few hundred classes, which iterative fits and streaming queries reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName("fitloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
