"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording the Python call site of every column operation makes schema-generated plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in its own session. These settings let it reuse code compiled by earlier queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it comes from `spark-submit` or Spark's defaults."""
    builder = SparkSession.builder.appName("docketry").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
