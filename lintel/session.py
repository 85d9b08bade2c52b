"""SparkSession setup and default configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

DEFAULTS = {
    "spark.app.name": "lintel",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    spark_conf = SparkConf().setAll(list({**DEFAULTS, **(conf or {})}.items()))
    if master:
        spark_conf.setMaster(master)
    return tune_for_wide_rows(
        SparkSession.builder.config(conf=spark_conf).getOrCreate()
    )


def tune_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Cap the codegen method size at the JVM's JIT compilation limit, unless already configured.

    A projection of a few hundred features exceeds HotSpot's limit of 8000 bytes per method and
    then runs interpreted, about five times slower. The setting does not affect results.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, "8000")
    return spark
