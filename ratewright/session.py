"""SparkSession configuration tuned for the pricing jobs. The jobs also run in any other session."""

import os

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a shared class loader and a larger codegen cache, generated code is compiled once for all jobs in a run.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.driver.memory": "4g",
    # Fitting runs many short passes; Unix sockets avoid the TCP connection latency to the Python worker on each.
    "spark.python.unix.domain.socket.enabled": "true",
}
QUERY_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Claim totals are much smaller than the policies table, so a shuffled hash join avoids sorting the policies.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Accepted and quarantined rows go to separate partitions; concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    conf = dict(STARTUP_SETTINGS)
    if master:
        conf |= {"spark.master": master} | (
            LOCAL_SETTINGS if master.startswith("local") else {}
        )
    spark = (
        SparkSession.builder.appName("ratewright")
        .config(map=conf | (settings or {}))
        .getOrCreate()
    )
    apply_default_settings(spark, QUERY_DEFAULTS)
    return spark


def apply_default_settings(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply defaults for config keys that are not set in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
