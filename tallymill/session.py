"""SparkSession setup for the jobs. These settings do not affect query results."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    # Display and export timestamps as the source systems wrote them.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 default, this type has statistics that enable data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one with `settings`.

    `DEFAULTS` apply only to keys not set by `settings`, `spark-submit` or the cluster.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    requested_conf = (
        SparkConf().setAppName("tallymill").setAll(list((settings or {}).items()))
    )
    effective_conf = SparkContext.getOrCreate(requested_conf).getConf()
    missing_defaults = {
        key: value
        for key, value in DEFAULTS.items()
        if not effective_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()
