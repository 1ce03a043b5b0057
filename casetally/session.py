"""Build a Spark session with default settings for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only when neither the cluster nor the caller has set a value. Job results do not depend
# on these settings.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Applies to sizes measured at run time. Estimates from compressed files keep the low default.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "casetally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Leave `master` unset to use the one passed to `spark-submit`."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Recording a Python call site for every column expression slows down building plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
