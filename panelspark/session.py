"""SparkSession factory with the recommended settings for this library.

All of these settings are optional. On a cluster, jobs that write scratch tables require ``spark.checkpoint.dir``.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Tables are small in local mode, so input splits must be small too in order to use all cores.
LOCAL_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def get_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and on the ``spark-submit`` master otherwise."""
    builder = SparkSession.builder.appName("panelspark").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
