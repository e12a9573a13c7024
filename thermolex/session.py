"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "thermolex") -> SparkSession:
    """A session configured the way the jobs expect.

    Adaptive execution stays on so that shuffle partitions are coalesced and skewed
    join partitions split at run time; the session time zone is pinned to UTC so that
    timestamps without zone read the same everywhere.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data (``spark.checkpoint.dir``).

    Jobs that save intermediate results or keep tables between runs put them here
    when the caller gives no explicit folder. A machine-local folder would be lost with
    its executor, so there is no fallback: the setting must be present.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "or pass an explicit output folder"
        )
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_and_free(table: DataFrame, folder: str) -> None:
    """Writes the table as Parquet and lets Spark delete the write's shuffle files when it
    ends. Without that they stay until the driver happens to collect garbage, and a job
    of many steps fills the executors' disks."""
    conf = table.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        table.write.parquet(folder)
    finally:
        if before is None:
            conf.unset(FREE_SHUFFLES)
        else:
            conf.set(FREE_SHUFFLES, before)
