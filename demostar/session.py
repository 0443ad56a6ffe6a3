"""Spark session settings for the warehouse jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for large clusters. Adaptive execution starts from many shuffle
# partitions and coalesces them to about the advisory size, so a stage over
# terabytes gets thousands of tasks while a small one gets a few; skewed join
# partitions are split; scans split files into 256 MB tasks.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
}

REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def finished_shuffles_removed(spark: SparkSession):
    """Let Spark remove the shuffle files of each query of this session once the query has finished.

    Otherwise they lie on disk until the driver happens to collect its garbage, and a job of many steps
    needs room for the files of all steps at once.
    """
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, None)
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLE_FILES)
        else:
            spark.conf.set(REMOVE_SHUFFLE_FILES, before)


def build_session(master: str | None = None, app_name: str = "demostar",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  cluster: bool = False) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    Adaptive execution coalesces small shuffle partitions, splits skewed
    join partitions and turns joins into broadcasts once sizes are known.
    ``cluster=True`` adds ``CLUSTER_SETTINGS``; ``shuffle_partitions`` and
    ``extra`` override them. Checkpoints go to ``spark.checkpoint.dir``,
    which must name a shared folder on a cluster.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    }
    if cluster:
        conf.update(CLUSTER_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
