"""Session defaults and the shared work area where jobs write their stage outputs.

Jobs that must persist a stage (a typed dataset, a topic, a checkpoint) write it under
the folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so a materialised stage survives the loss of any executor and cuts lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tessera",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs assume.

    The master and the number of shuffle partitions stay as the cluster has them unless
    they are given. ``checkpoint_dir`` is applied only when the session has none, so a cluster-wide
    setting always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    found = _configured_checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return found.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work area and return it read back.

    Later stages then scan columnar files (with pruning and pushdown) instead of
    recomputing the lineage, and a lost executor costs only its own tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
