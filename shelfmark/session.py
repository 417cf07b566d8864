"""Session settings and the shared work folder used to cut lineage and hold job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on. AQE re-plans joins at run time: it turns a sort-merge join into a
# broadcast join only when the measured side is below the broadcast threshold, and it splits
# skewed partitions (one book key can hold a large share of all feed rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelfmark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above; for command-line runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Reliable checkpoints and every table a job writes live under it, so lost executors never take
    job state with them. Raises when the session names no such folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and continue from it.

    One job computes and writes the rows; later steps read the written files, so the plan runs
    once however often the result is used, lost executors cannot take it with them, and the
    lineage is cut. (A reliable RDD checkpoint would need a second job to write.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Write a lookup table once so the planner knows its real size.

    The read-back relation's statistics are its file size, so Spark's own size check
    (``spark.sql.autoBroadcastJoinThreshold``) broadcasts it when small and keeps a shuffle join
    otherwise; the big side of a join with a broadcast table is not shuffled at all.
    """
    return materialize(df)


def spread_evenly(df: DataFrame, key: str) -> DataFrame:
    """Deal rows over all shuffle partitions by ``key``, before a step that costs far more than moving them.

    Otherwise the files decide how many tasks share that step: one large file may be one task. The number of
    partitions is named because the planner would merge partitions with few bytes, however long their rows take.
    It goes by the key's hash, as rows just joined on the key itself would not be dealt again.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(key))
