"""Session-level helpers: shared folders and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Whether Spark deletes the shuffle files of a query when it ends. Otherwise they stay
# until the driver's garbage collector finds that nobody refers to them.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job output under the cluster's shared checkpoint
    folder (``spark.checkpoint.dir``), or under the SQL warehouse folder when
    no checkpoint folder is configured."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/callgate-{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. When none is configured (as in
    local tests), one is set under the SQL warehouse folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{base}/callgate-checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint
    folder and read it back. This cuts the lineage (later plans stay small
    and a lost executor does not force recomputation from the sources) in a
    single job, and the re-read carries real size statistics, so the
    planner's broadcast decisions use measured sizes. What the job shuffled is
    dropped as soon as the table is written, since nothing reads it again."""
    spark = df.sparkSession
    folder = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{folder}/callgate-frames/{uuid.uuid4().hex}"
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)
