"""Working space in the shared folder named by `spark.checkpoint.dir`, which outlives any executor."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rotorlens.scale.sizing import get_rows_per_task


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, setting it if needed. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rotorlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_persistent_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that later applications with the same `spark.checkpoint.dir` will find again."""
    return f"{get_checkpoint_folder(spark).rpartition('/')[0]}/{name}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage and avoid recomputation."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write to Parquet and read back. Unlike a checkpoint, this gives accurate size stats for broadcast decisions."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.option(
        "maxRecordsPerFile", get_rows_per_task(rows.sparkSession)
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
