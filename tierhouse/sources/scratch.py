"""Store intermediate tables in the shared folder configured by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources.files import Folder


def _shared_folder(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tierhouse-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_shared_folder(spark)}/tierhouse-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Return a context manager for a temporary folder that is accessible to all executors and deleted on exit."""
    return Folder(spark, _shared_folder(spark)).staging()


def materialize(df: DataFrame, within: Folder | None = None) -> DataFrame:
    """Write `df` to a new scratch folder, or to a subfolder of `within` if given, and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    path = within / uuid.uuid4().hex if within else scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
