"""Checkpoints and scratch folders on shared storage, so intermediate results survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from loanbook.errors import InvalidSettings
from loanbook.storage.files import make_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise InvalidSettings(
                f"set {CHECKPOINT_SETTING} to a folder all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="loanbook-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return make_temporary_folder(spark, get_checkpoint_folder(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so downstream steps do not recompute it."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
