"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimtally.sources import files
from claimtally.sources.parquet import COMPACT_WRITE_OPTIONS

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (spark.checkpoint.dir). Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimtally-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/claimtally-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def scratch_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Write `rows` to a temporary Parquet table, yield it as read through `spark`, and delete it on exit.

    Unlike a checkpoint, a table has size statistics and supports column pruning and predicate pushdown.
    """
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        rows.write.options(**COMPACT_WRITE_OPTIONS).mode("append").parquet(temp_dir)
        yield spark.read.schema(rows.schema).parquet(temp_dir)
