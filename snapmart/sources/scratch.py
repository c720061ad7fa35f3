"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from snapmart.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="snapmart-")).as_uri()
    sc.setCheckpointDir(temp_dir)
    return temp_dir


def get_scratch_folder(spark: SparkSession) -> Folder:
    """Return the library's scratch folder under the checkpoint directory."""
    return Folder(spark, get_checkpoint_root(spark)) / "snapmart"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the scratch folder."""
    return _new_unique_path(get_scratch_folder(spark), prefix)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Create a folder for a loop's intermediate results, deleted when the ``with`` block exits."""
    return get_scratch_folder(spark).temporary_subfolder()


def materialise(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write rows to the scratch folder, or a :func:`temporary_folder`, and read them back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives
    the optimiser accurate size statistics for choosing downstream join strategies.
    """
    spark = rows.sparkSession
    path = _new_unique_path(folder or get_scratch_folder(spark), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows on the executors' disks for the duration of a ``with`` block.

    Unlike :func:`materialise`, this preserves the lineage, so lost partitions are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_unique_path(parent: Folder, prefix: str) -> str:
    return (parent / f"{prefix}-{uuid.uuid4().hex}").path
