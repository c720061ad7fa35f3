"""Materialize the intermediate results of a long job so that their shuffle files can be deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapmart.session import settings
from snapmart.sources.folders import Folder
from snapmart.sources.scratch import materialise

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_step(df: DataFrame, workspace: Folder | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, or to a workspace in it, and read it back.

    Shuffle file cleanup is enabled for the write. Spark otherwise keeps these files until garbage
    collection runs, so a job with several corpus-sized shuffles would need disk space for all of
    them at once.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise(df, workspace)
