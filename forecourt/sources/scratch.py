"""Materialize and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in the shared checkpoint directory, deleted when the application exits."""
    return _create_temp_folder(spark, purpose).uri


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch and read them back, for results that outlive the call.

    This truncates the lineage and gives the planner accurate size statistics, which it uses to
    decide whether to broadcast.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block.

    The files are deleted on exit so that long-running jobs do not accumulate scratch data.
    """
    folder = _create_temp_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_read(rows, folder.uri)
    finally:
        folder.remove()


def make_loop_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`materialize` variant for loop state; each call deletes the previous files."""
    folders: list[TemporaryFolder] = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        folders.append(_create_temp_folder(rows.sparkSession, "step"))
        materialized_df = _write_and_read(rows, folders[-1].uri)
        if len(folders) > 1:
            folders.pop(0).remove()
        return materialized_df

    return materialize_iteration


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block; lost partitions are recomputed from lineage.

    The cache is populated eagerly; otherwise concurrent readers would each compute it on
    different executors.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a temp folder in the checkpoint directory, which may be unset only in local mode."""
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return TemporaryFolder(spark, base_dir, f"forecourt-{purpose}")


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
