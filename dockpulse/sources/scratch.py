"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockpulse.session import side_by_side
from dockpulse.sources.files import Folder, ManagedFolder

_SCOPE: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


class ScratchFolder(ManagedFolder):
    """A new, empty temporary folder on shared storage.

    It is deleted when the application ends or, if used as a context manager, when the block exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(Folder(spark, get_shared_root(spark)))
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
        self._fs.cancelDeleteOnExit(self._path)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block on exit.

    Use this for jobs that write their results elsewhere, so repeated runs leave no scratch data.
    """
    with ScratchFolder(spark) as folder:
        token = _SCOPE.set(folder)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it is below the threshold.
    """
    folder = _SCOPE.get() or ScratchFolder(rows.sparkSession)
    path = (folder / uuid.uuid4().hex).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return side_by_side(dfs[0].sparkSession, *(partial(materialize, df) for df in dfs))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
