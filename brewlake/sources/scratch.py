"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from brewlake.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ScratchFolder | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="brewlake-")
        Folder(spark, root).delete_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class ScratchFolder(Folder):
    """A new, randomly named directory under the scratch root, deleted on application exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{scratch_root(spark)}/brewlake-{uuid.uuid4().hex}")
        self.create()
        self.delete_on_exit()

    def keep(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet in this directory and read it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory now. Call this only once nothing reads from it any more."""
        self._files.cancelDeleteOnExit(self._hadoop_path)
        self._files.delete(self._hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so it can be reused without recomputation.

    Unlike a cache, the copy survives executor loss. It also allows column pruning downstream and
    gives the optimizer accurate size statistics. It is deleted when the enclosing
    ``scratch_scope`` exits, or on application exit if there is none.
    """
    return (_scope.get() or ScratchFolder(df.sparkSession)).keep(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized data on exit, to limit disk usage in long-running sessions.

    Any data needed afterwards must be written elsewhere before the block exits.
    """
    scratch_dir = ScratchFolder(spark)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.discard()
