"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import SparkSession

from reelbook.sources.files import UniqueFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder within the shared folder given by ``spark.checkpoint.dir``.

    The folder stays, since a returned DataFrame may still read it, unless it is taken within ``scratch_scope``.
    """
    folder = UniqueFolder(spark, f"{_get_scratch_root(spark)}/reelbook", prefix)
    if exit_stack := _cleanup_stack.get():
        exit_stack.callback(folder.remove)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders allocated in this context on exit. Write all results before exiting."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="reelbook-")
