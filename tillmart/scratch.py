"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from tillmart.errors import ConfigurationError
from tillmart.files import Location, OwnedFolder
from tillmart.session import JOIN_DEFAULTS, is_single_process, temporary_defaults

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


class ScratchDirectory:
    """A private directory for intermediate results. It survives executor loss and is deleted on application exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = _create_scratch_dir(spark, label)
        self._used = 0
        if cleanup_stack := _CLEANUP_STACK.get():
            cleanup_stack.callback(self.discard)

    def new_path(self) -> str:
        self._used += 1
        return f"{self._folder.uri}/{self._used}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, truncating its lineage and giving the planner size statistics."""
        path = self.new_path()
        with temporary_defaults(df.sparkSession, JOIN_DEFAULTS):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep_counting(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``keep``, but also count all rows, or those matching ``condition``, in the same pass."""
        observation = Observation()
        count_expr = count("*") if condition is None else count_if(condition)
        materialized = self.keep(df.observe(observation, count_expr.alias("rows")))
        return materialized, observation.get["rows"]

    def discard(self) -> None:
        self._folder.remove()


@contextmanager
def temporary_scratch(spark: SparkSession, label: str) -> Iterator[ScratchDirectory]:
    """Yield a scratch directory that is deleted when the block exits. Its data must not be read afterwards."""
    scratch = ScratchDirectory(spark, label)
    try:
        yield scratch
    finally:
        scratch.discard()


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete every ``ScratchDirectory`` created in the block or decorated function.

    Any DataFrame it returns must already be published.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` until the enclosing ``releasing_scratch`` block, or else the application, exits."""
    return ScratchDirectory(df.sparkSession, label).keep(df)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a default output path for a job with no target. It is retained until the application exits."""
    return f"{_create_scratch_dir(spark, label).uri}/{label}"


def _create_scratch_dir(spark: SparkSession, label: str) -> OwnedFolder:
    scratch_dir = OwnedFolder(
        Location(spark, _get_shared_dir(spark)), f"tillmart-{label}"
    )
    scratch_dir.remove_at_exit()
    return scratch_dir


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
