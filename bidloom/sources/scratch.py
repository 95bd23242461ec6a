"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidloom.sources.folders import TempFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[str, TempFolder] = {}
_scope_folder: ContextVar[TempFolder | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> TempFolder:
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _application_folders:
        _application_folders[scratch_root] = TempFolder(spark, scratch_root, "bidloom")
        _application_folders[scratch_root].remove_at_exit()
    return _application_folders[scratch_root]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else at application exit."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete this scope's scratch data on exit, so it does not accumulate in long-running streams.

    Yields a variant of ``materialize`` whose results outlive the scope.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    folder = TempFolder(spark, _get_application_folder(spark).path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield materialize_in_outer_scope
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, label: str = "rows", reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and give Spark accurate size statistics."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
