"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, supports column
pruning, and gives the optimizer accurate size statistics, so Spark broadcasts it only if it really is small.
"""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clipledger.filesystem import Location, TempDirectory

# Environment variable: the scratch directory to use in local mode when no checkpoint directory is set.
# Defaults to the session's warehouse directory.
LOCAL_FOLDER_VARIABLE = "CLIPLEDGER_LOCAL_SCRATCH"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet v2 delta-encodes integers. Small row groups keep the write buffers small.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(2**24),
}

_application_folders: dict[tuple[str, str], TempDirectory] = {}
_table_folders: WeakKeyDictionary[DataFrame, TempDirectory] = WeakKeyDictionary()
_scope_folder: ContextVar[TempDirectory | None] = ContextVar(
    "scope_folder", default=None
)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def _application_folder(spark: SparkSession) -> TempDirectory:
    root = _shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = TempDirectory(Location(spark, root), "clipledger-")
        _application_folders[key].discard_on_exit()
    return _application_folders[key]


def _current_folder(spark: SparkSession) -> TempDirectory:
    return _scope_folder.get() or _application_folder(spark)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path that is cleaned up when the application or enclosing ``scratch_scope`` ends."""
    return f"{_current_folder(spark)}/{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> TempDirectory:
    """Return a new shared directory that has the lifetime of a ``scratch_path`` but can be deleted earlier."""
    return TempDirectory(_current_folder(spark), "table-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in the block on exit. Intended for long-running applications."""
    folder = TempDirectory(_application_folder(spark), "scope-")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``df`` to an intermediate Parquet table and return a DataFrame that reads it back.

    ``compact`` trades slower writes for smaller files, especially for strings and sorted integers.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    with freeing_shuffles(spark):
        df.write.mode("append").options(
            **(_COMPACT_WRITE_OPTIONS if compact else {})
        ).parquet(str(folder))
    table = spark.read.schema(df.schema).parquet(str(folder))
    _table_folders[table] = folder
    return table


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of an aggregate ``metric`` observed during the write."""
    observation = Observation()
    table = materialize(df.observe(observation, metric.alias("value")))
    return table, observation.get["value"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    return materialize_with_metric(df, F.count("*"))


def release(*tables: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.discard()
