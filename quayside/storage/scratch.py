"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage in iterative jobs and gives the planner
accurate size statistics, so it is broadcast in a join only if it is actually small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quayside.storage.files import working_folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path below ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    return f"{_scope.get() or _get_scratch_root(spark)}/{prefix}-{uuid4().hex[:16]}"


def persistent_path(spark: SparkSession, prefix: str) -> str:
    """Like :func:`scratch_path`, but for data that must outlive the current :func:`scratch_scope`."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex[:16]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a ``with`` block on success. Streams need this for each micro-batch."""
    with working_folder(spark, _get_scratch_root(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return a small aggregate ``metric`` observed during the write.

    A retried stage may be observed twice, so use aggregates that are unaffected by duplicates.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), prefix
    )
    return materialized_df, observation.get["measure"]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root().name


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="quayside-", ignore_cleanup_errors=True)
