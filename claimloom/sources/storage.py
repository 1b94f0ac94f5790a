"""Storage for output tables and for intermediate results that must survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession

from claimloom.sources.files import HadoopFolder, temporary_folder

_LOG = logging.getLogger(__name__)

_SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may go without one; it gets a new temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {_SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="claimloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job under the shared directory."""
    resolved_dir = str(
        output_dir or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )
    _LOG.info("%s writes to %s", job_name, resolved_dir)
    return resolved_dir


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back to avoid recomputing its rows.

    An existing table is never overwritten.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_split(
    rows: DataFrame, path: str, partition_column: str, values: Sequence[str]
) -> list[DataFrame]:
    """Write rows partitioned by `partition_column` in one pass, and return one table per given value."""
    spark = rows.sparkSession
    rows.write.partitionBy(partition_column).parquet(path)
    partition_dirs = [f"{path}/{partition_column}={value}" for value in values]
    for partition_dir in partition_dirs:
        HadoopFolder(spark, partition_dir).create()
    schema = rows.drop(partition_column).schema
    return [
        spark.read.schema(schema).parquet(partition_dir)
        for partition_dir in partition_dirs
    ]


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Redirect materialized results to a new shared scratch directory that is deleted on exit.

    Yields a function that writes a result outside that directory, so it stays readable after exit.
    """
    parent_dir = _SCRATCH_FOLDER.get() or get_shared_folder(spark)
    with temporary_folder(spark, parent_dir) as scratch_dir:
        token = _SCRATCH_FOLDER.set(scratch_dir)
        try:
            yield lambda result: _write_temp_table(result, parent_dir)
        finally:
            _SCRATCH_FOLDER.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and store it in the shared directory, truncating its lineage."""
    if _SCRATCH_FOLDER.get():
        return materialize_as_table(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, so that downstream joins have accurate size statistics."""
    return _write_temp_table(
        rows, _SCRATCH_FOLDER.get() or get_shared_folder(rows.sparkSession)
    )


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and return it with a Row of metrics aggregated over the stored data."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(
            *(expr.alias(name) for name, expr in metrics.items())
        ).first(),
    )


def _write_temp_table(rows: DataFrame, parent_dir: str) -> DataFrame:
    return write_table(rows, f"{parent_dir}/table-{uuid.uuid4().hex}")
