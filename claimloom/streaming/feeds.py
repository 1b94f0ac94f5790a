"""Helpers to read file streams, replay stored tables as streams, and start streaming queries."""

import math
from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimloom.operators.sizing import estimate_source_bytes
from claimloom.session import with_settings
from claimloom.sources.stored_table import VersionedTable
from claimloom.sources.tables import read_table, get_table_path, get_table_schema

Trigger = dict[str, object]

# Process all available data, then stop. Pass e.g. {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

_ARRIVAL_TIME_COLUMNS = {
    "claim_lines": "received_at",
    "line_changes": "received_at",
    "submitted_claims": "submitted_at",
    "grouped_claims": "grouped_at",
}
_BYTES_PER_FILE = 2**20
_BATCH_BYTES_PER_CORE = 256 * 2**20

# State is never evicted, so it is kept on disk, and each micro-batch uploads only its changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting state rows for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so a concurrent start must not restore it meanwhile.
_QUERY_START_LOCK = Lock()


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `source_dir`, using the declared schema of `table`.

    A micro-batch is one file, or several totaling at most `max_batch_bytes` (default: 256 MiB per
    core). This bounds the work lost when the query stops, regardless of the backlog size.
    """
    limit = max_batch_bytes or _get_default_batch_bytes(spark)
    reader = spark.readStream.schema(get_table_schema(table))
    return reader.option("maxBytesPerTrigger", limit).parquet(source_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Replay the selected `columns` of a stored table as a stream, to backfill a job.

    A small table yields about `num_batches` micro-batches, and a large one as many as the size
    limit of `read_file_stream` requires. A table with enough files is read in place. Otherwise it
    is first copied to `output_dir`, range-partitioned by arrival time; a restart reuses that copy.
    """
    df = read_table(spark, data_dir, table)
    source_dir = get_table_path(data_dir, table)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        staging_table = VersionedTable(spark, f"{output_dir}/replayed_{table}")
        if not staging_table.exists:
            files_per_batch = math.ceil(
                estimate_source_bytes(df) / num_batches / _BYTES_PER_FILE
            )
            num_files = num_batches * max(
                1, min(files_per_batch, spark.sparkContext.defaultParallelism)
            )
            partitioned_df = df.repartitionByRange(
                num_files, _ARRIVAL_TIME_COLUMNS[table], df.columns[0]
            )
            staging_table.replace(partitioned_df.select(*columns))
        (source_dir,), df = staging_table.parts.values(), staging_table.read()
    # Allow half a file of headroom so that uneven file sizes do not cause an extra micro-batch.
    batch_bytes = math.ceil(
        estimate_source_bytes(df)
        * (1 / num_batches + 0.5 / max(1, len(df.inputFiles())))
    )
    return read_file_stream(
        spark, source_dir, table, min(batch_bytes, _get_default_batch_bytes(spark))
    ).select(*columns)


def start_stream(
    writer: DataStreamWriter, output_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query that checkpoints its progress and state under `output_dir`."""
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    updates: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger: Trigger,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's changed rows and ID."""
    writer = updates.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    with _QUERY_START_LOCK, with_settings(updates.sparkSession, _ROCKSDB_STATE_CONF):
        return start_stream(writer, output_dir, trigger)


def _get_default_batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
