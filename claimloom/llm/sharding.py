"""Split a corpus into shuffled shards of equal row count, stratified by source."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    struct,
    to_json,
    xxhash64,
)

from claimloom.llm.frames import (
    join_lookup,
    row_key,
    with_running_total,
    get_slice_count,
    store,
    deterministic_uniform,
)
from claimloom.operators.sizing import get_shuffle_partitions
from claimloom.sources.storage import scratch_space

# The default JSON formats cannot distinguish timestamps within the same millisecond.
_MICROSECOND_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a `shard` and a contiguous, zero-based `slot` using proportional stratified interleaving.

    Rows are shuffled with the seed and ranked within each source. Sorting all rows by fractional
    rank spreads every source evenly, so any contiguous range has the source distribution of the
    full corpus. The sorted rows are split into shards whose row counts differ by at most one.

    Only `doc_id` and `source` are required; for rows with text, `write_shards` shuffles less data.
    All columns are preserved, except that existing `shard` and `slot` columns are replaced. Null
    is treated as its own source, text plays no role, and duplicate rows each get a slot. With
    fewer rows than shards, some shards are empty. The result is independent of input order and
    partitioning.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    with scratch_space(docs.sparkSession) as materialize:
        ranked = materialize(_rank_within_sources(docs.drop("shard", "slot"), seed))
    fraction_bucket = floor(col("fraction") * get_slice_count(docs))
    indexed = with_running_total(
        ranked, lit(1), [], fraction_bucket, ["fraction", "source"]
    )
    return indexed.withColumn("shard", expr(f"before * {n_shards} div total")).select(
        "row.*",
        col("shard").cast("int"),
        expr(f"before - (shard * total + {n_shards - 1}) div {n_shards}").alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write one `shard=N` Parquet partition per shard, with file names sorting in slot order.

    Only keys are ranked. Full rows are shuffled to deduplicate them and join them to their slots,
    then shuffled directly to their output files. Each file holds an equal-sized range of a shard.
    """
    rows = docs.drop("shard", "slot").select("doc_id", "text", struct("*").alias("row"))
    join_key = row_key(
        to_json(col("row").dropFields("text"), _MICROSECOND_TIME_FORMATS)
    )
    # A struct join key would be cast to match its stored schema, causing an extra shuffle.
    rows = rows.select(join_key.cast("string").alias("row_key"), "row")
    with scratch_space(docs.sparkSession):
        keys = rows.select("row_key", "row.doc_id", "row.source")
        assignments = store(
            assign_shards(keys, n_shards, seed).select("row_key", "shard", "slot")
        )
        files_per_shard = math.ceil(get_shuffle_partitions(docs) / n_shards)
        slots_per_shard = assignments.count() // n_shards + 1
        partition_id = expr(
            f"shard * {files_per_shard} + slot * {files_per_shard} div {slots_per_shard}"
        ).cast("int")
        joined = join_lookup(assignments, rows.dropDuplicates(["row_key"]), "row_key")
        partitioned = joined.select("row.*", "shard", "slot").repartitionById(
            n_shards * files_per_shard, partition_id
        )
        partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)


def _rank_within_sources(docs: DataFrame, seed: int) -> DataFrame:
    """Return each `row`, its `source` and its shuffled rank as a `fraction` of the source size."""
    content_hash = xxhash64(to_json(struct("*"), _MICROSECOND_TIME_FORMATS)).alias(
        "content"
    )
    rows = store(docs.select(struct("*").alias("row"), "source", content_hash))
    rows = rows.withColumn(
        "draw", deterministic_uniform(seed, coalesce("row.doc_id", "content"))
    )
    draw_bucket = floor(col("draw") * get_slice_count(docs))
    ranked = with_running_total(
        rows, lit(1), ["source"], draw_bucket, ["draw", "content"]
    )
    # A random offset per source stops rows from many small sources clustering at the same fraction.
    fraction = (col("before") + deterministic_uniform(seed, "source")) / col("total")
    return ranked.select("row", "source", fraction.alias("fraction"))
