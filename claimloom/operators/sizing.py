"""Estimate DataFrame sizes from Catalyst statistics without running a job."""

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

SMALL_TABLE_CONF_KEY = "spark.claimloom.smallTableBytes"
_DEFAULT_SMALL_TABLE_BYTES = 8 * 2**20

# Estimated storage size of a row with a few code and numeric columns.
_NARROW_ROW_BYTES = 40
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
# The size Spark reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the storage size of the source tables of `df`, or a very large value if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(str(source.stats().sizeInBytes())) for source in sources.values())


def may_multiply_rows(df: DataFrame) -> bool:
    """Check whether the query plan has an operator that can fan out rows, such as a join."""
    plan = df._jdf.queryExecution().analyzed().treeString()
    return bool(re.search(r"(?m)^[ :+-]*(Generate|Join (?!LeftSemi|LeftAnti))", plan))


def is_small(df: DataFrame, num_rows: int | None = None) -> bool:
    """Check whether the source data of `df` is small enough for a single task.

    If `num_rows` is given, the size is estimated from that count instead, assuming narrow rows.
    """
    max_bytes = df.sparkSession.conf.get(
        SMALL_TABLE_CONF_KEY, str(_DEFAULT_SMALL_TABLE_BYTES)
    )
    return (
        estimate_source_bytes(df) if num_rows is None else num_rows * _NARROW_ROW_BYTES
    ) <= int(max_bytes)


def broadcast_if_small(lookup_df: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the lookup table `is_small`; otherwise return it unchanged."""
    return broadcast(lookup_df) if is_small(lookup_df, num_rows) else lookup_df


def hint_merge_unless_small(lines: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to exploded lines, unless their source data is small.

    Spark still estimates a list as one row after it is exploded, and would otherwise broadcast
    millions of rows.
    """
    return lines if is_small(lines) else lines.hint("merge")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, max_partition_bytes: int) -> int:
    """Return the shuffle partition count, raised to cap source data at `max_partition_bytes` each."""
    source_bytes = estimate_source_bytes(df)
    min_partitions = (
        math.ceil(source_bytes / max_partition_bytes)
        if source_bytes < _UNKNOWN_BYTES
        else 0
    )
    return max(get_shuffle_partitions(df), min_partitions)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table or checkpoint if it has too few partitions to use all cores.

    This is worthwhile before expensive per-row work. Large tables are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_files := len(df.inputFiles()):
        num_partitions = max(num_files, estimate_source_bytes(df) // _MIN_SPLIT_BYTES)
    else:
        num_partitions = df.rdd.getNumPartitions()
    return df if num_partitions >= num_cores else df.repartition(num_cores)
