"""Hot key detection and skew-aware joins.

Placeholders and nulls make hot keys common in claims: one member ID, provider or claim can account
for a large share of a table. Hot keys are detected by sampling. Whether a key is classified as hot
only affects partitioning, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from claimloom.operators.sizing import (
    is_small,
    may_multiply_rows,
    get_shuffle_partitions,
)
from claimloom.sources.storage import materialize_with_metrics, materialize_as_table

HOT_KEY_CONF_KEY = "spark.claimloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100
# A key is not hot if this many keys of its size fit in an average partition.
_KEYS_PER_TASK = 4
# Producing a join pair is much cheaper than shuffling a row, so this many pairs count as one row.
_PAIRS_PER_ROW = 2.5
_SALT_COLUMN = "_salt"
_TILE_COLUMNS = ("_tile_row", "_tile_column")


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on the `keys` columns that matches hot keys, or None if there are none.

    A key is hot if it reaches both the configured row count and a quarter of an average partition.
    This limits hot keys to four per shuffle partition, so all of them can be collected.
    """
    if is_small(df):
        return None
    # Cast to string so that a key has the same hash in a table that stores it as a wider type.
    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    threshold = _get_hot_key_threshold(df)
    max_hot_keys = _KEYS_PER_TASK * get_shuffle_partitions(df)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    # The rollup adds a grand total row, which sorts first.
    counts = (
        df.sample(fraction=fraction, seed=0)
        .select(key_hash.alias("digest"))
        .rollup("digest")
        .agg(count("*").alias("sampled"))
        .filter(col("sampled") >= threshold * fraction)
        .orderBy(desc("sampled"), "digest")
        .take(1 + max_hot_keys)
    )
    hot_hashes = [
        row.digest
        for row in counts[1:]
        if row.sampled * max_hot_keys >= counts[0].sampled
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` of any size that has few rows per key.

    A small lookup is broadcast; if its sources do not bound its size, it is materialized and
    measured first. Otherwise hot keys are salted. They are detected in `df`; pass `hot_in` to
    detect them in a DataFrame that is cheaper to sample.
    """
    if is_small(lookup_df) and may_multiply_rows(lookup_df):
        lookup_df = materialize_as_table(lookup_df)
    if is_small(lookup_df):
        return _join(df, broadcast(lookup_df), keys, how, nulls_equal)
    is_hot = detect_hot_keys(df if hot_in is None else hot_in, keys)
    return salted_join(df, lookup_df, keys, is_hot, how, nulls_equal=nulls_equal)


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe `skew_join` against a narrow derived table, such as totals by code.

    A summary is often tiny regardless of its source size, but that is not guaranteed. It is
    materialized and counted first, so `df` is shuffled only if the summary is too big to broadcast.
    """
    if not is_small(summary_df):
        summary_df, metrics = materialize_with_metrics(summary_df, rows=count("*"))
        if is_small(summary_df, metrics["rows"]):
            return null_safe_join(df, broadcast(summary_df), keys, how)
    return skew_join(df, summary_df, keys, how, nulls_equal=True, hot_in=hot_in)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized, deduplicated DataFrames that can both have many rows per key.

    Hot keys are identified by their number of output pairs, which are split into a grid of tiles.
    Each left row is replicated across one grid row, and each right row across one grid column.
    """
    tile_size = math.isqrt(int(_PAIRS_PER_ROW * _get_hot_key_threshold(left)))
    grids, metrics = materialize_with_metrics(
        left.groupBy(*keys)
        .agg(count("*").alias("_l"))
        .join(right.groupBy(*keys).agg(count("*").alias("_r")), list(keys))
        .filter(col("_l").cast("double") * col("_r") > tile_size**2)
        .select(
            *keys,
            array(*(ceil(col(name) / tile_size) for name in ("_l", "_r"))).alias(
                "_grid"
            ),
        ),
        keys=count("*"),
    )
    if not metrics["keys"]:
        return left.join(right, list(keys))

    def assign_tiles(df: DataFrame, hash_axis: int) -> DataFrame:
        tiled_df = join_summary(df, grids, keys, "left")
        for axis, name in enumerate(_TILE_COLUMNS):
            num_tiles = coalesce(col("_grid")[axis], lit(1))
            hashed_tile = array(pmod(xxhash64(*df.columns), num_tiles))
            all_tiles = sequence(lit(0), num_tiles - 1)
            tiled_df = tiled_df.withColumn(
                name, explode(hashed_tile if axis == hash_axis else all_tiles)
            )
        # Tiles are small but expensive to join, so AQE must not coalesce their partitions.
        return tiled_df.drop("_grid").repartition(
            get_shuffle_partitions(df), *keys, *_TILE_COLUMNS
        )

    return (
        assign_tiles(left, 0)
        .join(assign_tiles(right, 1), [*keys, *_TILE_COLUMNS])
        .drop(*_TILE_COLUMNS)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
    *,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join after salting the hot keys in `df` and replicating their `lookup_df` rows per salt.

    AQE splits a skewed partition only if both inputs come directly from a shuffle, which is not
    the case when one side is aggregated.

    The salt is derived from the row's source partition ID. Unlike a row hash, it also distributes
    exact duplicates, and unlike a random number, it is stable across task retries.
    """
    if is_hot is not None:
        num_salts = get_shuffle_partitions(df)
        row_salt = spark_partition_id() % num_salts
        max_salt = when(is_hot, num_salts - 1).otherwise(0)
        df = df.withColumn(_SALT_COLUMN, when(is_hot, row_salt).otherwise(0))
        lookup_df = lookup_df.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), max_salt))
        )
        keys = [*keys, _SALT_COLUMN]
    return _join(df, lookup_df, keys, how, nulls_equal).drop(_SALT_COLUMN)


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_CONF_KEY, str(_DEFAULT_HOT_KEY_ROWS)))


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_equal: bool
) -> DataFrame:
    if nulls_equal:
        return null_safe_join(left, right, keys, how)
    return left.join(right, list(keys), how)
