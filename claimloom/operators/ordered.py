"""Order-dependent aggregations that scale to groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from claimloom.functions.columns import ColumnOrName, fill_null
from claimloom.operators.sizing import get_shuffle_partitions
from claimloom.operators.skew import detect_hot_keys, null_safe_join
from claimloom.sources.storage import materialize

SLICE_COLUMN = "_slice"


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    if_no_rows: int | None = None


def sum_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a sum aggregate that is 0 for empty input."""
    return MergeableAggregate(value, F.sum, lambda left, right: left + right, 0)


def row_count() -> MergeableAggregate:
    """Return a row count aggregate."""
    return sum_of(lit(1))


def min_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a minimum aggregate that is null for empty input."""
    return MergeableAggregate(value, F.min, least)


def max_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a maximum aggregate that is null for empty input."""
    return MergeableAggregate(value, F.max, greatest)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by the `order` columns, along with any `extra_aggs`.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_columns)).alias("_winner"), *extra_aggs
    )
    extra_columns = latest_df.columns[len(keys) + 1 :]
    return latest_df.select(*keys, "_winner.*", *extra_columns).select(
        *rows.columns, *extra_columns
    )


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    folds: Mapping[str, MergeableAggregate],
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each aggregate in `folds`, computed over the group's preceding rows.

    This covers ranks, running totals, and lookups of a group's first or previous row. Hot keys use
    `with_preceding_in_slices`, and all others use a regular window. Hot keys are detected in
    `rows`; pass `hot_in` to detect them in a DataFrame that is cheaper to sample.
    """
    is_hot = detect_hot_keys(rows if hot_in is None else hot_in, keys)
    if is_hot is None:
        return _with_window_aggregates(rows, keys, order, folds)
    return _with_window_aggregates(
        rows.filter(~is_hot), keys, order, folds
    ).unionByName(with_preceding_in_slices(rows.filter(is_hot), keys, order, folds))


def with_preceding_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    folds: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Compute `with_preceding` for a few very large groups, or a whole table if `keys` is empty.

    Each range slice is aggregated independently, then merged with the preceding slices' totals.
    """
    sliced_df = assign_range_slices(rows, [*keys, *order])
    slice_keys = [*keys, SLICE_COLUMN]
    offset_columns = {name: f"_carried_{name}" for name in folds}
    slice_totals = sliced_df.groupBy(*slice_keys).agg(
        *(
            agg.aggregate(agg.value).alias(offset_columns[name])
            for name, agg in folds.items()
        )
    )
    offset_aggs = {
        offset_columns[name]: agg._replace(value=offset_columns[name])
        for name, agg in folds.items()
    }
    offsets = _with_window_aggregates(slice_totals, keys, [SLICE_COLUMN], offset_aggs)
    # Safe to broadcast: one row per slice plus one per group, regardless of the input size.
    joined_df = null_safe_join(
        _with_window_aggregates(sliced_df, slice_keys, order, folds),
        broadcast(offsets),
        slice_keys,
    )
    return joined_df.withColumns(
        {
            name: agg.combine(col(offset_columns[name]), col(name))
            for name, agg in folds.items()
        }
    ).drop(SLICE_COLUMN, *offset_columns.values())


def assign_range_slices(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by `order` into roughly equal slices, with the slice ID in `SLICE_COLUMN`.

    Range bounds are sampled and vary between runs, so the IDs are materialized. Each slice then
    gets its own partition, so windows and aggregates by `SLICE_COLUMN` need no further shuffle.
    """
    num_slices = get_shuffle_partitions(rows)
    sliced_df = rows.repartitionByRange(num_slices, *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    return materialize(sliced_df).repartitionById(num_slices, col(SLICE_COLUMN))


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    folds: Mapping[str, MergeableAggregate],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: fill_null(
                agg.aggregate(agg.value).over(preceding_window), agg.if_no_rows
            )
            for name, agg in folds.items()
        }
    )
