"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from claimloom.operators.sizing import get_shuffle_partitions
from claimloom.operators.skew import detect_hot_keys, salted_join
from claimloom.session import with_settings
from claimloom.sources.storage import materialize_as_table

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is copied several times, off-heap and in Python, and neither releases memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and clean up the shuffle files used to compute them."""
    with with_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize_as_table(rows)


def row_key(*columns: Column | str) -> Column:
    """Build a join key that is stable across scans: `doc_id` plus a hash of `text` and `columns`.

    Rows with the same id, including null, get different keys unless they are duplicates.
    """
    return struct("doc_id", xxhash64("text", *columns).alias("content")).alias(
        "row_key"
    )


def schema_ddl(rows: DataFrame, *columns: str) -> str:
    """Return the DDL schema of `columns` (default: all), for UDFs that pass them through."""
    dtypes = dict(rows.dtypes)
    return ", ".join(f"{name} {dtypes[name]}" for name in columns or rows.columns)


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a uniform pseudorandom value in (0, 1) that depends only on `seed` and `columns`."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a `lookup` table of any size with one row per key, salting hot keys in `rows`."""
    return salted_join(rows, lookup, [key], detect_hot_keys(rows, [key]), how)


def join_annotations(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join documents to their materialized annotations on `row_key`.

    Annotations grow with the corpus, so they are never broadcast. Their rows are narrow, so they
    form the build side of a shuffle hash join, which avoids sorting the document texts.
    """
    return docs.join(annotations.hint("shuffle_hash"), "row_key", how)


def get_slice_count(rows: DataFrame) -> int:
    """Return how many range slices to split ordered data into so that each task gets several."""
    return 16 * get_shuffle_partitions(rows)


def with_running_total(
    rows: DataFrame,
    value: Column,
    group_by: Sequence[str],
    slice_id: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add `before`, the sum of `value` over a group's preceding rows, and the group's `total`.

    `slice_id` must be non-decreasing in `order_by` order. Each slice is summed independently and
    offset by the total of the preceding slices, so no task has to process an entire group.
    """
    sliced = rows.withColumn(
        "cell", struct(struct(lit(0), *group_by).alias("of"), slice_id)
    )
    group_window = Window.partitionBy("cell.of")
    slice_offsets = (
        sliced.groupBy("cell")
        .agg(F.sum(value).alias("part"))
        .select(
            "cell",
            (F.sum("part").over(group_window.orderBy("cell")) - col("part")).alias(
                "before"
            ),
            F.sum("part").over(group_window).alias("total"),
        )
    )
    slice_window = (
        Window.partitionBy("cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = col("before") + F.sum(value).over(slice_window) - value
    return (
        sliced.join(slice_offsets, "cell")
        .withColumn("before", preceding_sum)
        .drop("cell")
    )


def replicate_rows(docs: DataFrame, key: Column, counts: DataFrame) -> DataFrame:
    """Repeat each row of `docs` according to `counts`, which has its `row_key` and `copies`.

    Rows with the same `key` are indistinguishable, so their copies are split evenly among them.
    """
    changed_counts = store(
        counts.groupBy("row_key")
        .agg(F.sum("copies").alias("copies"), count("*").alias("rows"))
        .filter("copies != rows")
    )
    rows = join_annotations(
        docs.select(key, struct("*").alias("row")), changed_counts, "left"
    )
    if not changed_counts.filter("rows > 1").isEmpty():
        sort_key = struct(xxhash64(to_json("row")), spark_partition_id())
        duplicates = store(rows.filter("rows > 1").withColumn("place", sort_key))
        ranked = with_running_total(
            duplicates, lit(1), ["row_key"], col("place"), ["place"]
        )
        allocated = ranked.withColumn(
            "copies", expr("(copies + rows - 1 - before) div rows")
        )
        rows = rows.filter("coalesce(rows, 1) = 1").union(
            allocated.select(*rows.columns)
        )
    repeats = array_repeat(lit(0), coalesce(col("copies").cast("int"), lit(1)))
    return rows.select("row", explode(repeats)).select("row.*")


def filter_by_verdict(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as `kept` in `verdicts`, which has a `row_key` for each."""
    return replicate_rows(
        docs, row_key(), verdicts.withColumn("copies", col("kept").cast("int"))
    )
