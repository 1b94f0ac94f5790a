"""Key-range partitioning for line tables, so that a merge rewrites only the affected partitions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pmod

from claimloom.domain import LINE_KEY
from claimloom.functions.columns import fill_null, integer_divide
from claimloom.sources.stored_table import VersionedTable

KEYS_PER_RANGE = 2**20
# Key ranges map to partitions round-robin, which bounds the partition count for any set of keys.
_NUM_PARTITIONS = 2**14
_PARTITION_PREFIX = "keys_"


def write_by_key_range(table: VersionedTable, df: DataFrame) -> None:
    """Overwrite the table with `df`, partitioned by key range."""
    table.put_by(_partition_name(), df, retire=table.parts)


def rewrite_key_ranges(
    table: VersionedTable, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> set[str]:
    """Rewrite the partitions containing any of `keys` by applying `transform` to their rows.

    `transform` may only update, insert or delete rows with those keys. A table not yet partitioned
    by key range is repartitioned in the same write. Returns the names of the unaffected partitions.
    """
    affected_partitions = {
        name for (name,) in keys.select(_partition_name()).distinct().collect()
    }
    affected_partitions |= {
        name for name in table.parts if not name.startswith(_PARTITION_PREFIX)
    }
    unaffected_partitions = table.parts.keys() - affected_partitions
    table.put_by(
        _partition_name(),
        transform(table.read(affected_partitions)),
        retire=affected_partitions,
    )
    return unaffected_partitions


def _partition_name() -> Column:
    key_range = integer_divide(col(LINE_KEY).try_cast("long"), KEYS_PER_RANGE)
    return concat(
        lit(_PARTITION_PREFIX),
        fill_null(pmod(key_range, _NUM_PARTITIONS).cast("string"), "text"),
    )
