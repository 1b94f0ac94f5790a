"""Streaming sink tables with exactly-once writes per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.operators.ordered import get_latest_per_key
from claimloom.sources.stored_table import VersionedTable

_BATCH_ID_COLUMN = "delivery"


class MicroBatchLog:
    """A log of the rows from all micro-batches, optionally reduced by `combine`, e.g. to sums.

    Each micro-batch is one part of a `VersionedTable`, named by its batch ID. When Spark retries
    the last micro-batch after a restart, the retry replaces that part, so writes are idempotent.

    Compaction is tiered: every `fan_in` parts are merged into one, then every `fan_in` of those,
    and so on. This keeps the part count low while rewriting each row only a logarithmic number of
    times.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        fan_in: int = 16,
    ) -> None:
        self._table = VersionedTable(spark, table_dir)
        self._combine = combine
        self._fan_in = fan_in

    def read(
        self, preprocess: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the combined rows. Reopen the log to see later commits from another writer.

        `preprocess` may filter or repartition the stored rows before they are combined.
        """
        return self._combine(preprocess(self.stored_rows()))

    def stored_rows(self) -> DataFrame:
        """Return the rows of all parts without combining them."""
        return self._table.read()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, first compacting earlier parts if needed."""
        self._combine_parts_before(batch_id)
        self._table.put(str(batch_id), batch_df)

    def _combine_parts_before(self, batch_id: int) -> None:
        span = 1
        while batch_id and batch_id % (span * self._fan_in) == 0:
            span *= self._fan_in
        parts_to_compact = self._parts(range(batch_id - span, batch_id))
        if len(parts_to_compact) > 1:
            self._table.put(
                str(batch_id - 1),
                self._combine(self._table.read(parts_to_compact)),
                retire=parts_to_compact,
            )

    def _parts(self, batch_ids: range) -> list[str]:
        return [name for name in self._table.parts if int(name) in batch_ids]


class UpsertTable:
    """A keyed merge-on-read table. Each micro-batch writes only its new and changed rows."""

    def __init__(
        self, spark: SparkSession, table_dir: str, keys: Sequence[str], fan_in: int = 16
    ) -> None:
        self._keys = list(keys)
        self._log = MicroBatchLog(spark, table_dir, self._newest, fan_in)

    def read(
        self, preprocess: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key.

        `preprocess` may first filter or repartition the stored rows by key columns. This lets a
        caller that then groups by a subset of the key use one shuffle for both steps.
        """
        return self._log.read(preprocess).drop(_BATCH_ID_COLUMN)

    def stored_rows(self) -> DataFrame:
        """Return all rows that a read scans, including superseded versions."""
        return self._log.stored_rows().drop(_BATCH_ID_COLUMN)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's new and changed rows."""
        self._log.write(
            batch_df.withColumn(_BATCH_ID_COLUMN, lit(batch_id).cast("long")), batch_id
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self._keys, [_BATCH_ID_COLUMN])
