"""Executor-side functions that track the latest listing per line key in Spark's state store.

This module is pickled by value with each task, so it imports nothing else from the package.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

# The fields of a listing: its key, its ordering columns, and its contribution to the totals.
_LISTING_FIELD_TYPES = {
    "key": "string",
    "micros": "long",
    "result_id": "long",
    "item_no": "int",
    "finalgroup": "string",
    "cents": "long",
}
STATE_SCHEMA = ", ".join(
    f"{name} array<{data_type}>" for name, data_type in _LISTING_FIELD_TYPES.items()
)
DELTA_SCHEMA = "finalgroup string, line_count long, cents long"
_DELTA_COLUMNS = pd.Index(["finalgroup", "line_count", "cents"])


def newest_of_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest listing per key in each batch, to reduce hot-key skew before the shuffle."""
    for batch in batches:
        sorted_batch = batch.sort_values(["micros", "result_id", "item_no"])
        yield sorted_batch.drop_duplicates("key", keep="last")


def move_totals(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert newer listings into the state, and yield the resulting deltas for each group.

    This is called once per state entry, and building typed pandas columns costs far more than
    processing an entry's few keys. Each `listing` therefore arrives as one `;`-delimited string,
    and the deltas are returned as plain objects, which Spark converts for many entries at once.
    """
    latest_by_key = {
        key: tuple(listing) for key, *listing in zip(*(state.getOption or ()))
    }
    line_deltas = defaultdict(int)
    cent_deltas = defaultdict(int)

    def add_delta(listing: tuple, sign: int) -> None:
        *_, group, amount = listing
        line_deltas[group] += sign
        cent_deltas[group] += sign * amount

    for batch in batches:
        for key, listing in map(_parse_listing, batch["listing"].tolist()):
            if listing > latest_by_key.get(key, ()):
                if key in latest_by_key:
                    add_delta(latest_by_key[key], -1)
                add_delta(listing, 1)
                latest_by_key[key] = listing
    if line_deltas:
        state.update((list(latest_by_key), *map(list, zip(*latest_by_key.values()))))
        deltas = [
            (group, line_deltas[group], cent_deltas[group]) for group in line_deltas
        ]
        yield pd.DataFrame(deltas, columns=_DELTA_COLUMNS, dtype=object)


def _parse_listing(text: str) -> tuple[str, tuple]:
    """Parse a listing into its key and other fields. A missing timestamp or ID defaults to 0."""
    # Keys and groups were extracted from `;`-delimited lists, so they cannot contain `;`.
    key, micros, result_id, item_no, group, cents = text.split(";")
    return key, (int(micros or 0), int(result_id or 0), int(item_no), group, int(cents))
