"""Roll up claim lines to one row per claim, with positionally aligned lists."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    concat_ws,
    expr,
    min_by,
    sort_array,
    struct,
)

from claimloom.domain import CLAIM_KEY, ITEM_SEPARATOR, LINE_KEY
from claimloom.functions.columns import quote_identifier
from claimloom.operators.ordered import SLICE_COLUMN, assign_range_slices
from claimloom.operators.sizing import is_small
from claimloom.operators.skew import detect_hot_keys
from claimloom.sources.storage import materialize


class RollupSpec(NamedTuple):
    """Specifies how each line column is aggregated. Column names are preserved.

    `lists` become `;`-delimited lists in line order, with nulls as empty items. `firsts` take the
    first line's value, even if it is null. `totals` maps columns to an aggregate function that can
    be reapplied to its partial results, such as `sum`, `min` or `max`.
    """

    lists: Sequence[str]
    firsts: Sequence[str]
    totals: Mapping[str, Callable[[str], Column]]


def first_line_struct(*columns: str) -> Column:
    """Aggregate to a struct of the lowest line key and that line's `columns`, preserving nulls."""
    return min_by(struct(LINE_KEY, *columns), LINE_KEY)


def roll_up_claims(lines: DataFrame, spec: RollupSpec) -> DataFrame:
    """Aggregate lines to one row per claim, with the lowest line key as `sequencenumber`.

    All lists are built from one sorted array, so they are aligned and independent of row order.

    Hot claims are pre-aggregated in range slices. The final task only receives each slice's
    concatenated strings, which add up to the size of the output row.
    """
    lines = lines.select(*CLAIM_KEY, LINE_KEY, *spec.lists, *spec.firsts, *spec.totals)
    is_hot = detect_hot_keys(lines, CLAIM_KEY)
    if is_hot is None:
        return roll_up_by_keys(lines, CLAIM_KEY, spec)
    sliced_df = assign_range_slices(lines.filter(is_hot), [*CLAIM_KEY, LINE_KEY])
    partial_rollups = roll_up_by_keys(sliced_df, [*CLAIM_KEY, SLICE_COLUMN], spec)
    return roll_up_by_keys(lines.filter(~is_hot), CLAIM_KEY, spec).unionByName(
        roll_up_by_keys(partial_rollups, CLAIM_KEY, spec)
    )


def roll_up_with_members(
    lines: DataFrame, members: DataFrame, spec: RollupSpec
) -> DataFrame:
    """Roll up claims and left join `members`, which must have one row per `member_id`.

    Rolled-up claims are too wide to shuffle again for the join. If `members` is too large to
    broadcast, lines are repartitioned by member so that the rollup and the join share one shuffle.
    Hot members are handled separately, as there are few enough of them to broadcast.
    """

    def roll_up_with_broadcast_join(
        line_subset: DataFrame, member_subset: DataFrame
    ) -> DataFrame:
        claims = roll_up_claims(line_subset, spec)
        return claims.join(broadcast(member_subset), "member_id", "left")

    def roll_up_with_shuffle_join(line_subset: DataFrame) -> DataFrame:
        claims = roll_up_by_keys(line_subset.repartition("member_id"), CLAIM_KEY, spec)
        return claims.join(members, "member_id", "left")

    if is_small(members):
        return roll_up_with_broadcast_join(lines, members)
    is_hot = detect_hot_keys(lines, ["member_id"])
    if is_hot is None:
        return roll_up_with_shuffle_join(lines)
    return roll_up_with_shuffle_join(lines.filter(~is_hot)).unionByName(
        roll_up_with_broadcast_join(
            materialize(lines.filter(is_hot)), members.filter(is_hot)
        )
    )


def roll_up_by_keys(df: DataFrame, keys: Sequence[str], spec: RollupSpec) -> DataFrame:
    """Roll up by `keys` without skew handling, for groups of bounded size.

    Reapplying it to its own output concatenates the lists of a claim's partial rollups.
    """

    def to_list_item(name: str) -> Column:
        return expr(
            f"coalesce(string({quote_identifier(name)}), '') AS {quote_identifier(name)}"
        )

    def concat_items(name: str) -> Column:
        return concat_ws(ITEM_SEPARATOR, f"_lines.{quote_identifier(name)}")

    # Build the structs here to use codegen; inside the aggregate they would be interpreted.
    packed_df = df.select(
        *keys,
        *spec.totals,
        LINE_KEY,
        struct(LINE_KEY, *map(to_list_item, spec.lists)).alias("_items"),
        struct(LINE_KEY, *spec.firsts).alias("_header"),
    )
    claims = packed_df.groupBy(*keys).agg(
        sort_array(collect_list("_items")).alias("_lines"),
        min_by("_header", LINE_KEY).alias("_first"),
        *(agg_func(name).alias(name) for name, agg_func in spec.totals.items()),
    )
    list_columns = [concat_items(name).alias(name) for name in spec.lists]
    return claims.select(*keys, "_first.*", *list_columns, *spec.totals)
