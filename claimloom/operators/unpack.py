"""Explode claim-level list columns into one row per claim line."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    col,
    concat,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    to_json,
)

from claimloom.domain import (
    CODE_LIST_COLUMNS,
    KEY_LIST_COLUMN,
    LINE_KEY,
    MAX_RESPONSE_LINES,
    NOT_PROCESSED,
)
from claimloom.functions.columns import ColumnOrName
from claimloom.functions.lists import item_count, items
from claimloom.operators.checks import fail_on_nulls, fail_unless
from claimloom.operators.sizing import hint_merge_unless_small
from claimloom.operators.skew import detect_hot_keys, salted_join

ITEM_NO = "item_no"

# Maps each line-level output column to its source list column in the grouper response.
LINE_LISTS = {LINE_KEY: KEY_LIST_COLUMN, **CODE_LIST_COLUMNS}


class UnpackResult(NamedTuple):
    """Lines exploded from valid responses, and the responses that failed the list length check."""

    lines: DataFrame
    set_aside: DataFrame


def explode_lists(
    claims: DataFrame, lists: Mapping[str, ColumnOrName], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode parallel lists into one row per item of the first list.

    Each row has the `keep` columns, `item_no` and one item from each list. `lists` maps output
    column names to list columns. Shorter lists are padded with nulls.
    """
    zipped = arrays_zip(*(items(column).alias(name) for name, column in lists.items()))
    return (
        claims.select(*keep, posexplode(zipped).alias("_index", "_item"))
        .select(*keep, (col("_index") + 1).alias(ITEM_NO), "_item.*")
        .filter(isnotnull(next(iter(lists))))
    )


def list_lengths_match(
    lists: Iterable[ColumnOrName], cap: int = MAX_RESPONSE_LINES
) -> Column:
    """Check that the lists have equal lengths or all reach `cap`, the grouper's output limit."""
    lengths = array(*map(item_count, lists))
    return array_min(lengths) >= least(array_max(lengths), lit(cap))


def unpack_answers(
    responses: DataFrame,
    lists: Mapping[str, str] = LINE_LISTS,
    keep: Sequence[str] = (),
    *,
    cap: int = MAX_RESPONSE_LINES,
    strict: bool = False,
) -> UnpackResult:
    """Validate list lengths, then apply `explode_lists` to the valid responses.

    Mismatched lengths could assign items to the wrong lines, so such responses are returned in
    `set_aside` or, if `strict`, fail the query.
    """
    lengths_match = list_lengths_match(lists.values(), cap)
    if strict:
        message = concat(
            lit("lists differ in length: "), to_json(struct(*lists.values()))
        )
        valid_responses = fail_unless(responses, lengths_match, message)
    else:
        valid_responses = responses.filter(lengths_match)
    return UnpackResult(
        explode_lists(valid_responses, lists, keep), responses.filter(~lengths_match)
    )


def attach_codes(
    base_table: DataFrame,
    line_codes: DataFrame,
    *,
    keep: Sequence[str] = (),
    unique_keys: bool = False,
) -> DataFrame:
    """Left join `line_codes` onto the base table by line key.

    Unmatched lines and missing codes default to `0`. Keys absent from the base table are ignored,
    and a null key fails the query. The `keep` columns of `line_codes` are passed through and may be
    null. Set `unique_keys` to skip hot key detection when each key is known to appear only once.
    """
    hot_keys = (
        None
        if unique_keys
        else detect_hot_keys(line_codes.filter(isnotnull(LINE_KEY)), [LINE_KEY])
    )
    if hot_keys is None:
        joined = base_table.join(hint_merge_unless_small(line_codes), LINE_KEY, "left")
    else:
        # The nullable side of an outer join cannot be salted, so union an anti and an inner join.
        coded_keys = hint_merge_unless_small(line_codes.select(LINE_KEY).distinct())
        unmatched = base_table.join(coded_keys, LINE_KEY, "left_anti")
        matched = salted_join(
            hint_merge_unless_small(line_codes), base_table, [LINE_KEY], hot_keys
        )
        joined = unmatched.unionByName(matched, allowMissingColumns=True)
    code_columns = [
        name for name in line_codes.columns if name not in (LINE_KEY, *keep)
    ]
    return fail_on_nulls(
        joined.fillna(NOT_PROCESSED, code_columns), [LINE_KEY, *code_columns]
    )
