"""Task-level prefix filtering and candidate verification for the Jaccard join."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from claimloom.llm.ragged import Ragged
from claimloom.llm.texts import splitmix64

_LINK_COLUMNS = ("node", "other", "common", "total")
LINK_SCHEMA = ", ".join(f"{name} long" for name in _LINK_COLUMNS)

_Counts = Column | np.ndarray


def meets_threshold(count: _Counts, total: _Counts, threshold: Fraction) -> _Counts:
    """Return whether `count / total` is at least `threshold`, using integer arithmetic."""
    return count * threshold.denominator >= total * threshold.numerator


def links_in_tile(
    tile: pa.Table,
    *,
    threshold: Fraction,
    orders: int,
    mirrored: bool,
    every_link: bool,
) -> pa.Table:
    """Return the edges between a tile's `probing` rows and the other rows they match.

    Candidates must pass the prefix filter under all `orders` orderings. Unless `every_link` is set,
    sets already in the same `group` are skipped, and a single edge merges two groups. If `mirrored`
    (a self-join), each pair is emitted only from its smaller node.
    """
    nodes = tile["node"].to_numpy()
    is_probe = tile["probing"].to_numpy()
    groups = tile["node" if every_link else "group"].to_numpy().copy()
    shingles = Ragged.from_lists(tile["shingles"])
    tokens, token_ids = np.unique(shingles.values.view(np.uint64), return_inverse=True)
    sets = shingles.with_values(token_ids.astype(np.int32))
    sizes = shingles.sizes
    in_prefix = meets_threshold(
        sets.spread(sizes) - sets.positions(), sets.spread(sizes), threshold
    )
    prefix_filters = [
        _rank_tokens(sets, splitmix64(tokens + np.uint64(seed))).select(in_prefix)
        for seed in range(orders)
    ]
    mask = np.zeros(len(tokens), bool)
    members = np.flatnonzero(~is_probe)
    edges = []
    for probe in np.flatnonzero(is_probe):
        candidates = members[nodes[members] > nodes[probe]] if mirrored else members
        candidates = candidates[groups[candidates] != groups[probe]]
        for prefixes in prefix_filters:
            candidates = candidates[
                _count_overlaps(prefixes, probe, candidates, mask) > 0
            ]
        overlaps = _count_overlaps(sets, probe, candidates, mask)
        union_sizes = sizes[probe] + sizes[candidates] - overlaps
        matches = np.flatnonzero(meets_threshold(overlaps, union_sizes, threshold))
        if len(matches) and not every_link:
            merged_groups, first_indices = np.unique(
                groups[candidates[matches]], return_index=True
            )
            groups[np.isin(groups, merged_groups)] = groups[probe]
            matches = matches[first_indices]
        pairs = np.stack(
            [
                np.full(len(candidates), nodes[probe]),
                nodes[candidates],
                overlaps,
                union_sizes,
            ]
        )
        edges.append(pairs[:, matches])
    return pa.table(
        list(np.hstack([np.empty((4, 0), np.int64), *edges])), _LINK_COLUMNS
    )


def _rank_tokens(sets: Ragged, sort_keys: np.ndarray) -> Ragged:
    """Rank tokens by `sort_keys` and return each set as its token ranks in ascending order."""
    ranks = np.empty(len(sort_keys), np.int64)
    ranks[np.argsort(sort_keys)] = np.arange(len(sort_keys))
    sorted_ranks = np.sort(sets.with_values(ranks[sets.values]).cells())
    return sets.with_values(sorted_ranks.astype(np.int32))


def _count_overlaps(
    sets: Ragged, probe: int, candidates: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Count the tokens that the probe set shares with each candidate.

    `mask` is a reusable scratch buffer. It must be all False on entry and is reset on return.
    """
    mask[sets[probe]] = True
    candidate_sets = sets.take(candidates)
    counts = candidate_sets.sums(mask[candidate_sets.values])
    mask[sets[probe]] = False
    return counts
