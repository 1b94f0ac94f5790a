"""Executor-side helpers for substring deduplication: text segmentation and suffix sorting."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from claimloom.llm.ragged import Ragged, flag_run_ends, flag_run_starts
from claimloom.llm.texts import rolling_hashes, iter_row_blocks

# Number of bytes of a long text to scan for anchors at a time.
_SLICE_BYTES = 2**20
# Number of bytes of suffix prefixes to sort at a time.
_SORT_BYTES = 4 * 2**20


def get_anchor_width(depth: int) -> int:
    """Return the anchor width: the largest power of two up to a third of `depth`, at least 1."""
    return 2 ** max(0, (depth // 3).bit_length() - 1)


def build_segment_rows(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per segment; `lead` is the anchor's offset within the segment.

    Periodic text produces a run of identical segments, collapsed into one row whose `stop` is the
    end of the run.
    """
    width = get_anchor_width(depth)
    for rows, texts in iter_row_blocks(batches):
        data = memoryview(texts.values)
        for text_indices, starts, stops, anchors in split_by_anchor(
            texts, depth, width
        ):
            bounds = zip(starts.tolist(), stops.tolist())
            digests = [
                xxhash.xxh3_128_digest(data[start:stop]) for start, stop in bounds
            ]
            buckets = [
                xxhash.xxh3_64_intdigest(data[pos : pos + width])
                for pos in anchors.tolist()
            ]
            is_run_start = flag_run_starts(text_indices, np.array(digests, object))
            text_offsets = texts.offsets[text_indices]
            yield pa.record_batch(
                {
                    "row_key": rows["row_key"].take(text_indices[is_run_start]),
                    "start": (starts - text_offsets)[is_run_start],
                    "stop": (stops - text_offsets)[flag_run_ends(is_run_start)],
                    "length": (stops - starts)[is_run_start],
                    "lead": (anchors - starts)[is_run_start],
                    "bucket": np.array(buckets, np.uint64).view(np.int64)[is_run_start],
                    "digest": pa.array(digests, pa.binary()).filter(is_run_start),
                }
            )


def find_repeated_spans(segments: pa.Table, depth: int, keep_first: bool) -> pa.Table:
    """Sort the suffixes of a group of complete buckets and return the duplicate spans."""
    sort_keys = [
        (key, "ascending") for key in ("row_key.doc_id", "row_key.content", "start")
    ]
    segments = segments.take(
        pc.sort_indices(segments.flatten(), sort_keys, null_placement="at_start")
    )
    data = Ragged.from_strings(segments["data"])
    suffixes = Ragged.from_ranges(data.offsets[:-1], data.sizes - depth + 1)
    # Only suffixes at the same distance from their anchor can match, so others can be sorted separately.
    num_partitions = math.ceil(len(suffixes.values) * depth / _SORT_BYTES)
    anchors = (
        segments["bucket"].to_numpy() % 2**31
        + data.offsets[:-1]
        + segments["lead"].to_numpy()
    )
    partition_ids = (
        (suffixes.spread(anchors) - suffixes.values) % num_partitions
    ).astype(np.int32)
    is_duplicate = np.zeros(len(data.values), bool)
    for partition_id in range(num_partitions):
        suffix_array, lcp = build_suffix_array(
            data.values, suffixes.values[partition_ids == partition_id], depth
        )
        match_lengths, match_starts = longest_previous_factors(suffix_array, lcp, depth)
        is_duplicate[suffix_array[match_lengths > 0]] = True
        if not keep_first:
            is_duplicate[match_starts[match_lengths > 0]] = True
    positions = np.flatnonzero(is_duplicate)
    segment_indices = np.searchsorted(data.offsets, positions, "right") - 1
    is_run_start = flag_run_starts(
        segment_indices, positions - np.arange(len(positions))
    )
    positions += (segments["start"].to_numpy() - data.offsets[:-1])[segment_indices]
    spans = [
        segments["row_key"].take(segment_indices[is_run_start]),
        positions[is_run_start],
        positions[flag_run_ends(is_run_start)] + depth,
    ]
    return pa.table(spans, ["row_key", "start", "stop"])


def split_by_anchor(
    texts: Ragged, depth: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split the suffixes of at least `depth` bytes into runs that share an anchor.

    A suffix's anchor is its minimizer: the leftmost `width`-byte window with the smallest hash in
    its first `depth` bytes. Suffixes that share this prefix have the same anchor at the same offset.
    A segment is the byte range covered by a run's prefixes. Yields arrays of the segments' text
    indices and of their start, stop and anchor offsets in `texts.values`.
    """
    text_boundaries = np.concatenate([texts.offsets, texts.offsets - depth + 1])
    for offset in range(0, len(texts.values) - depth + 1, _SLICE_BYTES):
        hashes = rolling_hashes(
            texts.values[offset : offset + _SLICE_BYTES + depth - 1], width
        )
        anchors = _sliding_argmin(hashes, depth - width + 1)
        anchor_changes = offset + np.flatnonzero(flag_run_starts(anchors))
        split_points = np.union1d(
            anchor_changes, text_boundaries.clip(offset, offset + len(anchors))
        )
        starts = split_points[:-1]
        stops = split_points[1:] + depth - 1
        text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        in_bounds = stops <= texts.offsets[text_indices + 1]
        columns = (
            text_indices,
            starts,
            stops,
            offset + anchors[starts - offset].astype(np.int64),
        )
        yield tuple(column[in_bounds] for column in columns)


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and longest common prefix (LCP) arrays, comparing only `depth` bytes."""
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.zeros(len(starts), np.int64)
    lcp[1:] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return starts[order], lcp


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of the longest earlier match for each suffix array entry.

    The best earlier suffix is the nearest one with a smaller position, either before or after it
    in suffix order (Crochemore and Ilie, 2008). Matches shorter than `min_length` get length 0.
    """
    left_lengths, left_starts = _previous_smaller(suffix_array, lcp, min_length)
    right_lengths, right_starts = _previous_smaller(
        suffix_array[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    right_lengths = right_lengths[::-1]
    right_starts = right_starts[::-1]
    return np.maximum(left_lengths, right_lengths), np.where(
        left_lengths >= right_lengths, left_starts, right_starts
    )


def _previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's previous smaller value by pointer jumping, tracking the minimum LCP."""
    pointers = np.arange(len(suffix_array)) - 1
    lengths = lcp.copy()
    active = np.arange(len(suffix_array))
    while len(active):
        is_larger = suffix_array[pointers[active]] > suffix_array[active]
        active = active[is_larger & (lengths[active] >= min_length)]
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
    return np.where(lengths >= min_length, lengths, 0), suffix_array[pointers]


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    minima = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima.astype(np.uint32)
