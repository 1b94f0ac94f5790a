"""Exact substring deduplication using a partitioned suffix array and longest previous factors.

Suffixes only need sorting up to the minimum match length, so the suffix array is built in buckets.
Suffixes are bucketed by anchor (see `split_by_anchor`), which co-locates all those that share a
prefix of that length. Three optimizations keep the buckets small without losing a match:

- A bucket with a single segment has no duplicates, so its bytes are never fetched.
- Identical segments would be adjacent in suffix order, so only the earliest is sorted. Every suffix
  of the others has a previous factor of the full match length.
- An oversized bucket is split on progressively more context around the anchor until it fits a task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from claimloom.llm.frames import (
    join_annotations,
    schema_ddl,
    join_lookup,
    row_key,
    store,
)
from claimloom.llm.suffixes import (
    get_anchor_width,
    find_repeated_spans,
    build_segment_rows,
)
from claimloom.llm.texts import iter_row_blocks
from claimloom.operators.sizing import get_shuffle_partitions
from claimloom.sources.storage import scratch_space

# Factor by which the segment width shrinks each time a bucket is split.
_NARROWING = 6


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset. If `keep_first` is false, first
    occurrences are removed too. Matches may overlap, never cross documents, and are computed on the
    original input. Null texts are treated as empty, null ids sort first, and texts are never
    truncated. Rows with the same id and text are duplicates of each other, but neither counts as
    earlier, so they get the same result.

    Each task sorts the suffixes of about `bucket_segments` segments; this does not affect results.
    """

    min_length: int = 400
    keep_first: bool = True
    bucket_segments: int = 4096

    def __post_init__(self) -> None:
        if min(self.min_length, self.bucket_segments) < 1:
            raise ValueError("min_length and bucket_segments must be positive")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_bytes`, merged removed `spans` and `remaining` bytes."""
        return self._cut(docs.select("doc_id", "text")).select(
            "row.doc_id",
            coalesce(octet_length("row.text"), lit(0)).cast("long").alias("n_bytes"),
            coalesce(arrays_zip("start", "stop"), array()).alias("spans"),
            "remaining",
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return all rows with deduplicated text. Partially removed characters become U+FFFD."""
        text = make_valid_utf8(col("remaining").cast("string"))
        cleaned_row = col("row").withField("text", text)
        return self._cut(docs).select(cleaned_row.alias("row")).select("row.*")

    def _cut(self, docs: DataFrame) -> DataFrame:
        with scratch_space(docs.sparkSession) as persist_result:
            spans = persist_result(
                _merge_spans(self._repeats(docs.select(row_key(), "text")))
            )
        annotated = join_annotations(
            docs.select(row_key(), struct("*").alias("row")), spans, "left"
        )
        remove_spans_udf = arrow_udf(_remove_spans, "binary")
        return annotated.withColumn(
            "remaining", remove_spans_udf("row.text", "start", "stop")
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Return the `row_key`, `start` and `stop` of all spans to remove, before merging."""
        depth = self.min_length
        keep_first = self.keep_first
        span_schema = f"{schema_ddl(texts, 'row_key')}, start long, stop long"
        segment_schema = (
            f"{span_schema}, length long, lead long, bucket long, digest binary"
        )
        segments = store(
            texts.mapInArrow(
                lambda batches: build_segment_rows(batches, depth), segment_schema
            )
        )
        is_periodic = col("stop") > col("start") + col("length")
        copy_count = F.sum(1 + is_periodic.cast("int")).alias("copies")
        candidate_buckets = store(
            segments.groupBy("bucket").agg(copy_count).filter("copies > 1")
        )
        segments = store(join_lookup(segments, candidate_buckets, "bucket", "semi"))

        span_dfs, candidate_dfs = [], []
        width = depth - get_anchor_width(depth) + 1
        while True:
            first_occurrence = F.min(
                struct(*segments.drop("stop", "bucket", "digest").columns)
            )
            distinct_segments = segments.groupBy("bucket", "digest").agg(
                copy_count, first_occurrence.alias("first")
            )
            distinct_segments = store(
                distinct_segments.select("bucket", "copies", "first.*")
            )
            span_dfs.append(self._equal_segments(segments, distinct_segments))
            bucket_sizes = store(
                distinct_segments.groupBy("bucket").count().filter("count > 1")
            )
            candidates = join_lookup(
                distinct_segments.drop("copies"), bucket_sizes, "bucket"
            )
            candidates = store(
                candidates
                if "data" in candidates.columns
                else _with_segment_bytes(candidates, texts)
            )
            needs_split = (col("count") > self.bucket_segments) & lit(width > 1)
            candidate_dfs.append(candidates.filter(~needs_split))
            if candidates.filter(needs_split).isEmpty():
                break
            width = math.ceil(width / _NARROWING)
            segments = store(self._narrow(candidates.filter(needs_split), width))

        candidates = reduce(DataFrame.unionByName, candidate_dfs)
        num_groups = max(
            get_shuffle_partitions(texts),
            2 * candidates.count() // self.bucket_segments,
        )
        grouped = candidates.withColumn("lot", pmod("bucket", lit(num_groups))).groupBy(
            "lot"
        )
        span_dfs.append(
            grouped.applyInArrow(
                lambda group: find_repeated_spans(group, depth, keep_first), span_schema
            )
        )
        return reduce(DataFrame.unionByName, span_dfs)

    def _equal_segments(
        self, segments: DataFrame, distinct_segments: DataFrame
    ) -> DataFrame:
        """Return the spans of segments that are removed as exact duplicates of another segment."""
        retained = (
            distinct_segments
            if self.keep_first
            else distinct_segments.filter("copies = 1")
        )
        suffix_count = (col("length") - self.min_length + 1).alias("spared")
        return (
            segments.join(
                retained.select("row_key", "start", suffix_count),
                ["row_key", "start"],
                "left",
            )
            .select(
                "row_key", (col("start") + zeroifnull("spared")).alias("start"), "stop"
            )
            .filter(col("stop") - col("start") >= self.min_length)
        )

    def _narrow(self, segments: DataFrame, width: int) -> DataFrame:
        """Split segments into bands of `width` suffixes, by their distance from the anchor.

        The new bucket key hashes the band index and the bytes covered by every suffix in the band.
        """
        last_suffix = col("length") - self.min_length
        bands = sequence(
            floor((col("lead") - last_suffix) / width), floor(col("lead") / width)
        )
        shared_start = col("lead") - col("band") * width
        band_start = greatest(shared_start - width + 1, lit(0))
        length = least(shared_start, last_suffix) - band_start + self.min_length
        data = substring("data", band_start + 1, length)
        shared_bytes = substring("data", shared_start + 1, self.min_length - width + 1)
        return segments.withColumn("band", explode(bands)).select(
            "row_key",
            (col("start") + band_start).alias("start"),
            (col("start") + band_start + length).alias("stop"),
            length.alias("length"),
            (col("lead") - band_start).alias("lead"),
            xxhash64("band", shared_bytes).alias("bucket"),
            unhex(sha2(data, 256)).alias("digest"),
            data.alias("data"),
        )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as a `data` column, reading every text once."""
    segment_list = collect_list(struct(*segments.columns)).alias("wanted")
    segments_by_row = store(segments.groupBy("row_key").agg(segment_list))

    def extract_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_row_blocks(batches):
            segment_batch = pa.RecordBatch.from_struct_array(rows["wanted"].flatten())
            text_offsets = np.repeat(
                block.offsets[:-1], rows["wanted"].value_lengths().to_numpy()
            )
            bounds = zip(
                text_offsets + segment_batch["start"].to_numpy(),
                segment_batch["length"].to_pylist(),
            )
            data = [
                block.values[start : start + length].tobytes()
                for start, length in bounds
            ]
            yield segment_batch.append_column("data", pa.array(data, pa.binary()))

    schema = f"{schema_ddl(segments)}, data binary"
    extracted = join_annotations(texts, segments_by_row, "inner").mapInArrow(
        extract_bytes, schema
    )
    return extracted.dropDuplicates(["row_key", "start"])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into `start` and `stop` arrays per `row_key`.

    With starts and stops sorted independently, a gap occurs where a start exceeds the previous stop.
    """
    spans_by_row = spans.groupBy("row_key").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    sorted_bounds = spans_by_row.selectExpr(
        "row_key", "sort_array(spans.start) a", "sort_array(spans.stop) b"
    )
    return sorted_bounds.selectExpr(
        "row_key",
        "filter(a, (start, i) -> coalesce(start > get(b, i - 1), true)) AS start",
        "filter(b, (stop, i) -> coalesce(get(a, i + 1) > stop, true)) AS stop",
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    remaining = []
    for text, span_starts, span_stops in zip(
        texts.cast(pa.binary()), starts.to_pylist(), stops.to_pylist()
    ):
        data = text.as_py() or b""
        gaps = zip([0, *(span_stops or ())], [*(span_starts or ()), len(data)])
        remaining.append(b"".join(data[start:stop] for start, stop in gaps))
    return pa.array(remaining, pa.binary())
