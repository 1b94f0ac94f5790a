"""Build word shingle sets and count the shingles each document shares with the rest of a corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, octet_length

from claimloom.llm.frames import schema_ddl, row_key
from claimloom.llm.ragged import Ragged, flag_run_ends, flag_run_starts
from claimloom.llm.texts import (
    lower_ascii,
    ngram_hashes,
    splitmix64,
    iter_text_blocks,
    make_text_udf,
    word_hashes,
)
from claimloom.operators.sizing import get_shuffle_partitions

# Bytes of text whose shingles a task holds in memory at once, on either side of the shuffle.
_LOT_BYTES = 4 * 2**20
# Estimated per-row overhead in addition to the text.
_ROW_BYTES = 32


def shingle_sets(texts: Ragged, shingle_size: int) -> Ragged:
    """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing."""
    shingles = ngram_hashes(word_hashes(lower_ascii(texts)), shingle_size)
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.select(flag_run_starts(shingles.owners(), shingles.values))


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the result of `shingle_sets` as an array column."""

    def build_shingle_array(texts: Ragged) -> pa.Array:
        sets = shingle_sets(texts, shingle_size)
        return pa.ListArray.from_arrays(
            sets.offsets.astype(np.int32), sets.values.view(np.int64)
        )

    return make_text_udf(build_shingle_array, "array<long>")(text)


def count_shared_shingles(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return each row's `row_key`, unique `row_no`, `n_shingles`, set `digest` and `shared` count.

    `shared` is an upper bound on the number of the row's shingles that also occur in other rows.
    All shingles in the corpus are counted, but they are shuffled as short hash codes, packed by
    destination bucket. Hash collisions can only increase the count.
    """
    n_docs, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    counter = _SharedShingleCounter(
        words=shingle_size,
        buckets=max(
            get_shuffle_partitions(docs),
            ((n_bytes or 0) + n_docs * _ROW_BYTES) // _LOT_BYTES,
        ),
        tag_bits=min(40, n_docs.bit_length() + 4),
    )
    # Sort so that a retried task produces the same row numbers and batches.
    rows = docs.select(row_key(), "text").sortWithinPartitions(
        "row_key.content", "row_key"
    )
    rows = rows.withColumn("row_no", monotonically_increasing_id())
    schema = f"{schema_ddl(rows, 'row_key', 'row_no')}, n_shingles long, digest binary, shared long"
    shuffle_schema = f"{schema}, bucket long, postings binary"
    return (
        rows.mapInArrow(counter.post, shuffle_schema)
        .groupBy("bucket")
        .applyInArrow(lambda bucket: counter.answer(bucket), shuffle_schema)
        .groupBy("bucket")
        .applyInArrow(lambda bucket: counter.add_up(bucket), schema)
    )


@dataclass(frozen=True)
class _SharedShingleCounter:
    """Counts shared shingles in three stages, passing document rows along with the postings.

    A posting is a single integer: the shingle's hash code within its bucket in the high bits, and
    a document tag in the low bits.
    """

    words: int
    buckets: int
    tag_bits: int

    def post(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per document, plus one postings row per bucket for each document batch."""
        for batch in batches:
            for rows, _ in iter_text_blocks(batch["text"], 2 * _LOT_BYTES):
                yield from self._post_lot(batch[rows]).to_batches()

    def answer(self, bucket: pa.Table) -> pa.Table:
        """Route the tag of each posting with a duplicate hash code to its document's bucket."""
        documents, postings = _unpack_bucket(bucket)
        is_run_start = flag_run_starts(postings >> self.tag_bits)
        tags = np.sort(
            postings[~(is_run_start & flag_run_ends(is_run_start))] % 2**self.tag_bits
        )
        tags = tags[tags > 0]
        bucket_width = 2**self.tag_bits // self.buckets + 1
        doc_buckets = (self._tags(documents) // bucket_width).astype(np.int64)
        return _concat_tables(
            documents.append_column("bucket", [doc_buckets]),
            _pack_postings(tags, tags // bucket_width),
        )

    def add_up(self, bucket: pa.Table) -> pa.Table:
        """Add the number of matched postings to each document's `shared` count."""
        documents, matched_tags = _unpack_bucket(bucket)
        tags = self._tags(documents)
        match_counts = np.searchsorted(matched_tags, tags, "right") - np.searchsorted(
            matched_tags, tags
        )
        shared = documents["shared"].to_numpy() + match_counts
        return documents.drop_columns("shared").append_column("shared", [shared])

    def _tags(self, documents: pa.Table | pa.RecordBatch) -> np.ndarray:
        row_numbers = documents["row_no"].to_numpy().astype(np.uint64)
        return splitmix64(row_numbers) % (2**self.tag_bits - 1) + 1

    def _post_lot(self, batch: pa.RecordBatch) -> pa.Table:
        """Build the document rows and postings for one batch.

        Shingles duplicated within the batch are counted locally and emitted once with tag 0.
        """
        sets = Ragged.concat(
            shingle_sets(block, self.words)
            for _, block in iter_text_blocks(batch["text"])
        )
        order = np.argsort(sets.values)
        shingles = sets.values[order]
        doc_indices = sets.owners()[order]
        is_run_start = flag_run_starts(shingles)
        is_unique = is_run_start & flag_run_ends(is_run_start)
        tags = self._tags(batch)
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        documents = {
            "row_key": batch["row_key"],
            "row_no": batch["row_no"],
            "n_shingles": sets.sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": np.bincount(doc_indices[~is_unique], minlength=len(sets)),
            "bucket": (tags % self.buckets).astype(np.int64),
        }
        code_bits = min(28, 64 - self.tag_bits)
        scaled_hashes = shingles[is_run_start] // (
            2**64 // (self.buckets << code_bits) + 1
        )
        postings = (scaled_hashes % 2**code_bits) << self.tag_bits | (
            tags[doc_indices] * is_unique
        )[is_run_start]
        return _concat_tables(
            pa.table(documents), _pack_postings(postings, scaled_hashes >> code_bits)
        )


def _pack_postings(postings: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Pack each run of same-bucket postings into one row, byte-transposed to compress well."""
    run_starts = np.flatnonzero(flag_run_starts(buckets))
    runs = Ragged(postings, np.append(run_starts, len(postings)))
    data = np.empty(postings.nbytes, np.uint8)
    for byte, offsets in enumerate(_packed_byte_offsets(runs)):
        data[offsets] = postings.view(np.uint8)[byte::8]
    packed = Ragged(data, 8 * runs.offsets).to_binary().cast(pa.binary())
    return pa.table(
        {"bucket": buckets[run_starts].astype(np.int64), "postings": packed}
    )


def _unpack_bucket(bucket: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a bucket's document rows and its unpacked postings in sorted order."""
    packed = Ragged.from_strings(bucket["postings"])
    runs = Ragged(np.empty(len(packed.values) // 8, np.uint64), packed.offsets // 8)
    for byte, offsets in enumerate(_packed_byte_offsets(runs)):
        runs.values.view(np.uint8)[byte::8] = packed.values[offsets]
    documents = bucket.filter(bucket["postings"].is_null()).drop_columns(
        ["bucket", "postings"]
    )
    return documents, np.sort(runs.values)


def _packed_byte_offsets(runs: Ragged) -> Iterator[np.ndarray]:
    """Yield the packed offsets of every value's first byte, then its second byte, and so on.

    This is vectorized across runs because a larger corpus produces more and shorter runs.
    """
    base_offsets = runs.spread(8 * runs.offsets[:-1]) + runs.positions()
    stride = runs.spread(runs.sizes)
    return (base_offsets + byte * stride for byte in range(8))


def _concat_tables(*tables: pa.Table) -> pa.Table:
    return pa.concat_tables(tables, promote_options="default")
