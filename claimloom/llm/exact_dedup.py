"""Exact deduplication using content-defined chunking.

Each text is split at boundaries chosen by a rolling hash and represented by a chunk manifest (the
`recipe` column): the ordered list of its chunk hashes. Distinct chunks are shuffled once to rule
out hash collisions. After that, equal manifests imply equal texts, so only manifests are shuffled.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from claimloom.llm.frames import filter_by_verdict, join_lookup, row_key, store
from claimloom.llm.ragged import Ragged
from claimloom.llm.texts import (
    is_space,
    rolling_hashes,
    iter_row_blocks,
    is_utf8_start_byte,
    make_text_udf,
)
from claimloom.sources.storage import scratch_space

_ROLLING_WINDOW_BYTES = 16
_MAX_ID_BYTES = 32


def find_copies(
    docs: DataFrame, *, chunk_bytes: int = 1024, id_bytes: int = 12
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Each group keeps the row with the most characters in its original text, breaking ties by
    smallest id, nulls last. Null, empty and blank texts form one group. Exactly one of a set of
    duplicate rows is kept. Long texts need no special handling; they just have longer manifests.

    `chunk_bytes` is the approximate chunk size. Chunk hashes are truncated to `id_bytes` and
    widened if a collision is detected.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the text without
    whitespace), `n_chunks` and `row_key`.
    """
    while not _chunk_hashes_are_unique(docs, chunk_bytes, id_bytes):
        if id_bytes >= _MAX_ID_BYTES:
            raise ArithmeticError("two different chunks have the same SHA-256")
        id_bytes = min(2 * id_bytes, _MAX_ID_BYTES)
    manifests = store(
        docs.select(
            row_key(),
            _build_chunk_manifest("text", chunk_bytes, id_bytes).alias("found"),
        )
        .select("row_key", "row_key.doc_id", "found.*")
        .withColumn("row_no", monotonically_increasing_id())
    )
    sort_key = struct(-col("characters"), isnull("doc_id"), "row_key", "row_no")
    duplicate_groups = store(
        manifests.groupBy("recipe")
        .agg(count("*").alias("members"), F.min(sort_key).alias("best"))
        .filter("members > 1")
        .select(
            "recipe",
            "members",
            struct("best.row_key.doc_id", "best.row_no").alias("best"),
        )
    )
    survivor = coalesce("best", struct("doc_id", "row_no"))
    return join_lookup(manifests, duplicate_groups, "recipe", "left").select(
        "doc_id",
        survivor["doc_id"].alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
        (survivor["row_no"] == col("row_no")).alias("kept"),
        "text_sha256",
        (length("recipe") / id_bytes).cast("long").alias("n_chunks"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `find_copies` marks as `kept`."""
    return filter_by_verdict(docs, find_copies(docs, **options))


def content_defined_chunks(texts: Ragged, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield each text's chunks with whitespace removed. Boundaries depend only on that text."""
    texts = texts.select(~is_space(texts.values))
    data = texts.values.tobytes()
    min_bytes = max(_ROLLING_WINDOW_BYTES, chunk_bytes // 4)
    max_bytes = 8 * chunk_bytes
    is_boundary = (
        rolling_hashes(texts.values, _ROLLING_WINDOW_BYTES) < 2**32 // chunk_bytes
    )
    splits = [
        *(np.flatnonzero(is_boundary) + _ROLLING_WINDOW_BYTES).tolist(),
        len(data) + min_bytes,
    ]
    for start, end in pairwise(texts.offsets.tolist()):
        chunks = []
        while start < end:
            chunk_end = min(
                splits[bisect_left(splits, start + min_bytes)], start + max_bytes, end
            )
            chunks.append(data[start:chunk_end])
            start = chunk_end
        yield chunks


def _hash_chunk(chunk: bytes, id_bytes: int) -> bytes:
    return sha256(chunk).digest()[:id_bytes]


def _chunk_hashes_are_unique(docs: DataFrame, chunk_bytes: int, id_bytes: int) -> bool:
    """Deduplicate chunks by their bytes and check that no two distinct chunks share a hash."""

    def hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_row_blocks(batches):
            chunks = [
                chunk
                for doc in content_defined_chunks(texts, chunk_bytes)
                for chunk in doc
            ]
            chunk_hashes = [_hash_chunk(chunk, id_bytes) for chunk in chunks]
            if chunks:
                yield pa.record_batch({"id": chunk_hashes, "chunk": chunks})

    chunks = (
        docs.select("text")
        .mapInArrow(hash_chunks, "id binary, chunk binary")
        .distinct()
    )
    with scratch_space(docs.sparkSession):
        return store(chunks.groupBy("id").count().filter("count > 1")).isEmpty()


def _build_chunk_manifest(text_col: str, chunk_bytes: int, id_bytes: int) -> Column:
    def build_manifests(texts: Ragged) -> pa.Array:
        manifests, digests = [], []
        for chunks in content_defined_chunks(texts, chunk_bytes):
            manifests.append(b"".join(_hash_chunk(chunk, id_bytes) for chunk in chunks))
            digests.append(sha256(b"".join(chunks)).hexdigest())
        fields = {
            "recipe": pa.array(manifests, pa.binary()),
            "text_sha256": pa.array(digests, pa.string()),
            "characters": texts.sums(is_utf8_start_byte(texts.values)),
        }
        return pa.record_batch(fields).to_struct_array()

    return make_text_udf(
        build_manifests, "recipe binary, text_sha256 string, characters long"
    )(text_col)
