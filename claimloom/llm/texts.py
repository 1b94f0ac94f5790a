"""Tokenization, n-grams and hashing for the texts in an Arrow batch.

Batches are processed in blocks of complete texts, so task memory scales with the longest text
rather than with the batch size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_extract_all

from claimloom.llm.ragged import Ragged, flag_run_starts

BLOCK_BYTES = 2**18


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Ragged]]:
    """Yield the row slice and text bytes of each block of about `block_bytes` bytes."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    block_starts = np.flatnonzero(
        flag_run_starts(end_offsets // block_bytes)
    ).tolist() or [0]
    for start, stop in zip(block_starts, [*block_starts[1:], len(texts)]):
        yield slice(start, stop), Ragged.from_strings(texts[start:stop])


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield a task's rows in blocks, each paired with the bytes of its `text` column."""
    for batch in batches:
        for row_slice, texts in iter_text_blocks(batch["text"]):
            yield batch[row_slice], texts


def make_text_udf(
    block_fn: Callable[[Ragged], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that returns one value per text in a block."""

    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_fn(block) for _, block in iter_text_blocks(texts)]
        )

    return arrow_udf(map_blocks, return_type)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(texts.sums(flag_word_starts(texts))), "long"
    )(text)


def word_list(text: Column | str) -> Column:
    """Return the words of a text as an array, or null for null."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Flag the bytes in the inclusive ASCII range from `first` to `last`."""
    return (data >= ord(first)) & (data <= ord(last))


def is_space(data: np.ndarray) -> np.ndarray:
    """Flag the ASCII whitespace bytes, which delimit words."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Flag the first byte of each UTF-8 character."""
    return (data & 0xC0) != 0x80


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    return texts.with_values(
        texts.values + in_range(texts.values, "A", "Z") * np.uint8(32)
    )


def flag_word_starts(texts: Ragged) -> np.ndarray:
    """Flag the first byte of each word."""
    space_mask = is_space(texts.values)
    after_boundary = np.concatenate([[True], space_mask])
    after_boundary[texts.offsets] = True
    return after_boundary[:-1] & ~space_mask


def split_words(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Tokenize on whitespace and return each text's word ids and the vocabulary they index."""
    is_word_byte = ~is_space(texts.values)
    is_word_start = flag_word_starts(texts)
    word_bytes = texts.values[is_word_byte]
    words = Ragged(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    encoded = words.to_binary().dictionary_encode()
    word_ids = Ragged.from_sizes(encoded.indices.to_numpy(), texts.sums(is_word_start))
    return word_ids, Ragged.from_strings(encoded.dictionary)


def word_hashes(texts: Ragged) -> Ragged:
    """Return a 64-bit hash for each word of each text."""
    word_ids, vocabulary = split_words(texts)
    indexed_bytes = vocabulary.positions().astype(np.uint64) << 8 | vocabulary.values
    return word_ids.with_values(
        splitmix64(vocabulary.sums(splitmix64(indexed_bytes)))[word_ids.values]
    )


def ngram_hashes(items: Ragged, n: int) -> Ragged:
    """Hash each n-gram of 64-bit items. A non-empty list shorter than `n` produces one hash."""
    count = len(items.values)
    num_remaining = items.spread(items.offsets[1:]) - np.arange(count)
    hashes = items.values.copy()
    for step in range(1, n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes[:-step] += items.values[step:] * (num_remaining[:-step] > step)
    is_ngram_start = num_remaining >= n
    is_ngram_start[items.offsets[:-1][items.sizes > 0]] = True
    return items.with_values(splitmix64(hashes)).select(is_ngram_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of each `width`-byte sliding window. `width` must be a power of two."""
    hashes = (data.astype(np.uint32) + 1) * np.uint32(0x9E3779B1)
    current_width = 1
    while current_width < width:
        left = hashes[:-current_width]
        hashes = ((left ^ (left >> 15)) + hashes[current_width:]) * np.uint32(
            0x85EBCA6B
        )
        current_width *= 2
    return hashes
