"""Text statistics: word, symbol, line and repetition counts."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from claimloom.llm.ragged import Ragged, flag_run_starts
from claimloom.llm.texts import in_range, is_space, split_words, is_utf8_start_byte

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_letterless_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b".,;:!?"


def compute_text_counts(texts: Ragged) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` for each text; all counts are 0 for an empty text.

    `word_chars` is the number of characters in words. Blank lines are ignored, and a line is a
    duplicate if it equals an earlier one. A word counts as repeated if it is part of a trigram
    that occurs more than once in the text, including the first occurrence.
    """
    words, vocabulary = split_words(texts)
    vocab_bytes = vocabulary.values
    is_upper = in_range(vocab_bytes, "A", "Z")
    is_letter = is_upper | in_range(vocab_bytes, "a", "z") | (vocab_bytes > 0x7F)
    per_word = {
        "word_chars": vocabulary.sums(is_utf8_start_byte(vocab_bytes)),
        "n_symbols": vocabulary.sums(np.isin(vocab_bytes, list(_SYMBOLS), kind="sort")),
        "n_letterless_words": vocabulary.sums(is_letter) == 0,
        "n_capitals": vocabulary.sums(is_upper),
        "n_digits": vocabulary.sums(in_range(vocab_bytes, "0", "9")),
        "n_punctuation": vocabulary.sums(
            np.isin(vocab_bytes, list(_PUNCTUATION), kind="sort")
        ),
    }
    counts = {
        name: words.sums(values[words.values]) for name, values in per_word.items()
    }
    lines = _encode_lines(texts)
    counts |= {
        "n_words": words.sizes,
        "n_distinct_words": _count_distinct(words),
        "n_repeat_words": words.sums(_flag_repeated_trigrams(words)),
        "n_lines": lines.sizes,
        "n_dup_lines": lines.sizes - _count_distinct(lines),
    }
    return {name: counts[name] for name in COUNT_COLUMNS}


def to_struct_array(columns: Mapping[str, np.ndarray]) -> pa.Array:
    """Combine named arrays into an Arrow struct array."""
    return pa.record_batch(dict(columns)).to_struct_array()


def _encode_lines(texts: Ragged) -> Ragged:
    """Dictionary-encode the non-blank lines of each text, so identical lines share an ID."""
    is_newline = texts.values == ord("\n")
    raw_lines = Ragged(
        texts.values, np.union1d(texts.offsets, np.flatnonzero(is_newline))
    )
    line_ids = (
        raw_lines.select(~is_newline).to_binary().dictionary_encode().indices.to_numpy()
    )
    lines = Ragged(line_ids, np.searchsorted(raw_lines.offsets, texts.offsets))
    return lines.select(raw_lines.sums(~is_space(texts.values)) > 0)


def _count_distinct(items: Ragged) -> np.ndarray:
    return items.sums(flag_run_starts(np.sort(items.cells())))


def _flag_repeated_trigrams(words: Ragged) -> np.ndarray:
    doc_indices = words.owners()
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigrams = np.column_stack(
        [doc_indices[starts], *(words.values[starts + n] for n in range(3))]
    )
    trigram_bytes = Ragged(
        trigrams.view(np.uint8).ravel(), 16 * np.arange(len(starts) + 1)
    )
    trigram_ids = trigram_bytes.to_binary().dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(doc_indices), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
