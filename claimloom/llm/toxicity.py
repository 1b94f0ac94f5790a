"""Compression-based toxicity: a window is toxic if it compresses better with the toxic dictionary.

Toxic text is mostly ordinary words, so dictionaries of each class's most frequent strings differ
mainly by noise. Each Zstandard dictionary is therefore trained against the other class. It holds
the discriminative words of its own class, followed by the neutral substrings of such words, which
both dictionaries share. A window with no discriminative word compresses to the same size with both.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from claimloom.llm.ragged import Ragged
from claimloom.llm.shingles import shingle_sets
from claimloom.llm.statistics import to_struct_array
from claimloom.llm.texts import split_words, iter_text_blocks, make_text_udf
from claimloom.llm.training import Calibration, collect_labelled_sample

WINDOW_WORDS = 8
# A window counts towards a threshold if the toxic dictionary saves at least that many bytes.
SAVING_THRESHOLDS = (1, 2, 3, 5)

_FOLDS = 5
_MAX_DICTIONARY_WORDS = 2000
_ENTRY_BYTES = 32
_MIN_STEM_LENGTH = 4
_MIN_MATCH_LENGTH = 6
# A stem is discriminative if its counts support these class odds by at least this log-likelihood ratio.
_TYPICAL_ODDS, _TYPICAL_EVIDENCE = 70, 7
# Window padding: a prefix that makes even short windows compress, and a tail that is not searched.
_LEAD_IN = b" " * 24
_LEAD_OUT = bytes(range(1, 10))
# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = np.array(
    [
        n if n > 0x7F else ord(chr(n).lower() if chr(n).isalnum() else " ")
        for n in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text by how many of its windows reach each of the `SAVING_THRESHOLDS`.

    All windows are scored, regardless of text length. A null or empty text has no windows and
    scores 0. The score depends only on the text, so duplicate rows get the same score.
    """

    toxic: bytes
    ordinary: bytes
    calibration: Calibration

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of `score` (0 to 1), `n_windows` and the toxic windows' `saved_bytes`."""
        return make_text_udf(
            self._judge, "score double, n_windows long, saved_bytes long"
        )(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the `verdict` fields for each row."""
        scored = docs.select("doc_id", self.verdict("text").alias("verdict"))
        return scored.select("doc_id", "verdict.*")

    def filter(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows of `docs` that score below the threshold."""
        return docs.filter(self.verdict(col("text"))["score"] < threshold)

    def _judge(self, texts: Ragged) -> pa.Array:
        savings = compute_compression_savings(texts, self.toxic, self.ordinary)
        return to_struct_array(
            {
                "score": self.calibration.probabilities(_compute_raw_scores(savings))
                * (savings.sizes > 0),
                "n_windows": savings.sizes,
                "saved_bytes": savings.sums(savings.values.clip(0)),
            }
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 16 * 2**20,
) -> ToxicityModel:
    """Train on a bounded sample from `collect_labelled_sample`, where label 1 marks a toxic text.

    Threshold coefficients are fitted on out-of-fold scores. If either class is missing from the
    sample, training is skipped and every text scores 0.
    """
    sample = _drop_near_duplicates(
        collect_labelled_sample(docs, labels, max_rows, max_bytes)
    )
    is_toxic = sample["label"].to_numpy() == 1
    texts = sample["text"].combine_chunks()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            _build_dictionary([]),
            _build_dictionary([]),
            Calibration(np.zeros(1), -np.inf),
        )
    lexicon = _Lexicon.of(texts)
    folds = np.where(is_toxic, np.cumsum(is_toxic), np.cumsum(~is_toxic)) % _FOLDS
    savings = []
    for fold in range(_FOLDS):
        dictionaries = lexicon.dictionaries(
            is_toxic & (folds != fold), ~is_toxic & (folds != fold)
        )
        holdout_blocks = iter_text_blocks(texts.filter(folds == fold))
        savings += [
            compute_compression_savings(block, *dictionaries)
            for _, block in holdout_blocks
        ]
    order = np.argsort(folds, kind="stable")
    weights = sample["weight"].to_numpy()[order]
    calibration = Calibration.fit(
        _compute_raw_scores(Ragged.concat(savings)), is_toxic[order], weights
    )
    return ToxicityModel(*lexicon.dictionaries(is_toxic, ~is_toxic), calibration)


def compute_compression_savings(
    texts: Ragged, toxic_dict: bytes, ordinary_dict: bytes
) -> Ragged:
    """Return the bytes saved per window by using the toxic dictionary over the ordinary one."""
    word_ids, vocabulary = _add_word_boundaries(texts)
    is_window_start = word_ids.positions() % WINDOW_WORDS == 0
    window_offsets = np.append(np.flatnonzero(is_window_start), len(is_window_start))
    window_words = pa.LargeListArray.from_arrays(
        window_offsets, vocabulary.take(word_ids.values)
    )
    window_texts = pc.binary_join(window_words, _binary_scalar(b""))
    windows = Ragged.from_strings(_wrap_strings(window_texts, _LEAD_IN, _LEAD_OUT))
    savings = _compressed_lengths(windows, ordinary_dict) - _compressed_lengths(
        windows, toxic_dict
    )
    return Ragged.from_sizes(savings, word_ids.sums(is_window_start))


@dataclass(frozen=True)
class _Lexicon:
    """The distinct words of each training text, and each word's stem id per prefix length."""

    spellings: list[bytes]
    words: Ragged
    stems: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lexicon":
        word_chunks, sizes = [], []
        for _, block in iter_text_blocks(texts):
            word_ids, vocabulary = _add_word_boundaries(block)
            text_word_pairs = np.unique(word_ids.cells())
            word_chunks.append(vocabulary.take(text_word_pairs.astype(np.int32)))
            sizes.append(np.bincount(text_word_pairs >> 32, minlength=len(block)))
        encoded = pc.binary_slice(
            pa.concat_arrays(word_chunks), 0, _ENTRY_BYTES
        ).dictionary_encode()
        stems = [
            pc.binary_slice(encoded.dictionary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
            for length in range(_MIN_STEM_LENGTH, _ENTRY_BYTES + 1)
        ]
        word_ids = Ragged.from_sizes(encoded.indices.to_numpy(), np.concatenate(sizes))
        return cls(encoded.dictionary.to_pylist(), word_ids, stems)

    def dictionaries(
        self, toxic_mask: np.ndarray, ordinary_mask: np.ndarray
    ) -> tuple[bytes, bytes]:
        """Train both dictionaries. Shared entries go last so their match offsets are equal in both."""
        toxic_counts = self._counts(toxic_mask)
        ordinary_counts = self._counts(ordinary_mask)
        class_words = [
            self._typical(toxic_counts, ordinary_counts),
            self._typical(ordinary_counts, toxic_counts),
        ]
        discriminative_words = {*class_words[0], *class_words[1]}
        neutral_words = {
            self.spellings[word_id] for word_id in np.flatnonzero(ordinary_counts)
        } - discriminative_words
        shared_entries = _find_neutral_substrings(discriminative_words, neutral_words)
        return _build_dictionary(class_words[0] + shared_entries), _build_dictionary(
            class_words[1] + shared_entries
        )

    def _counts(self, text_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.words.values[self.words.spread(text_mask)], None, len(self.spellings)
        )

    def _typical(
        self, class_counts: np.ndarray, other_counts: np.ndarray
    ) -> list[bytes]:
        """Return the words that favour a class and have a discriminative stem, strongest last."""
        prior = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)
        log_normalizer = np.log(1 - prior + prior * _TYPICAL_ODDS)
        log_ratios = (
            class_counts * (np.log(_TYPICAL_ODDS) - log_normalizer)
            - other_counts * log_normalizer
        )
        has_stem_support = np.zeros(len(log_ratios), bool)
        for stem_ids in self.stems:
            has_stem_support |= (
                np.bincount(stem_ids, log_ratios)[stem_ids] >= _TYPICAL_EVIDENCE
            )
        candidate_ids = np.flatnonzero(has_stem_support & (log_ratios > 0))
        top_ids = candidate_ids[np.argsort(log_ratios[candidate_ids], kind="stable")][
            -_MAX_DICTIONARY_WORDS:
        ]
        return [self.spellings[word_id] for word_id in top_ids]


def _find_neutral_substrings(
    discriminative_words: set[bytes], neutral_words: Iterable[bytes]
) -> list[bytes]:
    """Return substrings of discriminative words that occur in neutral words or follow the stem."""
    substrings = {
        word[start:stop]
        for word in discriminative_words
        for start in range(len(word))
        for stop in range(start + _MIN_MATCH_LENGTH, len(word) + 1)
    }
    neutral = {
        word[_MIN_STEM_LENGTH - 1 :] for word in discriminative_words
    } & substrings
    for word in neutral_words:
        for start in range(len(word) - _MIN_MATCH_LENGTH + 1):
            stop = start + _MIN_MATCH_LENGTH
            while stop <= len(word) and word[start:stop] in substrings:
                neutral.add(word[start:stop])
                stop += 1
    return sorted(
        neutral
        - {
            trimmed
            for substring in neutral
            for trimmed in (substring[1:], substring[:-1])
        }
    )


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Drop near-duplicates within each class, as all their words would appear discriminative."""
    shingles = Ragged.concat(
        shingle_sets(block, 5) for _, block in iter_text_blocks(sample["text"])
    )
    is_first_occurrence = np.zeros(len(shingles.values), bool)
    class_shingles = shingles.values + shingles.spread(
        sample["label"].to_numpy().astype(np.uint64)
    )
    is_first_occurrence[np.unique(class_shingles, return_index=True)[1]] = True
    return sample.filter(2 * shingles.sums(is_first_occurrence) >= shingles.sizes)


def _add_word_boundaries(texts: Ragged) -> tuple[Ragged, pa.Array]:
    """Tokenize and add boundary markers, to distinguish whole-word from partial matches."""
    word_ids, vocabulary = split_words(
        texts.with_values(_NORMALIZATION_TABLE[texts.values])
    )
    return word_ids, _wrap_strings(vocabulary.to_binary(), b"<", b">")


def _compressed_lengths(windows: Ragged, dict_content: bytes) -> np.ndarray:
    if not len(windows):
        return np.zeros(0, np.int64)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH_LENGTH,
        window_log=14,
        hash_log=15,
        chain_log=15,
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    segments = np.column_stack([windows.offsets[:-1], windows.sizes]).tobytes()
    inputs = zstandard.BufferWithSegments(windows.values, segments)
    frames = compressor.multi_compress_to_buffer(inputs)
    return np.fromiter(map(len, frames), np.int64, len(windows))


def _compute_raw_scores(savings: Ragged) -> np.ndarray:
    """Score the count and fraction of windows reaching each threshold, plus a length penalty."""
    hits = np.column_stack(
        [savings.sums(savings.values >= threshold) for threshold in SAVING_THRESHOLDS]
    )
    num_windows = np.maximum(savings.sizes, 1)[:, None]
    return np.hstack(
        [np.log1p(hits), np.sqrt(hits / num_windows), -np.log1p(num_windows / 32)]
    )


def _build_dictionary(entries: Sequence[bytes]) -> bytes:
    padding = b"\n" * 8
    return b"\n".join([padding, *entries, padding])


def _wrap_strings(strings: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    return pc.binary_join_element_wise(
        _binary_scalar(prefix), strings, _binary_scalar(suffix), _binary_scalar(b"")
    )


def _binary_scalar(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())
