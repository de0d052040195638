"""Document quality scoring with heuristic rules and a hashed n-gram likelihood ratio (based on Xie et al. 2023).

One multinomial model is fitted on trusted documents and another on the full corpus. Text that is much more common
in the corpus than in the trusted documents, such as menus, all-caps text and repeated words, gets a low ratio.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapeyard.llm.arrays import (
    TokenizedWords,
    is_first,
    mix64,
    rows_of,
    segment_sums,
    to_utf8_buffer,
    hash_windows,
)
from tapeyard.llm.tasks import ColumnBatch, annotate, map_text_batches

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

_FEATURES_PER_WORD = 4
# Log ratios are summed in fixed point so that results never depend on summation order.
_FIXED_POINT_UNIT = 2.0**-20
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"

# A word's shape is the set of character classes it contains. Unlisted characters share one additional class.
_CHAR_CLASSES = [string.ascii_uppercase, string.digits, *string.punctuation]
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (2 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            1,
        )
        for byte in range(256)
    ],
    np.uint64,
)
_ALL_CAPITALS = np.uint64(1 << 62)
_SAME_AS_PREVIOUS = np.uint64(1 << 63)


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of trusted to corpus probability for each hash bucket, in multiples of `_FIXED_POINT_UNIT`."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        corpus: DataFrame,
        buckets: int = 1 << 17,
        smoothing: float = 5.0,
    ) -> QualityModel:
        """Fit the model on unigram and bigram counts of words and word shapes, using all rows of both DataFrames.

        Adds `smoothing` pseudocounts to each trusted bucket and a proportional amount to each corpus bucket, so
        rare n-grams get a neutral weight. All weights are neutral if either DataFrame has no words.
        """
        trusted_counts, corpus_counts = (
            _collect_bucket_counts(docs, buckets) for docs in (trusted, corpus)
        )
        expected = (
            corpus_counts * (trusted_counts.sum() / corpus_counts.sum())
            if corpus_counts.any()
            else trusted_counts
        )
        return cls(
            np.rint(
                np.log((trusted_counts + smoothing) / (expected + smoothing))
                / _FIXED_POINT_UNIT
            ).astype(np.int64)
        )

    def log_ratios(self, words: TokenizedWords) -> np.ndarray:
        """Return the mean log ratio per n-gram for each text, or 0 for a text with no words."""
        word_scores = sum(
            self.weights[buckets]
            for buckets in _hash_features(words, len(self.weights))
        )
        return (
            segment_sums(word_scores, words.bounds)
            * _FIXED_POINT_UNIT
            / np.maximum(_FEATURES_PER_WORD * words.counts, 1)
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_log_ratio: float = -0.15,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return `passthrough_cols` and the following quality metrics for each row, without a shuffle.

    * `n_words`, `word_chars`: number of words (split on ASCII whitespace) and their total length in code points.
    * `n_symbols`: number of characters matching `SYMBOLS`.
    * `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    * `n_repeat_words`: number of words covered by a `REPEAT_WINDOW`-gram that occurs more than once in the text.
    * `base_failed`: the text has fewer than `min_words` words, or more than `max_repeat_percent` are repeated.
    * `kept`: `base_failed` is false and `log_ratio` is at least `min_log_ratio`.

    Empty texts get zero metrics and fail. Duplicate rows and rows with a null ID are scored like any other row.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    metrics_df = annotate(
        docs,
        lambda texts: _compute_metrics(texts, broadcast_model.value),
        _METRICS_SCHEMA,
        passthrough_cols,
    )
    fails_rules = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    passes_filter = ~fails_rules & (col("log_ratio") >= min_log_ratio)
    return metrics_df.select(
        *metrics_df.columns[:-1],
        fails_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        "log_ratio",
    )


def _collect_bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    partial_counts_df = map_text_batches(
        docs, partial(_count_features, buckets), "bucket int, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def _count_features(
    buckets: int, portions: Iterator[tuple[pa.Array, ColumnBatch]]
) -> Iterator[ColumnBatch]:
    counts = np.zeros(buckets, np.int64)
    for texts, _ in portions:
        for bucket_ids in _hash_features(TokenizedWords.of(texts), buckets):
            counts += np.bincount(bucket_ids, minlength=buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}


def _hash_features(words: TokenizedWords, buckets: int) -> Iterator[np.ndarray]:
    """Yield bucket indices for the four n-grams ending at each word. Each text is left-padded with a blank word."""

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[words.bounds[:-1][words.counts > 0]] = 0
        return shifted

    data, offsets = to_utf8_buffer(words.vocabulary)
    class_masks = np.bitwise_or.reduceat(
        np.append(_BYTE_TO_CHAR_CLASS[data], np.uint64(0)), offsets
    )[:-1]
    class_masks |= _ALL_CAPITALS * pc.utf8_is_upper(words.vocabulary).to_numpy(
        zero_copy_only=False
    )
    shape_hashes = mix64(
        class_masks[words.ids] | _SAME_AS_PREVIOUS * (words.hashes == lag(words.hashes))
    )
    for unigram_hashes in words.hashes, shape_hashes:
        for hashes in unigram_hashes, mix64(lag(unigram_hashes)) + unigram_hashes:
            yield ((hashes >> 32) * buckets >> 32).view(np.int64)


def _compute_metrics(texts: pa.Array, model: QualityModel) -> ColumnBatch:
    words = TokenizedWords.of(texts)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.bounds
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": model.log_ratios(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[
            line_ids
        ]
        > 0
    )
    row_line_keys = np.sort(
        (rows_of(lines.offsets.to_numpy()) << 32 | line_ids)[has_word]
    )
    return np.bincount(
        row_line_keys[~is_first(row_line_keys)] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedWords) -> np.ndarray:
    """Count each text's words in repeated windows. Matches are found by sorting hashes, then verified word by word."""
    starts, hashes = hash_windows(words.hashes, words.bounds, REPEAT_WINDOW)
    hashes += words.rows[starts].view(np.uint64)
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(~is_first(hashes[order]))
    left_starts = starts[order[duplicate_indices - 1]]
    right_starts = starts[order[duplicate_indices]]
    is_match = words.rows[left_starts] == words.rows[right_starts]
    for offset in range(REPEAT_WINDOW):
        is_match &= words.ids[left_starts + offset] == words.ids[right_starts + offset]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[left_starts[is_match] + offset] = is_repeated[
            right_starts[is_match] + offset
        ] = True
    return segment_sums(is_repeated, words.bounds)
