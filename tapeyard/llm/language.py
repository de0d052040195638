"""Language identification using prediction by partial matching, or PPM (Cleary and Witten 1984; Teahan 2000).

Each language has a byte-level context tree. A text is assigned to the language whose tree compresses it best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tapeyard.llm.arrays import segment_sums, to_utf8_buffer
from tapeyard.llm.corpus import transform_preserving_columns
from tapeyard.llm.tasks import BATCH_BYTES, ColumnBatch, annotate, map_text_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_BYTE = 0xFF
# Code lengths are summed in fixed point, as integer multiples of this fraction of a bit.
_FIXED_POINT_UNIT = 2.0**-24
_LEVELS_PER_HALVING = 8


@dataclass(frozen=True)
class _TreeLevel:
    """Context tree nodes at one depth. Each n-gram packs a context and its next byte into one integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM model with escape method C and full exclusion.

    A context followed `n` times by `d` distinct bytes assigns probability `c / (n + d)` to a byte seen `c` times,
    and escapes to its suffix with probability `d / (n + d)`. The suffix then excludes the bytes ruled out by the
    longer context. Because the counts are static, the saving from exclusion is precomputed and subtracted from
    the escape cost. Escaping the empty context falls back to a uniform distribution over the remaining bytes.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.depths: list[_TreeLevel] = []
        prev_grams = np.arange(256)
        prev_counts = np.ones(256)
        prev_mass = np.full(256, 256.0)
        for depth in range(order + 1):
            level_grams, gram_idx = np.unique(
                _last_bytes(grams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(gram_idx, counts)
            contexts, first_idx, context_idx, n_distinct = np.unique(
                level_grams >> 8, True, True, True
            )
            mass = np.bincount(context_idx, level_counts) + n_distinct
            suffix_idx = np.searchsorted(
                prev_grams, _last_bytes(level_grams, max(depth, 1))
            )
            excluded_prob = (
                np.bincount(context_idx, prev_counts[suffix_idx])
                / prev_mass[suffix_idx[first_idx]]
            )
            escape_bits = np.log2(mass / n_distinct * (1 - excluded_prob))
            self.depths.append(
                _TreeLevel(
                    level_grams,
                    np.log2(mass[context_idx] / level_counts),
                    contexts,
                    escape_bits,
                )
            )
            prev_grams = level_grams
            prev_counts = level_counts
            prev_mass = mass[context_idx]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte given its context."""
        bits = np.zeros(len(grams))
        pending_idx = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.depths))):
            queries = _last_bytes(grams[pending_idx], depth + 1)
            found, costs = _lookup_sorted(queries, level.grams, level.gram_bits)
            bits[pending_idx] += costs
            pending_idx = pending_idx[~found]
            bits[pending_idx] += _lookup_sorted(
                queries[~found] >> 8, level.contexts, level.escape_bits
            )[1]
        bits[pending_idx] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int = 4, sample_bytes: int = 32 << 20
    ) -> LanguageModel:
        """Train on the `text` and `lang` columns of `examples`, using contexts of up to `order` bytes.

        To bound the model size, training uses a stratified sample of whole texts. Each language gets an equal
        share of `sample_bytes` and at least one text. Rows with a null or empty text or a null language are
        ignored, and duplicate texts count once.
        """
        if not 0 <= order <= 6:
            raise ValueError("the order must be between 0 and 6")
        sample = _sample(
            examples.select("doc_id", "text", col("lang").cast("string")), sample_bytes
        )
        partial_counts = map_text_batches(
            sample,
            partial(_count_ngrams, order),
            "lang string, gram long, n long",
            ["lang"],
        )
        counts = (
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        )
        trees = {}
        for language in sorted(pc.unique(counts["lang"]).to_pylist()):
            language_counts = counts.filter(pc.equal(counts["lang"], language))
            trees[language] = ContextTree(
                language_counts["gram"].to_numpy(),
                language_counts["n"].to_numpy(),
                order,
            )
        return cls(order, trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        total_costs = np.zeros((len(texts), len(self.trees)), np.int64)
        for grams, offsets in _iter_ngrams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            gram_idx = encoded.indices.to_numpy().astype(np.intp)
            sorted_grams, rank = np.unique(unique_grams, return_inverse=True)
            for language_idx, tree in enumerate(self.trees.values()):
                costs = np.where(
                    sorted_grams & 0xFF == _START_BYTE,
                    0,
                    np.rint(tree.bits(sorted_grams) / _FIXED_POINT_UNIT),
                )
                total_costs[:, language_idx] += segment_sums(
                    costs.astype(np.int64)[rank][gram_idx], offsets
                )
        return total_costs * _FIXED_POINT_UNIT

    def judge(self, texts: pa.Array) -> ColumnBatch:
        count = len(texts)
        if not self.trees:
            return {
                "lang_pred": [UNDETERMINED] * count,
                "score": np.zeros(count),
                "bits_per_byte": [None] * count,
            }
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        odds = np.exp2((min_bits[:, None] - bits) / np.sqrt(n_bytes)[:, None])
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(self.trees.keys()).take(bits.argmin(axis=1)),
                UNDETERMINED,
            ),
            "score": np.where(has_letter, 1 / odds.sum(axis=1), 0.0),
            "bits_per_byte": pa.array(min_bits / n_bytes, mask=~has_letter),
        }


def identify_languages(
    docs: DataFrame, model: LanguageModel, carry: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns plus `lang_pred`, `score` and `bits_per_byte` for each row, without a shuffle.

    `score` is the normalized probability of the predicted language. Code lengths are first divided by the square
    root of the text's byte length; otherwise any text of a few lines would score 1. Ties go to the language that
    sorts first. Texts with no letters, or all texts if the model is empty, get `und` with a score of 0 and null
    `bits_per_byte`. Duplicate rows and rows with a null id are scored like any other.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return annotate(
        docs, lambda texts: broadcast_model.value.judge(texts), schema, carry
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Drop documents that are `und`, score below `min_score` or exceed `max_bits_per_byte`."""

    def apply_thresholds(df: DataFrame) -> DataFrame:
        predictions = identify_languages(df, model, df.columns)
        return predictions.filter(
            (col("score") >= min_score) & (col("bits_per_byte") <= max_bits_per_byte)
        )

    return transform_preserving_columns(docs, apply_thresholds)


def _sample(examples: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language deterministically by keeping the texts with the highest hash-derived levels.

    Higher levels are exponentially rarer, so the top levels contain few rows regardless of table size.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", "text"), 11) + 1) / 2.0**53
    with_level = examples.filter("lang IS NOT NULL AND text != ''").withColumn(
        "level", floor(-log2(uniform) * _LEVELS_PER_HALVING)
    )
    sizes = with_level.groupBy("lang", "level").agg(F.sum(octet_length("text")))
    levels_by_language = defaultdict(list)
    for language, level, size in sizes.limit(
        (MAX_LANGUAGES + 1) * 54 * _LEVELS_PER_HALVING
    ).collect():
        levels_by_language[language].append((level, size))
    if len(levels_by_language) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    min_level = when(lit(False), 0)
    for language, level_sizes in levels_by_language.items():
        level, size = np.array(sorted(level_sizes, reverse=True)).T
        n_within_budget = np.searchsorted(
            np.cumsum(size), sample_bytes / len(levels_by_language), "right"
        )
        min_level = min_level.when(
            col("lang") == language, int(level[max(n_within_budget - 1, 0)])
        )
    return (
        with_level.filter(col("level") >= min_level).select("lang", "text").distinct()
    )


def _count_ngrams(
    order: int, portions: Iterator[tuple[pa.Array, ColumnBatch]]
) -> Iterator[ColumnBatch]:
    for texts, passthrough in portions:
        for language in pc.unique(passthrough["lang"]):
            for grams, _ in _iter_ngrams(
                texts.filter(pc.equal(passthrough["lang"], language)), order
            ):
                unique_grams, counts = np.unique(
                    grams[grams & 0xFF != _START_BYTE], return_counts=True
                )
                yield {
                    "lang": pa.repeat(language, len(unique_grams)),
                    "gram": unique_grams,
                    "n": counts,
                }


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of n-grams, one ending at each byte, along with the text offsets within each block.

    Some n-grams end in `_START_BYTE` padding.
    """
    data, offsets = to_utf8_buffer(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], 7), _START_BYTE)
    offsets = offsets + 7 * np.arange(len(offsets))
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    for start in range(0, len(byte_windows), 2 * BATCH_BYTES):
        grams = _last_bytes(byte_windows[start : start + 2 * BATCH_BYTES], order + 1)
        yield grams, np.clip(offsets - start, 0, len(grams))


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << 8 * count) - 1)


def _lookup_sorted(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `queries` in the sorted `keys`. Return a match mask and the values, with 0 for missing keys."""
    idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = keys[idx] == queries
    return found, np.where(found, values[idx], 0.0)
