"""Detect toxic passages as the maximal scoring segments of a text's words.

A word's score is its log-odds of occurring in a toxic document, under Dirichlet priors (Monroe et al. 2008): words
are shrunk towards other words with the same stem, and stems towards the corpus. One linear scan finds all maximal
segments (Ruzzo and Tompa 1999). The top segment score of a clean text follows an extreme-value distribution
(Karlin and Altschul 1990), which gives each segment a p-value for a text of that length.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    expm1,
    expr,
    lit,
    log,
    log1p,
    pmod,
    transform,
    when,
    xxhash64,
)

from tapeyard.llm.arrays import (
    TokenizedWords,
    to_list_array,
    counts_to_offsets,
    hash_strings,
    is_first,
    mix64,
    shingle_sets,
)
from tapeyard.llm.calibration import fit_gumbel, fit_logistic
from tapeyard.llm.tasks import ColumnBatch, annotate, map_text_batches
from tapeyard.operators.keyed import latest_per_key, lookup_join, union_all
from tapeyard.sources.files import staged

STEM_LETTERS = 4

_NUM_FOLDS = 4
_PUNCTUATION = string.punctuation + "¡«»¿–—‘’“”„…"
# Sum scores in fixed point so that segments never depend on the rest of the batch.
_FIXED_POINT_UNIT = 2.0**-16
_SEGMENT_TYPE = pa.struct(
    {"first_word": pa.int64(), "n_words": pa.int64(), "score": pa.float64()}
)
_SEGMENTS_SCHEMA = "n_words long, segments array<struct<first_word: long, n_words: long, score: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of discriminative words and stems, sorted by hash, and the per-word penalty on segment scores."""

    hashes: np.ndarray
    log_odds: np.ndarray
    word_cost: float

    def word_scores(self, words: TokenizedWords) -> np.ndarray:
        """Return each word's log-odds minus `word_cost`, in multiples of `_FIXED_POINT_UNIT`.

        Unknown words fall back to their stem's log-odds, then to 0. Consecutive repeats have log-odds 0.
        """
        scores = np.zeros(len(words.vocabulary))
        for lookup_hashes in (
            reversed(_hash_words_and_stems(words.vocabulary))
            if len(self.hashes)
            else ()
        ):
            indices = np.minimum(
                np.searchsorted(self.hashes, lookup_hashes), len(self.hashes) - 1
            )
            scores = np.where(
                self.hashes[indices] == lookup_hashes, self.log_odds[indices], scores
            )
        is_run_start = is_first(words.ids) | is_first(words.rows)
        return np.rint(scores / _FIXED_POINT_UNIT).astype(np.int64)[
            words.ids
        ] * is_run_start - round(self.word_cost / _FIXED_POINT_UNIT)

    def scan(self, texts: pa.Array) -> ColumnBatch:
        words = TokenizedWords.of(texts)
        scores = self.word_scores(words)
        prefix_sums = counts_to_offsets(scores)
        positive_indices = np.flatnonzero(scores > 0)
        positive_bounds = np.searchsorted(positive_indices, words.bounds)
        segments_by_doc = []
        for doc_start, begin, end in zip(
            words.bounds, positive_bounds[:-1], positive_bounds[1:]
        ):
            indices = positive_indices[begin:end]
            steps = zip(
                (indices - doc_start).tolist(),
                prefix_sums[indices].tolist(),
                prefix_sums[indices + 1].tolist(),
            )
            segments_by_doc.append(
                [
                    (start, stop - start, score * _FIXED_POINT_UNIT)
                    for start, stop, score in find_maximal_segments(steps)
                ]
            )
        segments = pa.array(
            [segment for doc_segments in segments_by_doc for segment in doc_segments],
            _SEGMENT_TYPE,
        )
        return {
            "n_words": words.counts,
            "segments": to_list_array(
                segments, counts_to_offsets(list(map(len, segments_by_doc)))
            ),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration parameters.

    A clean text of `n` words is expected to have `rate * n * exp(-decay * s)` segments that score `s` or more.
    A text's evidence is the sum of its segments' negative log p-values under that distribution, and the log-odds
    that it is toxic are `intercept + slope * log(1 + evidence)`.
    """

    lexicon: Lexicon
    rate: float
    decay: float
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_class: int = 25_000,
        lexicon_size: int = 200_000,
        prior_weight: float = 10.0,
        min_log_odds: float = 1.0,
        word_cost: float = 0.1,
    ) -> ToxicityModel:
        """Fit the model on the documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Samples at most `examples_per_class` ids per class and keeps up to `lexicon_size` of the most
        discriminative words and stems. `prior_weight` is the prior strength as a document pseudo-count,
        and log-odds with magnitude below `min_log_odds` are set to 0. Calibration uses out-of-fold scores:
        each example is scored by a lexicon built without it.

        Null labels and ids are skipped, an id with both labels is toxic, and duplicates and most near-duplicates
        count once. If either class has no examples, no word is discriminative and all texts get the same score.
        """
        with staged(_sample_examples(docs, labels, examples_per_class)) as examples:
            hashes, log_odds = _select_discriminative_words(
                examples, lexicon_size, prior_weight, min_log_odds
            )
            *fold_lexicons, lexicon = (
                Lexicon(hashes, column.copy(), word_cost) for column in log_odds.T
            )
            out_of_fold = union_all(
                _annotate_segments(
                    examples.filter(col("fold") == fold), fold_lexicon, ["toxic"]
                )
                for fold, fold_lexicon in enumerate(fold_lexicons)
            )
            with staged(out_of_fold) as segmented:
                max_score = coalesce(array_max("segments.score"), lit(0.0))
                clean_sample = _collect_sorted_arrays(
                    segmented.filter("toxic = 0 AND n_words > 0").select(
                        "n_words", max_score
                    )
                )
                rate, decay = fit_gumbel(
                    *clean_sample, floor=max(min_log_odds - word_cost, 0.0)
                )
                evidence, toxic_labels = _collect_sorted_arrays(
                    segmented.select(_evidence(rate, decay), "toxic")
                )
        # One pseudo-example per class keeps the fit well defined: zero evidence is clean, high evidence is toxic.
        intercept, slope = fit_logistic(
            np.log1p([*evidence, 0, 100]), np.array([*toxic_labels, 0, 1])
        )
        return cls(lexicon, rate, decay, intercept, slope)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    significance: float = 0.01,
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `carry` columns, `score` from 0 to 1, `evidence` and `passages`, without a shuffle.

    `passages` lists every maximal segment with a `p_value` of at most `significance`, by its `first_word`
    (zero-based) and `n_words`. Ties are broken in favor of the shorter segment. An empty text has no
    evidence and gets the lowest score. Duplicate rows and rows with a null id are scored like any other.
    """
    segmented = _annotate_segments(docs, model.lexicon, carry)
    with_p_values = transform(
        "segments",
        lambda segment: segment.withField(
            "p_value", _p_value(segment, model.rate, model.decay)
        ),
    )
    log_odds = model.intercept + model.slope * log1p("evidence")
    return segmented.withColumn("evidence", _evidence(model.rate, model.decay)).select(
        *segmented.columns[:-2],
        (1 / (1 + exp(-log_odds))).alias("score"),
        "evidence",
        F.filter(with_p_values, lambda segment: segment.p_value <= significance).alias(
            "passages"
        ),
    )


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Return all maximal scoring segments as (start, exclusive stop, score), in linear time.

    `positive_steps` holds the position of each positive score, in order, with the prefix sums before and after it.
    """
    stack = []
    for start, low, high in positive_steps:
        stop, prev_index = start + 1, len(stack) - 1
        while True:
            # Each segment points to the nearest earlier one with a lower starting sum, so none is skipped over twice.
            while prev_index >= 0 and stack[prev_index][2] >= low:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= high:
                break
            prev_segment = stack[prev_index]
            del stack[prev_index:]
            start, _, low, _, prev_index = prev_segment
        stack.append((start, stop, low, high, prev_index))
    return [(start, stop, high - low) for start, stop, low, high, _ in stack]


def _annotate_segments(
    docs: DataFrame, lexicon: Lexicon, carry: Sequence[Column | str]
) -> DataFrame:
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    return annotate(
        docs, lambda texts: broadcast_lexicon.value.scan(texts), _SEGMENTS_SCHEMA, carry
    )


def _surprisal(segment: Column, rate: float, decay: float) -> Column:
    """Return the negative log probability that a clean text of this length has a segment scoring at least as high."""
    log_expected = math.log(rate) + log("n_words") - decay * segment.score
    return when(log_expected < -30, -log_expected).otherwise(
        -log(-expm1(-exp(log_expected)))
    )


def _p_value(segment: Column, rate: float, decay: float) -> Column:
    return exp(-_surprisal(segment, rate, decay))


def _evidence(rate: float, decay: float) -> Column:
    return aggregate(
        "segments",
        lit(0.0),
        lambda acc, segment: acc + _surprisal(segment, rate, decay),
    ).alias("evidence")


def _collect_sorted_arrays(sample: DataFrame) -> list[np.ndarray]:
    """Collect two numeric columns of a bounded sample, sorted so the order is independent of partitioning."""
    table = (
        sample.toDF("x", "y")
        .toArrow()
        .sort_by([("x", "ascending"), ("y", "ascending")])
    )
    return [column.to_numpy() for column in table.columns]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample each class, then deduplicate by id and by minimum shingle hash, which near-duplicates usually share."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = union_all(
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(examples_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text", xxhash64("text").alias("order")).join(
        broadcast(sampled_labels), "doc_id"
    )

    def compute_minhash(batch: pa.Array) -> ColumnBatch:
        shingles, bounds = shingle_sets(batch, 3)
        return {
            "family": np.append(shingles.view(np.int64), 0)[
                np.where(np.diff(bounds) > 0, bounds[:-1], -1)
            ]
        }

    with_minhash = annotate(
        latest_per_key(texts, ["doc_id"], "order"),
        compute_minhash,
        "family long",
        ["text", "toxic", "order"],
    )
    deduplicated = latest_per_key(with_minhash, ["family", "toxic"], "order")
    return deduplicated.select(
        "text", "toxic", pmod("family", lit(_NUM_FOLDS)).alias("fold")
    )


def _select_discriminative_words(
    examples: DataFrame, lexicon_size: int, prior_weight: float, min_log_odds: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word and stem hashes and their log-odds: one column per held-out fold, then one for all data."""
    cells = range(2 * _NUM_FOLDS)
    cell = expr("2 * fold + toxic AS cell")
    batch_counts = map_text_batches(
        examples,
        _count_document_frequencies,
        "word long, stem long, cell int, n long",
        [cell],
    )
    word_aggs = [
        F.sum(when(col("cell") == i, col("n")).otherwise(0)).alias(f"word{i}")
        for i in cells
    ]
    stem_aggs = [coalesce(F.sum(f"word{i}"), lit(0)).alias(f"stem{i}") for i in cells]

    with staged(batch_counts.groupBy("word", "stem").agg(*word_aggs)) as words:
        totals = words.agg(*stem_aggs).first()
        stem_log_odds, word_log_odds = [], []
        for held_out_fold in range(_NUM_FOLDS + 1):
            clean_cells, toxic_cells = (
                [i for i in cells if i % 2 == label and i // 2 != held_out_fold]
                for label in (0, 1)
            )
            n_clean, n_toxic = (
                sum(totals[i] for i in class_cells)
                for class_cells in (clean_cells, toxic_cells)
            )
            stem_clean, stem_toxic, word_clean, word_toxic = (
                sum(col(f"{level}{i}") for i in class_cells)
                for level in ("stem", "word")
                for class_cells in (clean_cells, toxic_cells)
            )
            base_rate = n_toxic / max(n_toxic + n_clean, 1)
            word_prior = _posterior(
                stem_toxic - word_toxic,
                stem_clean - word_clean,
                base_rate,
                prior_weight,
            )
            stem_log_odds.append(
                _log_odds(
                    _posterior(stem_toxic, stem_clean, base_rate, prior_weight),
                    base_rate,
                    min_log_odds,
                )
            )
            word_log_odds.append(
                _log_odds(
                    _posterior(word_toxic, word_clean, word_prior, prior_weight),
                    base_rate,
                    min_log_odds,
                )
            )
        stems = (
            words.groupBy("stem")
            .agg(*stem_aggs)
            .withColumn("fallback", array(*stem_log_odds))
        )
        scored_words = lookup_join(words, stems, ["stem"]).withColumn(
            "log_odds", array(*word_log_odds)
        )
        entries = scored_words.selectExpr(
            "word AS hash",
            "log_odds",
            "zip_with(log_odds, fallback, (a, b) -> a - b) AS gain",
        )
        entries = entries.union(stems.select("stem", "fallback", "fallback"))
        candidates = entries.withColumn(
            "gain", array_max(transform("gain", lambda x: F.abs(x)))
        ).filter("gain > 0")
        table = (
            candidates.orderBy(desc("gain"), "hash")
            .limit(lexicon_size)
            .toArrow()
            .sort_by("hash")
        )
    return table["hash"].to_numpy(), pc.list_flatten(
        table["log_odds"]
    ).to_numpy().reshape(-1, _NUM_FOLDS + 1)


def _posterior(
    n_toxic: Column, n_clean: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the posterior mean toxic rate, smoothed towards `prior` with `prior_weight` pseudo-counts."""
    return (n_toxic + prior_weight * prior) / (n_toxic + n_clean + prior_weight)


def _log_odds(toxic_rate: Column, base_rate: float, min_log_odds: float) -> Column:
    if not 0 < base_rate < 1:
        return lit(0.0)
    log_odds_ratio = log(toxic_rate / (1 - toxic_rate)) - math.log(
        base_rate / (1 - base_rate)
    )
    return when(F.abs(log_odds_ratio) >= min_log_odds, log_odds_ratio).otherwise(0.0)


def _count_document_frequencies(
    portions: Iterator[tuple[pa.Array, ColumnBatch]],
) -> Iterator[ColumnBatch]:
    """Yield each word's document frequency per (fold, label) cell. Repeats within a document count once."""
    for texts, passthrough in portions:
        words = TokenizedWords.of(texts)
        word_hashes, stem_hashes = _hash_words_and_stems(words.vocabulary)
        _, first_indices, inverse = np.unique(
            word_hashes, return_index=True, return_inverse=True
        )
        word_doc_pairs = np.sort(first_indices[inverse][words.ids] << 32 | words.rows)
        word_doc_pairs = word_doc_pairs[is_first(word_doc_pairs)]
        keys, counts = np.unique(
            word_doc_pairs >> 32 << 32
            | passthrough["cell"].to_numpy()[word_doc_pairs & 0xFFFFFFFF],
            return_counts=True,
        )
        yield {
            "word": word_hashes[keys >> 32],
            "stem": stem_hashes[keys >> 32],
            "cell": keys & 0xFFFFFFFF,
            "n": counts,
        }


def _hash_words_and_stems(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its prefix stem, after lowercasing and stripping surrounding punctuation."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    stems = pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS).dictionary_encode()
    stem_hashes = mix64(hash_strings(stems.dictionary))[stems.indices.to_numpy()]
    return hash_strings(normalized).view(np.int64), stem_hashes.view(np.int64)
