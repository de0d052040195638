"""Passage deduplication using sliding windows of sentences (based on Raffel et al. 2020)."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tapeyard.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    is_first,
    rows_of,
    hash_windows,
)
from tapeyard.llm.corpus import transform_preserving_columns, row_key
from tapeyard.llm.tasks import ColumnBatch, annotate, map_text_batches
from tapeyard.sources.files import materialize, staged

_SENTENCE_END = re.compile(
    r"""([.!?…。！？\n](?:(?<=[。！？\n])|["')\]»’”]{0,3}(?=\s))\s*)"""
)
_WORD = re.compile(r"\s*\S+\s*")
# Maximum clause length when splitting a run-on sentence. The average clause is half this length.
_CLAUSE_WORDS = 12
_REMOVAL_SCHEMA = "n_removed_sentences long, n_removed_chars long, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SpanConfig:
    """Deduplication settings. A span is `sentences` consecutive sentences, or fewer with at least `min_words` words.

    Duplicate spans are removed only where they cover at least `min_words` consecutive words, because a few short
    sentences can repeat by chance. Spans are compared by 64-bit hash after whitespace normalization.

    Sentences longer than `run_on_words` words are split into short clauses. This guarantees that an exact duplicate
    of `2 * run_on_words + min_words` words is detected regardless of alignment. With the defaults that is 50 words,
    or 43 if it contains no sentence boundary, or 20 if it consists of whole sentences. Only whole sentences and
    clauses are removed, so up to `run_on_words` words may remain where a duplicate starts or ends inside one.
    """

    sentences: int = 3
    min_words: int = 20
    run_on_words: int = 15

    def __post_init__(self):
        if self.sentences < 1 or self.min_words < 1:
            raise ValueError("a span needs at least one sentence and one word")
        if self.run_on_words < _CLAUSE_WORDS:
            raise ValueError(f"run_on_words must be at least {_CLAUSE_WORDS}")

    def find(self, texts: pa.Array) -> ColumnBatch:
        """Return each text's span hashes (`span`), positions (`place`) and within-text duplicate flags (`again`).

        A position is encoded as `first_sentence_index * sentences + (span_length - 1)`.
        """
        sentence_counts, hashes, word_counts = [], [], []
        for text in texts.to_pylist():
            tokenized_sentences = [
                sentence.split()
                for sentence in split_sentences(text, self.run_on_words)
            ]
            sentence_counts.append(len(tokenized_sentences))
            word_counts += map(len, tokenized_sentences)
            hashes += [
                xxh3_64_intdigest(" ".join(sentence).encode())
                for sentence in tokenized_sentences
            ]
        offsets = counts_to_offsets(sentence_counts)
        word_offsets = counts_to_offsets(word_counts)
        hashes = np.array(hashes, np.uint64)
        sentence_rows, spans = rows_of(offsets), []
        for size in range(1, self.sentences + 1):
            starts, span_hashes = hash_windows(hashes, offsets, size)
            is_long_enough = (size == self.sentences) | (
                word_offsets[starts + size] - word_offsets[starts] >= self.min_words
            )
            positions = (
                (starts - offsets[sentence_rows[starts]]) * self.sentences + size - 1
            )
            spans.append(
                np.array(
                    [positions, span_hashes.view(np.int64), sentence_rows[starts]]
                )[:, is_long_enough]
            )
        spans = np.concatenate(spans, axis=1)
        positions, span_hashes, rows = spans[:, np.lexsort(spans)]
        is_duplicate = ~(is_first(span_hashes) | is_first(rows))
        span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return {
            name: to_list_array(values, span_offsets)
            for name, values in dict(
                span=span_hashes, place=positions, again=is_duplicate
            ).items()
        }

    def cut(
        self, text: str, positions: list[int]
    ) -> tuple[str, int, list[tuple[int, int]]]:
        """Remove the spans at `positions`. Return the new text, removed sentence count and removed character ranges."""
        sentences = split_sentences(text, self.run_on_words)
        duplicate_mask = [False] * len(sentences)
        for start, n_following in (
            divmod(position, self.sentences) for position in positions
        ):
            duplicate_mask[start : start + n_following + 1] = [True] * (n_following + 1)
        retained_passages = []
        n_removed = 0
        removed_ranges = []
        offset = 0
        for is_duplicate, group in groupby(
            zip(duplicate_mask, sentences), itemgetter(0)
        ):
            group_sentences = [sentence for _, sentence in group]
            passage = "".join(group_sentences)
            if (
                is_duplicate
                and sum(len(sentence.split()) for sentence in group_sentences)
                >= self.min_words
            ):
                n_removed += len(group_sentences)
                removed_ranges.append((offset, offset + len(passage)))
            else:
                retained_passages.append(passage)
            offset += len(passage)
        return "".join(retained_passages), n_removed, removed_ranges


def split_sentences(
    text: str, run_on_words: int = SpanConfig.run_on_words
) -> list[str]:
    """Split `text` into sentences, keeping trailing whitespace so that they concatenate back to `text`.

    A sentence ends at a line break, at a full-width terminator, or at `.`, `!`, `?` or `…` followed by optional
    closing quotes and then whitespace. Run-on sentences, such as unpunctuated text, are further split into clauses.
    Whitespace-only text yields no sentences.
    """
    stripped = text.lstrip()
    *parts, last = _SENTENCE_END.split(stripped)
    sentences = [*map(add, parts[::2], parts[1::2]), *([last] if last else [])]
    if sentences:
        sentences[0] = text[: len(text) - len(stripped)] + sentences[0]
    return [
        clause
        for sentence in sentences
        for clause in _split_clauses(sentence, run_on_words)
    ]


def _split_clauses(sentence: str, run_on_words: int) -> list[str]:
    """Split a run-on sentence after the minimum-hash word of each window (winnowing, Schleimer et al. 2003).

    Boundaries are content-defined: between its first and last windows, a passage splits the same way in any context.
    """
    if (
        len(sentence) <= 2 * run_on_words
        or len(words := sentence.split()) <= run_on_words
    ):
        return [sentence]
    hashes = list(map(zlib.crc32, map(str.encode, words)))
    boundaries, min_index = {0, len(words)}, -1
    for window_start, incoming_hash in enumerate(hashes[_CLAUSE_WORDS - 1 :]):
        if min_index < window_start or incoming_hash < hashes[min_index]:
            min_index = hashes.index(
                min(hashes[window_start : window_start + _CLAUSE_WORDS]), window_start
            )
            boundaries.add(min_index + 1)
    words_with_whitespace = _WORD.findall(sentence)
    return [
        "".join(words_with_whitespace[start:end])
        for start, end in pairwise(sorted(boundaries))
    ]


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove the sentences of duplicate spans from `text`, keeping the first occurrence.

    A span is a duplicate if it occurs in a document with a lower `doc_id` or earlier in the same text. All rows are
    kept, even if their text becomes empty, and gain `n_removed_sentences`, `n_removed_chars` and `removed` (character
    ranges in the original text). Rows with the same ID are not deduplicated against each other. Rows with a null
    ID are deduplicated only within their own text.

    The global join compares only hashes. Each task pre-aggregates to one row per span before the shuffle, and Spark
    can split skewed partitions in the join back, so a passage can safely occur in any fraction of the documents.
    """

    def remove_spans(
        text_batches: Iterator[tuple[pa.Array, ColumnBatch]],
    ) -> Iterator[ColumnBatch]:
        for texts, passthrough in text_batches:
            texts_with_positions = zip(
                texts.to_pylist(), passthrough["places"].to_pylist()
            )
            results = (
                config.cut(text, positions) if positions else (text, 0, [])
                for text, positions in texts_with_positions
            )
            deduplicated_texts, removed_counts, removed_ranges = zip(*results)
            yield passthrough | {
                "text": pa.array(
                    deduplicated_texts,
                    mask=passthrough["is_null"].to_numpy(zero_copy_only=False),
                ),
                "n_removed_sentences": removed_counts,
                "n_removed_chars": [
                    sum(end - start for start, end in ranges)
                    for ranges in removed_ranges
                ],
                "removed": removed_ranges,
            }

    def deduplicate(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            _find_repeated_span_positions(df, config), row_key() == col("key"), "left"
        )
        schema = StructType(
            [df.schema["rest"], *StructType.fromDDL(f"text string, {_REMOVAL_SCHEMA}")]
        )
        return map_text_batches(
            joined_df,
            remove_spans,
            schema,
            ["rest", "places", isnull("text").alias("is_null")],
        )

    return transform_preserving_columns(
        docs, deduplicate, *StructType.fromDDL(_REMOVAL_SCHEMA).names
    )


def _find_repeated_span_positions(docs: DataFrame, config: SpanConfig) -> DataFrame:
    """Return the `key` of each document with duplicate spans and their positions (`places`), excluding first occurrences."""
    schema = "span array<long>, place array<long>, again array<boolean>"
    with staged(
        annotate(docs, config.find, schema, [row_key().alias("key")])
    ) as doc_spans_df:
        occurrences_df = doc_spans_df.selectExpr(
            "key", "inline(arrays_zip(span, place, again))"
        )
        candidates_df = occurrences_df.filter("NOT again AND key.doc_id IS NOT NULL")
        doc_id_ranges_df = candidates_df.groupBy("span").agg(
            F.min("key.doc_id").alias("first"), F.max("key.doc_id").alias("last")
        )
        with staged(
            doc_id_ranges_df.filter("first < last").drop("last")
        ) as shared_spans_df:
            cross_doc_duplicates_df = candidates_df.join(
                shared_spans_df, "span"
            ).filter("key.doc_id > first")
            duplicates_df = cross_doc_duplicates_df.select("key", "place").union(
                occurrences_df.filter("again").select("key", "place")
            )
            return materialize(
                duplicates_df.groupBy("key").agg(collect_set("place").alias("places"))
            )
