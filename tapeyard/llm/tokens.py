"""Encode texts as token ids using a `tokenizers` tokenizer file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tapeyard.llm.arrays import TokenizedWords, to_list_array

# Larger than the batch size of other kernels, because every batch scans the entire word cache.
TOKEN_BATCH_BYTES = 3 << 20
_REMEMBERED_WORDS = 1_500_000
_STRINGS_PER_CALL = 200
_MARKER = "~"
_SPACING_PROBE = " It's  two,\tthree\n\n4 5 . é\r\nend "


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    by_word: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | Path, end_id: int, by_word: bool = False
    ) -> TextEncoder:
        """Load the tokenizer from the local file `path` and broadcast it.

        Set `by_word` for a tokenizer that splits on whitespace and discards it. The ids are the same, but each
        distinct word is tokenized once instead of at every occurrence, which is several times faster.
        """
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        if by_word:
            probes = pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()])
            text_ids, *ids_per_word = (
                _CachingTokenizer(tokenizer_json).encode(probes).to_pylist()
            )
            if text_ids != [
                token_id for word_ids in ids_per_word for token_id in word_ids
            ]:
                raise ValueError(
                    f"{path} encodes white space, so it cannot be applied word by word"
                )
        return cls(
            spark.sparkContext.broadcast(_BroadcastTokenizer(tokenizer_json)),
            end_id,
            by_word,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat little-endian uint32 token ids, with `end_id` after each text, and the text offsets."""
        tokenizer = self.definition.value.worker
        if self.by_word:
            words = TokenizedWords.of(texts)
            encoded = tokenizer.recall(words.vocabulary).take(words.ids)
            offsets = encoded.offsets.to_numpy()[words.bounds]
        else:
            encoded = tokenizer.encode(texts)
            offsets = encoded.offsets.to_numpy()
        pa.default_memory_pool().release_unused()
        ids = np.insert(
            encoded.flatten().to_numpy().astype("<u4"), offsets[1:], self.end_id
        )
        return ids, offsets + np.arange(len(offsets))


@dataclass
class _BroadcastTokenizer:
    """The broadcast value. Each process reuses `worker` across tasks and frees it along with the broadcast."""

    json: str

    @cached_property
    def worker(self) -> _CachingTokenizer:
        return _CachingTokenizer(self.json)


class _CachingTokenizer:
    """A tokenizer with a per-process LFU cache of token ids by word."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so extra threads would only use more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_lists = pa.list_(
            pa.from_numpy_dtype(
                np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
            )
        )
        self.marker_ids = self.tokenizer.encode(_MARKER, add_special_tokens=False).ids
        self.words = pa.array([], pa.string())
        self.ids = self.encode(self.words)
        self.uses = np.zeros(0, np.int32)

    def encode(self, strings: pa.Array, as_words: bool = False) -> pa.ListArray:
        encoded_chunks = [pa.array([], self.id_lists)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            chunk = (
                strings[start : start + _STRINGS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded_chunks.append(
                self._encode_joined(chunk) if as_words else self._encode_each(chunk)
            )
        return pa.concat_arrays(encoded_chunks)

    def _encode_each(self, strings: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self.id_lists)

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        """Encode words as one marker-delimited string for speed, or separately if the marker id is ambiguous."""
        ids = (
            self._encode_each([f" {_MARKER} ".join([*words, ""])]).flatten().to_numpy()
        )
        marker_positions = (
            np.flatnonzero(ids == self.marker_ids[0])
            if len(self.marker_ids) == 1
            else []
        )
        if len(marker_positions) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.delete(ids, marker_positions),
            np.append(0, marker_positions - np.arange(len(marker_positions))),
        )

    def recall(self, vocabulary: pa.Array) -> pa.ListArray:
        """Look up the token ids of the given distinct words, encoding and storing any cache misses."""
        if len(self.words) > _REMEMBERED_WORDS:
            most_used = np.argsort(self.uses, kind="stable")[
                len(self.words) - _REMEMBERED_WORDS * 2 // 3 :
            ]
            self.words, self.ids, self.uses = (
                self.words.take(most_used),
                self.ids.take(most_used),
                self.uses[most_used] // 2,
            )
        vocabulary = vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[cache_hits]] = cache_hits
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.ids = pa.concat_arrays([self.ids, self.encode(new_words, as_words=True)])
        self.words = pa.concat_arrays([self.words, new_words])
        self.uses = np.append(self.uses, np.zeros(len(new_words), np.int32))
        self.uses[cache_indices] += 1
        return self.ids.take(cache_indices)
