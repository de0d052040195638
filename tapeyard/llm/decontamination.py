"""Benchmark contamination detection using q-gram filtering (Rasmussen, Stoye and Myers 2006).

A string of `m` characters shares at least `m + 1 - q * (k + 1)` q-grams with any text within edit distance `k`,
and those q-grams lie on `k + 1` adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal
bands, and only bands that reach this threshold are aligned. The filter has no false negatives.

Heavily overlapping probes are filtered as a group: q-grams are counted over their union (the hull), and then their
intersection (the core) is aligned. Any text that matches a probe in the group passes both checks.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
)

from tapeyard.llm.arrays import counts_to_offsets, is_first, concat_ranges, rows_of
from tapeyard.llm.corpus import (
    broadcast_if_small,
    transform_preserving_columns,
    row_key,
    sanitize_text,
)
from tapeyard.llm.tasks import ColumnBatch, annotate, split_by_size
from tapeyard.operators.keyed import union_all
from tapeyard.sources.files import materialize, staged

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 1 << 19
_HITS_AT_ONCE = 250_000
_BANDS_PER_BATCH = 5_000
# Each hit is packed into one integer: the diagonal in this many low bits, and the probe group in the high bits.
_DIAGONAL_BITS = 36
_MATCH_SCHEMA = (
    "item_id long, item_start long, item_end long, start long, end long, edits long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching parameters that define contamination.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. Items are split into
    substrings (probes), and a probe matches a passage if their edit distance is at most `edit_percent` of its length.
    Non-overlapping probes tile the item, so a full item within that edit rate is always detected. Sliding-window
    probes start at every character, so any `probe_chars`-character excerpt is detected with its full edit budget.
    Word probes cover each sequence of `probe_words` words shorter than `probe_chars`, so those are detected too.

    A short item is a single probe. A probe's edit budget is always less than its number of disjoint `q`-grams. Strings
    shorter than `min_chars` would match by chance and are skipped; see `unsearched_items`. The cost per document
    character grows with benchmark size. A larger `q` reduces it, but `q` must stay below `100 / edit_percent`.
    """

    q: int = 8
    edit_percent: int = 10
    probe_chars: int = 80
    min_chars: int = 24
    probe_words: int = 13

    def __post_init__(self):
        if (
            not 1 <= self.q <= self.min_chars <= self.probe_chars
            or not 0 <= self.q * self.edit_percent < 100
        ):
            raise ValueError(
                "need 1 <= q <= min_chars <= probe_chars and 0 <= q * edit_percent < 100"
            )
        if self.probe_words < 1:
            raise ValueError("a probe needs at least one word")

    def probes(self, length: int) -> list[tuple[int, int]]:
        if length < self.min_chars:
            return []
        num_tiles = max(length // self.probe_chars, 1)
        window_size = min(length, self.probe_chars)
        tile_spans = pairwise(
            length * tile // num_tiles for tile in range(num_tiles + 1)
        )
        return sorted(
            {
                *tile_spans,
                *(
                    (start, start + window_size)
                    for start in range(length - window_size + 1)
                ),
            }
        )

    def word_probes(self, item: np.ndarray) -> list[tuple[int, int]]:
        boundaries = [-1, *np.flatnonzero(item == _SPACE).tolist(), len(item)]
        spans = (
            (boundary + 1, end)
            for boundary, end in zip(boundaries, boundaries[self.probe_words :])
        )
        return [
            (start, end)
            for start, end in spans
            if self.min_chars <= end - start < self.probe_chars
        ]

    def grouped_probes(self, item: np.ndarray) -> np.ndarray:
        """Return all probes of a normalized item as rows of (start, end, is_group_start).

        Probes in a group share an edit budget, and their core covers at least 60% of their hull.
        """
        probes = np.array(
            sorted({*self.probes(len(item)), *self.word_probes(item)}), np.int64
        ).reshape(-1, 2)
        budgets = self.budgets(probes[:, 1] - probes[:, 0])
        order = np.argsort(budgets, kind="stable")
        is_group_start = []
        group_budget = None
        hull_start = 0
        core_end = 0
        hull_end = 0
        for (start, end), budget in zip(
            probes[order].tolist(), budgets[order].tolist()
        ):
            core_end = min(core_end, end)
            hull_end = max(hull_end, end)
            is_group_start.append(
                budget != group_budget
                or 5 * (core_end - start) < 3 * (hull_end - hull_start)
            )
            if is_group_start[-1]:
                group_budget = budget
                hull_start = start
                core_end = end
                hull_end = end
        return np.column_stack([probes[order], np.array(is_group_start, np.int64)])

    def budgets(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)


class ProbeIndex:
    """Inverted index from hashed q-grams to their positions in the probe groups of a set of benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: list[str], config: MatchConfig):
        self.q, self.item_ids = config.q, item_ids
        items = [
            np.frombuffer(normalize_text(text).encode("utf-32-le"), "<u4")
            for text in texts
        ]
        probes = [config.grouped_probes(chars) for chars in items]
        self.items = rows_of(counts_to_offsets(list(map(len, probes))))
        self.item_starts, item_ends, is_group_start = np.concatenate(
            [np.zeros((0, 3), np.int64), *probes]
        ).T
        self.chars = np.concatenate([*items, np.zeros(self.q, np.uint32)])
        self.starts = (
            counts_to_offsets(list(map(len, items)))[self.items] + self.item_starts
        )
        self.lengths = item_ends - self.item_starts
        self.budgets = config.budgets(self.lengths)

        self.groups = np.append(
            group_starts := np.flatnonzero(is_group_start), len(is_group_start)
        )
        self.hull_starts, self.core_starts = (
            self.starts[group_starts],
            self.starts[self.groups[1:] - 1],
        )
        hull_lengths = (
            np.maximum.reduceat(self.starts + self.lengths, group_starts)
            - self.hull_starts
        )
        self.core_lengths = (
            np.minimum.reduceat(self.starts + self.lengths, group_starts)
            - self.core_starts
        )
        self.needed = np.minimum.reduceat(
            self.lengths + 1 - self.q * (self.budgets + 1), group_starts
        )
        # A band spans two adjacent bins, each at least as wide as any alignment.
        self.bin_bits = int(self.budgets.max(initial=0)).bit_length()
        self.band = 2 << self.bin_bits
        self.reach = int(hull_lengths.max(initial=self.q)) + self.band

        num_qgrams = hull_lengths - self.q + 1
        self.slot_bits = min(int(num_qgrams.sum()).bit_length() + 4, 23)
        slots = self._slots(self.chars)[concat_ranges(self.hull_starts, num_qgrams)]
        postings = np.repeat(
            np.arange(len(num_qgrams)) << _DIAGONAL_BITS, num_qgrams
        ) - concat_ranges(0, num_qgrams)
        self.entries = postings[np.argsort(slots, kind="stable")]
        self.slot_bounds = counts_to_offsets(
            np.bincount(slots, minlength=1 << self.slot_bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.slot_bounds) > 0

    def search(self, texts: pa.Array) -> ColumnBatch:
        """Return the best alignment for each matching (text, probe) pair, breaking ties by earliest position."""
        chars, raw_positions, text_starts = self._lay_out(texts.to_pylist())
        bands = self._crowded_bands(chars)
        matches = [np.zeros((4, 0), np.int64)]
        for offset in range(0, len(bands), _BANDS_PER_BATCH):
            matches += self._matches(
                chars, bands[offset : offset + _BANDS_PER_BATCH] << self.bin_bits
            )
        probe, edits, start, end = np.concatenate(matches, axis=1)
        row = (
            np.searchsorted(text_starts, raw_positions[(start + end) // 2], "right") - 1
        )
        order = np.lexsort((end, start, edits, probe, row))
        best_idx = order[is_first(row[order]) | is_first(probe[order])]
        row, probe = row[best_idx], probe[best_idx]
        text_lengths = np.diff(text_starts)[row] - self.band
        return {
            "row": row,
            "item_id": self.item_ids.take(self.items[probe]),
            "item_start": self.item_starts[probe],
            "item_end": self.item_starts[probe] + self.lengths[probe],
            "start": np.clip(
                raw_positions[start[best_idx]] - text_starts[row], 0, text_lengths
            ),
            "end": np.clip(
                raw_positions[end[best_idx] - 1] + 1 - text_starts[row], 0, text_lengths
            ),
            "edits": edits[best_idx],
        }

    def _lay_out(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize and concatenate the texts, separated by zero padding wider than any edit budget.

        Also return each character's position and each text's start offset, both from before spaces were collapsed.
        """
        padding = " " * self.reach
        separator = " " * self.band
        chars = _casefold_code_points(
            padding + separator.join(texts) + separator + padding
        )
        starts = self.reach + counts_to_offsets(
            [len(text) + self.band for text in texts]
        )
        chars[: self.reach] = chars[-self.reach :] = chars[
            starts[1:, None] - 1 - np.arange(self.band)
        ] = 0
        is_space = chars == _SPACE
        raw_positions = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        return chars[raw_positions], raw_positions, starts

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(chars) - self.q + 1, np.uint32)
        for step in range(self.q):
            hashes += chars[step : step + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> (32 - self.slot_bits)).astype(np.intp)

    def _crowded_bands(self, chars: np.ndarray) -> np.ndarray:
        """Return the first bin of each band that meets the hit threshold. Hash collisions can only add hits."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self.occupied[slots])
        starts = self.slot_bounds[slots[positions]]
        counts = self.slot_bounds[slots[positions] + 1] - starts
        candidates = [np.zeros(0, np.int64)]
        for start, end in split_by_size(counts, _HITS_AT_ONCE):
            span = slice(start, end + self.reach)
            hits = self.entries[concat_ranges(starts[span], counts[span])] + np.repeat(
                positions[span], counts[span]
            )
            bins, bin_hits = np.unique(hits >> self.bin_bits, return_counts=True)
            next_bin_hits = np.append(np.where(np.diff(bins) == 1, bin_hits[1:], 0), 0)
            min_hits = self.needed[bins >> (_DIAGONAL_BITS - self.bin_bits)]
            candidates += [
                bins[bin_hits + next_bin_hits >= min_hits],
                bins[bin_hits >= min_hits] - 1,
            ]
        return np.unique(np.concatenate(candidates))

    def _matches(self, chars: np.ndarray, bands: np.ndarray) -> Iterator[np.ndarray]:
        """Verify candidate bands against their probe groups and yield matches as (probe, edits, start, end)."""
        group = bands >> _DIAGONAL_BITS
        shift = (bands & ((1 << _DIAGONAL_BITS) - 1)) - self.hull_starts[group]
        starts = self.groups[group]
        sizes = self.groups[group + 1] - self.groups[group]
        matched = self._align(
            chars,
            shift,
            self.core_starts[group],
            self.core_lengths[group],
            self.budgets[starts],
        )[0]
        probes = concat_ranges(starts[matched], sizes[matched])
        shifts = np.repeat(shift[matched], sizes[matched])
        for offset in range(0, len(probes), _BANDS_PER_BATCH):
            probe = probes[offset : offset + _BANDS_PER_BATCH]
            shift = shifts[offset : offset + _BANDS_PER_BATCH]
            matched, *fields = self._align(
                chars,
                shift,
                self.starts[probe],
                self.lengths[probe],
                self.budgets[probe],
            )
            yield np.array([probe[matched], *fields])

    def _align(
        self,
        chars: np.ndarray,
        shifts: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        budgets: np.ndarray,
    ) -> np.ndarray:
        """Compute banded edit distances, vectorized over item substrings. Return matches as (index, edits, start, end).

        A substring's band begins at its start plus its shift. Each DP cell stores `edits * band_width + start_diagonal`.
        All bands advance one character at a time, and a band is pruned once all its cells exceed the edit budget.
        """
        active, origin = np.arange(len(starts)), starts + shifts
        diagonals = np.arange(self.band, dtype=np.int32)[:, None]
        edit_cost = np.int32(self.band)
        cells, window = np.repeat(diagonals, len(active), axis=1), chars.take(
            origin + diagonals, mode="clip"
        )
        matches, pos = [np.zeros((4, 0), np.int64)], 0
        while len(active):
            next_cells = cells + edit_cost * (
                window != self.chars[starts[active] + pos]
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            for stride in (1 << bit for bit in range(self.bin_bits + 1)):
                np.minimum(
                    next_cells[stride:],
                    next_cells[:-stride] + edit_cost * stride,
                    out=next_cells[stride:],
                )
            cells, window = next_cells, np.vstack(
                [window[1:], chars.take(origin + pos + self.band, mode="clip")]
            )
            pos += 1
            edits, start_diagonal = np.divmod(cells.min(axis=0), edit_cost)
            within_budget = edits <= budgets[active]
            is_complete = lengths[active] == pos
            if (within_budget & is_complete).any():
                ends = origin + pos + cells.argmin(axis=0)
                matches.append(
                    np.array([active, edits, origin + start_diagonal, ends])[
                        :, within_budget & is_complete
                    ]
                )
            if not (keep := within_budget & ~is_complete).all():
                active, origin, cells, window = (
                    arr.compress(keep, axis=-1)
                    for arr in (active, origin, cells, window)
                )
        return np.concatenate(matches, axis=1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Return one row per document and matching probe of a `benchmark` item (`item_id`, `text`).

    The columns are `doc_id`, `text_hash`, `item_id`, the probe's span in the normalized item (`item_start`,
    `item_end`), its character span in the document (`start`, `end`), and `edits`. Spans are zero-based and
    end-exclusive. The benchmark is indexed and broadcast in blocks of `block_chars` characters plus at most one
    item. Documents are scanned once per block and are not shuffled.

    Items without text never match, and duplicate items count once. Duplicate documents each produce their own rows.
    Null ids are preserved. A warning reports the number of items in a block that are too short to search for.
    """
    key_cols = [row_key().alias("key")]

    def search_block(items: pa.Table) -> DataFrame:
        index = ProbeIndex(
            items["item_id"].combine_chunks(), items["text"].to_pylist(), config
        )
        if num_skipped := len(items) - len(np.unique(index.items)):
            warnings.warn(
                f"{num_skipped} benchmark item(s) too short to search; unsearched_items lists them"
            )
        index_bc = docs.sparkSession.sparkContext.broadcast(index)
        matches_df = materialize(
            annotate(
                docs,
                lambda texts: index_bc.value.search(texts),
                _MATCH_SCHEMA,
                key_cols,
                _BATCH_BYTES,
            )
        )
        index_bc.destroy()
        return matches_df.select("key.*", *matches_df.columns[1:])

    return union_all(map(search_block, _iter_benchmark_blocks(benchmark, block_chars)))


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the matched `item_ids` and their `matches` for each input row.

    An item's match spans all of its matching probes and reports the minimum `edits` among them.
    """
    by_item = find_contamination(docs, benchmark, config).groupBy(
        struct("doc_id", "text_hash").alias("key"), "item_id"
    )
    spans_df = by_item.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    per_doc_df = spans_df.groupBy("key").agg(
        collect_list(struct("item_id", "start", "end", "edits")).alias("found")
    )
    joined_df = docs.select("doc_id", row_key().alias("key")).join(
        per_doc_df, "key", "left"
    )
    matches = sort_array(coalesce("found", array()))
    return joined_df.select(
        "doc_id",
        col("found").isNotNull().alias("contaminated"),
        array_distinct(matches.item_id).alias("item_ids"),
        matches.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that match any benchmark probe."""
    keys_df = find_contamination(docs, benchmark, config).select(
        struct("doc_id", "text_hash").alias("key")
    )
    matched_df = broadcast_if_small(materialize(keys_df.distinct()))
    return transform_preserving_columns(
        docs, lambda df: df.join(matched_df, row_key() == col("key"), "left_anti")
    )


def unsearched_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `item_id` and the normalized length `n_chars` of each `benchmark` row that is too short to search for."""

    def compute_lengths(texts: pa.Array) -> ColumnBatch:
        return {"n_chars": [len(normalize_text(text)) for text in texts.to_pylist()]}

    return annotate(benchmark, compute_lengths, "n_chars long", ["item_id"]).filter(
        col("n_chars") < config.min_chars
    )


def normalize_text(text: str) -> str:
    return " ".join(
        _casefold_code_points(text).astype("<u4").tobytes().decode("utf-32-le").split()
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Yield one or more blocks of items, split by cumulative size computed within, then across, 1,024 hash buckets."""
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    bucketed_df = items_df.withColumns(
        {
            "part": pmod(F.hash("item_id", "text"), lit(1024)),
            "size": F.length("text") + 1,
        }
    )
    bucket_window = Window.partitionBy("part").orderBy("item_id", "text")
    with staged(
        bucketed_df.withColumn(
            "before", F.sum("size").over(bucket_window) - col("size")
        )
    ) as staged_df:
        bucket_sizes = dict(staged_df.groupBy("part").sum("size").collect())
        bucket_offsets = counts_to_offsets(
            [bucket_sizes.get(bucket, 0) for bucket in range(1024)]
        )
        global_offset = lit(bucket_offsets)[col("part")] + col("before")
        for start, end in pairwise(
            range(0, max(bucket_offsets[-1], 1) + block_chars, block_chars)
        ):
            yield staged_df.filter(global_offset.between(start, end - 1)).select(
                "item_id", "text"
            ).toArrow()


def _casefold_code_points(text: str) -> np.ndarray:
    return _build_casefold_table().take(np.frombuffer(text.encode("utf-32-le"), "<i4"))


@cache
def _build_casefold_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    is_alnum = np.strings.isalnum(characters)
    table = np.full(len(characters), _SPACE, np.uint32)
    table[is_alnum] = (
        np.strings.lower(characters[is_alnum]).astype("U1").view(np.uint32)
    )
    return table
