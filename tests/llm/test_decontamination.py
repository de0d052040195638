"""Benchmark decontamination tests: filtering and banded alignment versus full alignment, and injected items."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tapeyard.llm import decontamination, jobs
from tapeyard.llm.corpus import BROADCAST_ROWS
from tapeyard.llm.decontamination import (
    MatchConfig,
    ProbeIndex,
    drop_contaminated,
    find_contamination,
    build_contamination_report,
    normalize_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder, values

BENCHMARK_ITEMS = [prose(f"item {n}", 36) for n in range(6)]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def min_edit_distance(probe: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, probe_char in enumerate(probe, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != probe_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("seed", range(6))
def test_finds_exactly_the_probes_within_max_edit_distance(seed, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 150)
    rng = random.Random(seed)
    config = MatchConfig(q=3 + seed % 3, edit_percent=18, probe_chars=20, min_chars=8)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abcя", k=length))

    def apply_random_edits(item: str) -> str:
        for _ in range(rng.randrange(len(item) // 3)):
            pos = rng.randrange(len(item))
            item = item[:pos] + random_text(rng.randrange(3)) + item[pos + 1 :]
        return random_text(rng.randrange(9)) + item + random_text(rng.randrange(9))

    items = [random_text(rng.randint(6, 70)) for _ in range(5)]
    texts = [apply_random_edits(rng.choice(items)) for _ in range(60)]
    expected = {
        (row, item_id, start, edits)
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for start, end in config.probes(len(item))
        if (edits := min_edit_distance(item[start:end], text))
        <= config.budgets(end - start)
    }
    matches = pa.table(
        ProbeIndex(pa.array(range(5)), items, config).search(pa.array(texts))
    ).to_pylist()
    assert (
        {
            (row["row"], row["item_id"], row["item_start"], row["edits"])
            for row in matches
        }
        == expected
        != set()
    )


def test_flags_obfuscated_and_partial_items_but_not_clean_documents(spark):
    texts = [
        f"{prose(0, 200_000)} {BENCHMARK_ITEMS[0]}",
        "!! ".join(BENCHMARK_ITEMS[1].upper().split()),
        "".join(
            "x" if pos % 14 == 0 else char
            for pos, char in enumerate(BENCHMARK_ITEMS[2])
        ),
        f"{BENCHMARK_ITEMS[3][40:200]} {prose(1)}\n{BENCHMARK_ITEMS[4]}",
        f"{prose(2)} {BENCHMARK_ITEMS[5][:45]}",
        f"{BENCHMARK_ITEMS[5][45:95]} {prose(3)}",
        *EDGE_CASE_TEXTS,
    ]
    report = build_contamination_report(
        documents(spark, texts).coalesce(1),
        benchmark(spark, [*BENCHMARK_ITEMS, *EDGE_CASE_TEXTS, (0, BENCHMARK_ITEMS[0])]),
    )
    expected = [[0], [1], [2], [3, 4]] + [[]] * (2 + len(EDGE_CASE_TEXTS))
    assert values(report, "doc_id", "contaminated", "item_ids") == [
        (n, bool(ids), ids) for n, ids in enumerate(expected)
    ]


def test_matches_all_80_char_excerpts_but_no_50_char_excerpts():
    item = normalize_text(BENCHMARK_ITEMS[0])
    index = ProbeIndex(pa.array([0]), [item], MatchConfig())
    for size, should_match in (80, True), (50, False):
        excerpts = [
            f"qq{item[start : start + size]}qq" for start in range(len(item) - size + 1)
        ]
        assert len(set(index.search(pa.array(excerpts))["row"])) == should_match * len(
            excerpts
        )


@pytest.mark.parametrize("longest_word", [1, 4, 9])
def test_matches_all_13_word_excerpts(longest_word):
    rng = random.Random(longest_word)
    words = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, longest_word)))
        for _ in range(70)
    ]
    excerpts = [
        f"{prose(n, 9)} {' '.join(words[n : n + 13])} {prose(-n, 9)}"
        for n in range(len(words) - 12)
    ]
    matches = ProbeIndex(pa.array([0]), [" ".join(words)], MatchConfig()).search(
        pa.array([*excerpts, prose("clean")])
    )
    assert set(matches["row"]) == set(range(len(excerpts)))


def test_matches_80_char_excerpts_with_max_edits_at_every_offset():
    item = "".join(random.Random(0).choices("abcdefghijklmnop", k=240))
    # Synthetic corrupted excerpts: every tenth character is replaced.
    excerpts = [
        "".join("x" if n % 10 == 5 else item[start + n] for n in range(80))
        for start in range(161)
    ]
    matches = ProbeIndex(pa.array([0]), [item], MatchConfig()).search(
        pa.array(excerpts)
    )
    assert set(zip(matches["row"], matches["item_start"], matches["edits"])) >= {
        (n, n, 8) for n in range(161)
    }


def test_reports_items_too_short_to_search(spark):
    items = benchmark(
        spark, [BENCHMARK_ITEMS[0], "Yes -- or no?", None, "a" * 23, "a" * 24]
    )
    with pytest.warns(UserWarning, match="^3 benchmark item"):
        find_contamination(documents(spark, BENCHMARK_ITEMS), items)
    assert values(decontamination.unsearched_items(items), "item_id", "n_chars") == [
        (1, 9),
        (2, 0),
        (3, 23),
    ]


def test_match_offsets_refer_to_original_text(spark):
    text = "😀 İ  --  WHAT is the  capital, of Burkina Faso? Nobody knew."
    (match,) = find_contamination(
        documents(spark, [text]),
        benchmark(spark, ["What is the capitol of Burkina Faso?"]),
    ).collect()
    assert (text[match.start : match.end], match.edits) == (
        "WHAT is the  capital, of Burkina Faso",
        1,
    )


def test_splitting_benchmark_into_blocks_gives_same_matches(spark):
    docs = documents(spark, BENCHMARK_ITEMS)
    assert_same_rows(
        find_contamination(docs, benchmark(spark), block_chars=600),
        find_contamination(docs, benchmark(spark)),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_drops_only_contaminated_rows_despite_null_or_duplicate_ids(
    spark, configure, broadcast_rows
):
    configure({BROADCAST_ROWS.name: broadcast_rows})
    clean = [(None, None), (None, prose(0)), (1, prose(1)), (1, prose(1))]
    docs = documents(
        spark,
        [
            *clean,
            (None, BENCHMARK_ITEMS[0]),
            (1, BENCHMARK_ITEMS[1]),
            (2, BENCHMARK_ITEMS[2]),
            (2, BENCHMARK_ITEMS[2]),
        ],
    )
    result = drop_contaminated(with_clashing_columns(docs), benchmark(spark))
    assert values(result, "doc_id", "text") == clean
    assert_clashing_columns_preserved(result)


def test_empty_inputs_have_no_contamination(spark):
    assert build_contamination_report(documents(spark, []), benchmark(spark)).isEmpty()
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_sample_corpus_contamination_matches_substring_search(spark):
    folder = data_folder("sf0.01")
    items = [
        normalize_text(row["text"]) for row in read_table_rows(folder, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_table_rows(folder, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        values(jobs.find_benchmark_leaks(spark, folder), "doc_id", "contaminated")
        == expected
    )
