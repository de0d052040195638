"""Tests for quality heuristics against hand-computed values and SQL, and the likelihood ratio on junk they miss."""

from __future__ import annotations

from importlib import resources

import numpy as np
import pytest

from tapeyard.llm import jobs
from tapeyard.llm.quality import QualityModel, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_folder, values

MEASURES_SQL = (resources.files("tapeyard.llm") / "quality_measures.sql").read_text()
NEUTRAL_MODEL = QualityModel(np.zeros(8, np.int64))


def numbered(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


def test_measures_match_hand_computed_values(spark):
    texts = [
        "é😀 a|b\n\né😀 a|b\n \n \né😀 a|b ",
        "x " * 9,
        f"{numbered(0, 8)} <> {numbered(0, 8)}",
        None,
    ]
    scored_df = score_quality(
        with_clashing_columns(documents(spark, texts)), NEUTRAL_MODEL
    )
    assert values(
        scored_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ) == [
        (0, 6, 15, 3, 1, 0),
        (1, 9, 9, 0, 0, 9),
        (2, 17, 34, 2, 0, 16),
        (3, 0, 0, 0, 0, 0),
    ]


def test_heuristics_handle_threshold_boundaries_and_duplicate_rows(spark):
    def make_text_with_18_repeated_words(total_words: int) -> str:
        return f"{numbered(0, 9)} {numbered(100, total_words - 18)} {numbered(0, 9)}"

    rows = [
        numbered(0, 19),
        numbered(0, 20),
        make_text_with_18_repeated_words(59),
        make_text_with_18_repeated_words(60),
        *[(None, numbered(0, 20))] * 2,
    ]
    actual = values(
        score_quality(documents(spark, rows), NEUTRAL_MODEL, min_log_ratio=0),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert actual == [(None, False, True)] * 2 + [
        (0, True, False),
        (1, False, True),
        (2, True, False),
        (3, False, True),
    ]


def test_model_separates_unseen_clean_text_from_junk_that_passes_heuristics(spark):
    noise_fns = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} " * 4,
    ]
    junk = [
        " ".join(map(noise_fns[n % 3], prose(f"junk {n}").split())) for n in range(30)
    ]
    corpus = documents(spark, [*map(prose, range(170)), *junk])
    scored_df = score_quality(
        corpus, QualityModel.fit(corpus.filter("doc_id < 50"), corpus)
    )
    assert values(scored_df, "doc_id", "base_failed", "kept") == [
        (n, False, n < 170) for n in range(200)
    ]


def test_log_ratio_matches_smoothed_multinomials(spark):
    model = QualityModel.fit(
        documents(spark, ["a"] * 3 + ["b"]),
        documents(spark, ["a"] * 4 + ["b"] * 4),
        smoothing=1,
    )
    ratios = values(
        score_quality(documents(spark, ["a", "b", "c", ""]), model),
        "doc_id",
        "log_ratio",
    )
    # Each word has four n-grams. The two word-shape n-grams are identical for all three words.
    assert [ratio for _, ratio in ratios] == pytest.approx(
        [np.log(4 / 3) / 2, np.log(2 / 3) / 2, 0, 0], abs=1e-5
    )


def test_empty_inputs_produce_neutral_model_and_no_rows(spark):
    non_empty_df = documents(spark, [prose(0)])
    empty_df = documents(spark, [])
    assert (
        not QualityModel.fit(empty_df, non_empty_df).weights.any()
        and not QualityModel.fit(non_empty_df, empty_df).weights.any()
    )
    assert score_quality(empty_df, NEUTRAL_MODEL).isEmpty()


def test_edge_case_and_long_texts_match_sql(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a\r\na\na\r\n", prose(0, 30_000) + "\n" + prose(0, 60)]
    folder = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    assert_same_rows(
        jobs.rate_quality(spark, folder).drop("kept", "log_ratio"),
        run_corpus_sql(MEASURES_SQL, folder),
    )


def test_sample_corpus_matches_sql_and_labels(spark):
    folder = data_folder("sf0.01")
    scored = jobs.rate_quality(spark, folder).toArrow()
    assert_same_rows(
        scored.drop_columns(["kept", "log_ratio"]), run_corpus_sql(MEASURES_SQL, folder)
    )
    predictions = {
        row["doc_id"]: row["kept"]
        for row in scored.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row for row in read_table_rows(folder, "labels") if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels]) > 0.99
    )
