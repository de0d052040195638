"""Tests for language identification: code lengths against a reference implementation, and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tapeyard.llm import jobs, language
from tapeyard.llm.language import (
    LanguageModel,
    identify_languages,
    filter_known_languages,
)
from tapeyard.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_folder, values

EXAMPLES = [(n, prose(n, 80, lang), lang) for n in range(8) for lang in SYLLABLES]


def fit(spark, rows, **options) -> LanguageModel:
    return LanguageModel.fit(
        create_small_df(spark, rows, "doc_id long, text string, lang string"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        EXAMPLES
        + EXAMPLES[:1] * 50
        + [(None, None, "dd"), (1, "", "ee"), (2, "unlabelled", None)],
    )


def reference_code_length(examples: list[str], text: str, order: int) -> float:
    def iter_context_byte_pairs(line: str):
        padded = b"\xff" * order + line.encode()
        return (
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        )

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for example in examples for pair in iter_context_byte_pairs(example)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in iter_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_regardless_of_batch_size(model, monkeypatch):
    texts = [prose("new", 30, lang) for lang in SYLLABLES] + EDGE_CASE_TEXTS[1:]
    examples = {
        lang: [text for _, text, label in EXAMPLES if label == lang]
        for lang in SYLLABLES
    }
    expected = [
        [
            reference_code_length(examples[lang], text, model.order)
            for lang in model.trees
        ]
        for text in texts
    ]
    baseline = model.code_lengths(pa.array(texts))
    assert baseline == pytest.approx(np.array(expected), abs=1e-4)
    monkeypatch.setattr(language, "BATCH_BYTES", 13)
    assert (model.code_lengths(pa.array(texts)) == baseline).all()


@pytest.mark.parametrize("context", [b"kalo", b"zzka", b"????", b"\xff" * 4])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(-model.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_duplicate_and_long_texts(spark, model):
    mixed_text = prose(1, 30_000, "aa") + " " + prose(2, 300_000, "cc")
    rows = [
        *EDGE_CASE_TEXTS[:4],
        mixed_text,
        (5, prose(3, 9, "bb")),
        (5, prose(3, 9, "bb")),
        (None, prose(4, 9, "aa")),
    ]
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    )
    actual = values(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in actual] == [
        "aa",
        "und",
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "bb",
    ]
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1 for _, lang, score in actual
    )


def test_breaks_ties_alphabetically_and_handles_empty_inputs(spark):
    tied_model = fit(spark, [(1, "same", "zz"), (2, "same", "yy")])
    assert values(
        identify_languages(documents(spark, ["same"]), tied_model), "lang_pred", "score"
    ) == [("yy", 0.5)]
    assert values(
        identify_languages(documents(spark, ["same"]), fit(spark, [])),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), tied_model).isEmpty()


def test_sampling_limits_model_size_and_keeps_every_language(spark):
    small_model = fit(
        spark,
        [(n, prose(n), "aa") for n in range(300)] + [(0, prose(0, 900, "bb"), "bb")],
        sample_bytes=4000,
    )
    assert (
        list(small_model.trees) == ["aa", "bb"]
        and len(small_model.trees["aa"].depths[-1].grams) <= 2000
    )


def test_filter_drops_unknown_languages_and_texts_without_letters(spark, model):
    docs = with_clashing_columns(
        documents(spark, [prose("new"), "豆粕の先物は昨日上がった", "1234", None])
    )
    filtered_df = filter_known_languages(docs, model)
    assert values(filtered_df, "doc_id", "text") == [(0, prose("new"))]
    assert_clashing_columns_preserved(filtered_df)


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    rows = read_table_rows(data_folder("sf0.01"), "documents")
    predictions = jobs.predict_languages(spark, data_folder("sf0.01")).toArrow()
    held_out = {
        row["doc_id"]: row["lang_pred"]
        for row in predictions.to_pylist()
        if row["held_out"]
    }
    assert (
        np.mean(
            [
                held_out[row["doc_id"]] == row["lang"]
                for row in rows
                if row["doc_id"] in held_out
            ]
        )
        > 0.98
    )
    mislabelled = [
        row | {"lang": "xx"} if row["doc_id"] in held_out else row
        for row in reversed(rows)
    ]
    assert_same_rows(
        jobs.predict_languages(spark, write_corpus(tmp_path, documents=mislabelled)),
        predictions,
    )
