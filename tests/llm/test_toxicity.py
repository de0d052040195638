"""Tests for toxicity scoring: maximal segments, Gumbel and logistic parameter recovery, and held-out accuracy."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeyard.llm import jobs
from tapeyard.llm.calibration import fit_gumbel, fit_logistic
from tapeyard.llm.toxicity import ToxicityModel, find_maximal_segments, score_toxicity
from tapeyard.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_folder, values

# Synthetic insults for testing.
INSULTS = ["grubwit", "grubnose", "grubling", "snarf", "blugh"]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def fit(spark, texts, labels, **options) -> ToxicityModel:
    return ToxicityModel.fit(
        documents(spark, texts),
        create_small_df(spark, labels, "doc_id long, toxic int"),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where a third of the examples duplicate one toxic text, whose benign words must stay non-toxic."""
    texts = [
        *map(insulting, range(60)),
        *map(prose, range(60, 400)),
        *[insulting(0)] * 200,
        None,
    ]
    labels = [(n, int(not 60 <= n < 400)) for n in range(len(texts))]
    return fit(spark, texts, [*labels, (0, 0), (None, 1), (70, None), (9999, 1)])


def reference_segments(scores: list[int], begin: int, end: int) -> list[tuple]:
    """Find the highest-scoring positive segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (start, stop, sum(scores[start:stop]))
        for start in range(begin, end)
        for stop in range(start + 1, end + 1)
    ]
    best = max(spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0))
    if best[2] <= 0:
        return []
    return [
        *reference_segments(scores, begin, best[0]),
        best,
        *reference_segments(scores, best[1], end),
    ]


@settings(max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == reference_segments(
        scores, 0, len(scores)
    )


def test_gumbel_and_logistic_fits_recover_known_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(10, 1000, 50_000)
    maxima = (np.log(0.01 * sizes) + rng.gumbel(size=len(sizes))) / 1.5
    assert fit_gumbel(sizes, np.where(maxima < 1, 0, maxima), floor=1) == pytest.approx(
        (0.01, 1.5), rel=0.05
    )
    inputs = rng.uniform(0, 4, 50_000)
    labels = rng.random(len(inputs)) < 1 / (1 + np.exp(5 - 2 * inputs))
    assert fit_logistic(inputs, labels) == pytest.approx((-5, 2), rel=0.05)
    assert fit_logistic(inputs, ~labels)[1] == 0


def test_locates_toxic_passages_at_both_ends_of_long_text(spark, model):
    text = f"Snarf, BLUGH grubwit! {prose('long', 200_000)} (grubling) so snarf blugh"
    (scored,) = score_toxicity(documents(spark, [text]), model).collect()
    assert scored.score > 0.5
    assert [(passage.first_word, passage.n_words) for passage in scored.passages] == [
        (0, 3),
        (200_003, 4),
    ]


def test_model_generalizes_by_stem_and_ignores_duplicate_examples(spark, model):
    texts = [f"{prose('a')} grubface grubby grubs {prose('b')}", prose(0)]
    (_, toxic_stem_score), (_, benign_score) = values(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )
    assert toxic_stem_score > 0.5 > benign_score


def test_edge_case_and_duplicate_rows_get_minimum_score(spark, model):
    scored_df = score_toxicity(
        with_clashing_columns(
            documents(spark, [*EDGE_CASE_TEXTS, (None, ""), (None, "")])
        ),
        model,
    )
    actual = values(scored_df, "score", "passages")
    assert actual == [(pytest.approx(1 / (1 + np.exp(-model.intercept))), [])] * (
        len(EDGE_CASE_TEXTS) + 2
    )
    assert actual[0][0] < 0.1
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "one class"]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    texts = [insulting(0), prose(1)]
    ((score,),) = set(
        values(
            score_toxicity(documents(spark, texts), fit(spark, texts, labels)), "score"
        )
    )
    assert 0 < score < 0.5


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    folder = data_folder("sf0.01")
    scored = jobs.predict_toxicity(spark, folder).drop("passages").toArrow()
    labels = read_table_rows(folder, "labels")
    held_out = {
        row["doc_id"]: row["predicted"] for row in scored.to_pylist() if row["held_out"]
    }
    y_true, y_pred = np.array(
        [
            (row["toxic"], held_out[row["doc_id"]])
            for row in labels
            if row["doc_id"] in held_out
        ]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.75
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    flipped_folder = write_corpus(
        tmp_path,
        documents=read_table_rows(folder, "documents")[::-1],
        labels=flipped_labels,
    )
    assert_same_rows(
        jobs.predict_toxicity(spark, flipped_folder).drop("passages"), scored
    )
