"""Tests for near-duplicate detection: groups against a brute-force reference, and scaling on large groups."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tapeyard.llm import jobs, near_duplicates
from tapeyard.llm.corpus import BROADCAST_ROWS
from tapeyard.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tapeyard.plans import get_job_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    run_corpus_sql,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder, values


def brute_force_duplicate_groups(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    shingles = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingles.append(
            {
                tuple(words[n : n + shingle_size])
                for n in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            groups[i] != groups[j]
            and 100 * len(shingles[i] & shingles[j])
            >= 80 * len(shingles[i] | shingles[j])
            > 0
        ):
            target_group, source_group = sorted([groups[i], groups[j]])
            groups = [
                target_group if group == source_group else group for group in groups
            ]
    return [(n, len(shingles[n]), groups[n], groups[n] == n) for n in range(len(texts))]


def mutate_text(text: str, num_changes: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def numbered(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, (4000, 4), np.uint64)
    left_signatures, right_signatures = (
        config.signatures(hashes[:, n : n + 3].ravel(), 3 * np.arange(len(hashes)))
        for n in (0, 1)
    )
    estimates = (left_signatures == right_signatures).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.25 / len(left_signatures)


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    texts = [
        numbered(0, 10),
        numbered(1, 11),
        numbered(20, 29),
        numbered(21, 30),
        "One",
        " ONE\n",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    actual = values(
        group_near_duplicates(
            with_clashing_columns(documents(spark, texts)), SimilarityConfig(2)
        ),
        "*",
    )
    assert [group for _, _, group, _ in actual[:8]] == [0, 0, 2, 3, 4, 4, 6, 7]
    assert actual == brute_force_duplicate_groups(texts, 2)


@pytest.mark.parametrize("size, broadcast_rows", [(2, 0), (5, 10**6)])
def test_transitive_chains_and_clusters_match_brute_force(
    spark, configure, size, broadcast_rows
):
    configure({BROADCAST_ROWS.name: broadcast_rows})
    rng = random.Random(size)
    texts = [prose(n, 50 * size) for n in range(3)]
    for _ in range(200):
        texts.append(mutate_text(rng.choice(texts), rng.randrange(8), rng))
    texts += [numbered(7 * n, 7 * n + 100) for n in range(25)] + [
        numbered(1000, 1010 + 9 * n) for n in range(12)
    ]
    texts += [long_text := prose("long", 30_000), mutate_text(long_text, 9, rng)]
    rng.shuffle(texts)
    assert values(
        group_near_duplicates(documents(spark, texts), SimilarityConfig(size)), "*"
    ) == brute_force_duplicate_groups(texts, size)


def test_comparison_count_is_linear_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_confirm = near_duplicates._confirmed
    rng = random.Random(0)

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirm_spy)
    cluster_texts = [
        mutate_text(prose("crowd", 100), 3 if n % 5 else 9, rng) for n in range(1500)
    ] + [prose("crowd", 100)] * 500
    shared_passage_texts = [
        f"{prose('passage', 90)} {prose(n, 18)}" for n in range(1000)
    ]
    groups_df = group_near_duplicates(
        documents(spark, cluster_texts + shared_passage_texts), SimilarityConfig(2)
    )
    assert (
        groups_df.filter("component_id = 1").count() == 1700
        and groups_df.filter("kept").count() == 1301
    )
    assert sum(pair_counts) < 5 * len(cluster_texts + shared_passage_texts)


def test_deduplication_keeps_one_row_per_group(spark):
    near_duplicate = mutate_text(prose(1, 200), 1, random.Random(0))
    expected = [
        (None, prose(1, 200)),
        (1, prose(1, 200)),
        (3, None),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(
            documents(
                spark,
                [
                    (2, near_duplicate),
                    (2, near_duplicate),
                    *expected,
                    expected[1],
                    expected[2],
                ],
            )
        )
    )
    assert values(deduplicated_df, "doc_id", "text") == expected
    assert_clashing_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_sql(spark):
    folder = data_folder("sf0.01")
    job = jobs.find_near_duplicates
    assert_same_rows(job(spark, folder), run_corpus_sql(get_job_sql(job), folder))
