"""Tests for each pipeline stage on injected test cases, and for every job on empty tables."""

from __future__ import annotations

import re
from importlib import resources

import numpy as np
import pytest

import corpus_pipeline
from tapeyard.llm import jobs
from tapeyard.sources.files import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    reference_token_ids,
    prose,
    tokenizer_path,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_folder, values

BENCHMARK_ITEM = prose("item", 30)
# Synthetic address for testing.
EMAIL_ADDRESS = "kalo.mi@example.com"
INJECTED_TEXTS = {
    20: None,
    21: "",
    22: "12 34",
    23: prose(0, 200),
    24: prose(1, 200) + " Kalo.",
    25: f"{prose('leak')} {BENCHMARK_ITEM}",
    26: f"{prose('personal')} Dr. Quillington {EMAIL_ADDRESS}",
    27: prose("long", 20_000),
}


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, tmp_path):
    texts = {
        n: prose(n, 200, "aa" if n < 10 else "bb") for n in range(20)
    } | INJECTED_TEXTS
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": None if n > 19 else "aa" if n < 10 else "bb",
            "n_chars": len(text or ""),
        }
        for n, text in [*texts.items(), (5, texts[5])]
    ]
    folder = write_corpus(
        tmp_path, documents=rows, benchmark=[{"item_id": 0, "text": BENCHMARK_ITEM}]
    )
    docs = with_clashing_columns(jobs.read_table(spark, folder, "documents"))
    expected_ids = sorted([*texts, 5])
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[20, 21, 22], [5, 23, 24], [25], []]
    ):
        result = materialize(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert result.dtypes == docs.dtypes and values(result, "doc_id") == [
            (n,) for n in expected_ids
        ]
        docs = result

    assert_clashing_columns_preserved(docs)
    final_rows = values(docs, "doc_id", "text", "n_chars")
    assert [n for n, text, _ in final_rows if text != texts[n]] == [26]
    assert all(
        len(text) == n_chars and EMAIL_ADDRESS not in text
        for _, text, n_chars in final_rows
    )
    packed_df = corpus_pipeline.run(spark, folder)
    assert values(packed_df.groupBy("doc_id").sum("length"), "*") == [
        (n, len(reference_token_ids(text, 1))) for n, text, _ in final_rows
    ]
    assert_same_rows(packed_df, corpus_pipeline.pack(spark, docs, folder))


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.archive_pages,
        jobs.export_token_ids,
        jobs.find_benchmark_leaks,
        jobs.find_near_duplicates,
        jobs.pack_documents,
        jobs.predict_languages,
        jobs.predict_toxicity,
        jobs.pseudonymize_documents,
        jobs.rate_quality,
        jobs.remove_repeated_passages,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_padded_sequences(spark, tmp_path):
    folder = write_corpus(
        tmp_path, documents=[{"doc_id": 0, "text": prose(0), "lang": "aa"}]
    )
    corpus_pipeline.main([folder, f"{folder}/sequences"])
    (sequence,) = spark.read.parquet(f"{folder}/sequences").collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == reference_token_ids(
        prose(0), 1
    ) + [0] * (2048 - sequence.n_tokens)


def test_readme_example_runs(spark, tmp_path):
    readme = (resources.files("tapeyard.llm") / "README.md").read_text()
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    paths = {
        "corpus": data_folder("sf0.001"),
        "tokenizers": tokenizer_path().parent,
        "tokens": tmp_path,
    }
    patched_example = re.sub(
        r"/data/(\w+)", lambda match: str(paths[match[1]]), example
    )
    exec(
        patched_example.replace("build_session()", "spark"),
        namespace := {"spark": spark},
    )
    assert (
        namespace["read_token_files"](spark, tmp_path).count()
        == namespace["docs"].count()
        > 0
    )
