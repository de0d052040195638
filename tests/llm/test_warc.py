"""Tests for WARC I/O: round trips across byte-range splits, payloads that resemble records, and corrupt records."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tapeyard.llm import jobs
from tapeyard.llm.warc import read_archives, write_archives
from tapeyard.plans import get_job_sql
from tapeyard.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_folder, values


def record(payload: bytes, extra: bytes = b"") -> bytes:
    """Build a WARC record as a third-party writer would."""
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%bcontent-length:%d\r\n\r\n%b\r\n\r\n"
        % (extra, len(payload), payload)
    )


def stored(content: bytes) -> bytes:
    """Wrap the content in an uncompressed gzip member so its bytes appear verbatim."""
    return gzip.compress(content, compresslevel=0)


def pages(spark, rows):
    return create_small_df(spark, rows, jobs.SCHEMAS["pages"])


@pytest.mark.parametrize("range_bytes", [37, 500, 1 << 20])
def test_records_nested_in_payloads_are_not_parsed(spark, tmp_path, range_bytes):
    # The last nested record ends exactly where its enclosing record does, so parsing from it reaches the next real one.
    nested = record(b"decoy")
    payloads = [
        nested * 20,
        b"",
        stored(nested) * 20,
        record(nested * 2),
        b"WARC/1.0\r\n" * 9,
        nested[:-4],
        b"last",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, payloads)))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(stored(record(payload)) for payload in payloads)
    )
    (tmp_path / "empty.warc").touch()
    actual = values(
        read_archives(spark, tmp_path, range_bytes), "path", "offset", "payload"
    )
    assert [bytes(payload) for _, _, payload in actual] == payloads * 2


def test_reads_folded_headers_and_whole_file_gzip(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record(b"a", b"Note: one\r\n\ttwo\r\n") + record(b"b"))
    )
    assert values(
        read_archives(spark, tmp_path), col("payload").cast("string"), "fields.note"
    ) == [("a", "one two"), ("b", None)]


@pytest.mark.parametrize("range_bytes", [50, 1 << 20])
def test_corrupt_record_raises_only_in_strict_mode(spark, tmp_path, range_bytes):
    # Simulate corruption by dropping the first byte of the second record.
    (tmp_path / "cut.warc").write_bytes(
        record(b"sound") + record(b"broken")[1:] + record(b"unreachable")
    )
    with pytest.raises(
        PythonException, match=f"no complete record at byte {len(record(b'sound'))}"
    ):
        read_archives(spark, tmp_path, range_bytes).collect()
    assert values(
        read_archives(spark, tmp_path, range_bytes, strict=False), "payload"
    ) == [(b"sound",)]


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_pages_round_trip(spark, tmp_path, gzip_level):
    texts = [*EDGE_CASE_TEXTS, record(b"decoy").decode() * 3, prose("long", 100_000)]
    rows = [
        (n, "http://example.com/a b\r\nWARC-Type: forged" if n else None, text)
        for n, text in enumerate(texts)
    ]
    write_archives(
        with_clashing_columns(pages(spark, rows)),
        tmp_path / "a b",
        gzip_level=gzip_level,
        file_bytes=600,
    )
    page_id = col("fields")["warc-page-id"].cast("long")
    actual = values(
        read_archives(spark, tmp_path / "a b", 100_000),
        page_id,
        "record_type",
        "target_uri",
        "payload",
    )
    expected_uris = ["about:blank"] + [
        "http://example.com/a%20b%0D%0AWARC-Type:%20forged"
    ] * len(texts)
    assert actual == [
        (n, "response", expected_uris[n], (text or "").encode())
        for n, text in enumerate(texts)
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), tmp_path / "a b")


def test_revisit_record_omits_payload_and_output_is_valid_gzip(spark, tmp_path):
    write_archives(
        pages(
            spark,
            [(2, "http://b.example", "x" * 100), (1, "http://a.example", "x" * 100)],
        ),
        tmp_path,
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(b"x" * 100)
        == content.count(b"WARC-Refers-To-Target-URI: http://a.example\r\n")
        == 1
    )


def test_duplicates_ties_and_null_ids_match_sql(spark, tmp_path):
    rows = [(n, "é" * 50) for n in [7, 7, None, *range(8, 2000), 9]] + [
        (1, "x" * 99),
        (2, "x" * 99),
        (3, None),
        (4, ""),
    ]
    folder = write_corpus(
        tmp_path,
        pages=[
            {"page_id": n, "url": f"http://example.com/{n}", "html": html}
            for n, html in rows
        ],
    )
    records_df = jobs.archive_pages(spark, folder)
    assert records_df.filter("refers_to = 7").count() == 1993
    assert_same_rows(
        records_df, run_corpus_sql(get_job_sql(jobs.archive_pages), folder)
    )


def test_sample_pages_match_sql(spark):
    folder = data_folder("sf0.01")
    assert_same_rows(
        jobs.archive_pages(spark, folder),
        run_corpus_sql(get_job_sql(jobs.archive_pages), folder),
    )
