"""Write web pages as WARC archives, and read archives of any size in parallel without an index.

A task that starts in the middle of a file cannot know whether a magic number begins a record or lies inside a
payload, such as a nested archive. So each task reports every candidate in its byte range with the offset of
its successor, and the real records are those reachable from offset 0. Reachability is computed by pointer
jumping: locally within each range, and with joins across ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sequence,
    sha2,
    when,
    xxhash64,
)

from tapeyard.llm import warc_records
from tapeyard.llm.tasks import (
    BATCH_BYTES,
    ColumnBatch,
    create_file,
    map_batches,
    open_file,
)
from tapeyard.session import get_shuffle_partitions
from tapeyard.sources.files import Folder, materialize, staged

_RANGE_SCHEMA = "path string, size long, begin long, end long"
_CANDIDATE_SCHEMA = "offsets array<long>, successors array<long>, exits array<long>"
_RECORD_SCHEMA = "path string, offset long, fields map<string, string>, payload binary"


class CorruptArchiveError(ValueError):
    """Raised when the record chain breaks before the end of a file."""


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 3,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to the new or empty directory `path`.

    The payload is the UTF-8 HTML, or empty if that is null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the lowest `page_id` gets a response record and the others get revisit records. Rows tied for
    the lowest id, and rows with a null id, are responses. Duplicate rows produce identical records, and a null
    URL is written as `about:blank`. Ids are stored in the `WARC-Page-ID` and `WARC-Refers-To-Page-ID` headers.

    Set `gzip_level=None` to disable compression. Files roll over after the record that reaches `file_bytes`.
    """
    folder = Folder(pages.sparkSession, str(path)).create()
    if folder.has("*"):
        raise FileExistsError(f"{path} is not empty")
    with_metadata = _with_record_metadata(pages)
    dedup_candidates = with_metadata.filter(
        (length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
    )
    digest_groups = dedup_candidates.groupBy("digest").agg(
        expr("min(struct(page_id, id, uri)) AS original"), count("*").alias("n")
    )
    with staged(digest_groups.filter("n > 1").drop("n")) as originals:
        records = with_metadata.join(originals, "digest", "left").sortWithinPartitions(
            "page_id", "id"
        )
        write = partial(_write_partition, folder.location, gzip_level, file_bytes)
        map_batches(
            records.select(_record(captured_at).alias("record")), write, "file string"
        ).count()
    folder.write_file("_SUCCESS", b"")


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files at `path`, split into ranges of `range_bytes`.

    Returns `path`, `offset`, `record_type`, `record_id`, `refers_to`, `target_uri`, all header `fields` keyed by
    lowercase name, and `payload`: the body of an HTTP message, or else the whole block. A broken record chain
    fails the job; with `strict=False`, the file's records before the break are returned instead.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(str(path))
    )
    files = listing.selectExpr("path", "length AS size").filter("size > 0")
    ranges = files.withColumn(
        "begin", explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    )
    ranges = ranges.withColumn("end", least(col("begin") + range_bytes, "size"))

    def repartition_ranges(df: DataFrame) -> DataFrame:
        return df.repartition(get_shuffle_partitions(spark), xxhash64("path", "begin"))

    scanned_ranges = materialize(
        map_batches(
            repartition_ranges(ranges),
            _scan_ranges,
            f"{_RANGE_SCHEMA}, {_CANDIDATE_SCHEMA}",
        )
    )
    max_hops = (scanned_ranges.agg(F.max("begin")).first()[0] or 0) // range_bytes
    entries = _find_entry_offsets(scanned_ranges, max_hops).withColumn(
        "begin", col("entry") - col("entry") % range_bytes
    )
    records = map_batches(
        repartition_ranges(scanned_ranges.join(entries, ["path", "begin"])),
        partial(_read_ranges, strict),
        _RECORD_SCHEMA,
    )
    column_to_field = {
        "record_type": "type",
        "record_id": "record-id",
        "refers_to": "refers-to",
        "target_uri": "target-uri",
    }
    header_columns = (
        col("fields")[f"warc-{field}"].alias(name)
        for name, field in column_to_field.items()
    )
    return records.select("path", "offset", *header_columns, "fields", "payload")


def _with_record_metadata(pages: DataFrame) -> DataFrame:
    uri = coalesce(col("url").cast("string"), lit("about:blank"))
    for whitespace in " \t\r\n":
        uri = replace(uri, lit(whitespace), lit(f"%{ord(whitespace):02X}"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    normalized = pages.select(
        col("page_id").cast("long"), uri.alias("uri"), payload.alias("payload")
    )
    record_hash = md5(concat_ws(" ", "page_id", "uri", "digest"))
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return normalized.withColumn("digest", sha2("payload", 256)).withColumn("id", uuid)


def _record(captured_at: datetime) -> Column:
    def format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
        """Serialize a header block, omitting fields with null values."""
        lines = (
            concat(lit(f"{name}: "), lit(value).cast("string"))
            for name, value in fields.items()
        )
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")

    is_revisit = col("page_id") > col("original.page_id")
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": col("uri"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": when(is_revisit, col("original.id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Page-ID": when(is_revisit, col("original.page_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        format_header("WARC/1.1", fields), http_header, body, lit(b"\r\n\r\n")
    )


def _write_partition(
    folder: str,
    gzip_level: int | None,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Write one partition's WARC files. The input is sorted, so task retries produce the same names and contents."""
    records = (record.as_py() for batch in batches for record in batch["record"])
    for file_index, first_record in enumerate(records):
        filename = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc{'' if gzip_level is None else '.gz'}"
        with create_file(folder, filename) as stream:
            bytes_written = 0
            for record in chain([first_record], records):
                bytes_written += stream.write(
                    record
                    if gzip_level is None
                    else warc_records.gzip_member(record, gzip_level)
                )
                if bytes_written >= file_bytes:
                    break
        yield {"file": [filename]}


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Yield each range with its candidate offsets, their successors, and the `exits` where chains leave it or break."""
    for byte_range in _iter_rows(batches):
        with open_file(byte_range["path"]) as stream:
            candidates = warc_records.find_candidate_records(
                stream,
                byte_range["begin"],
                byte_range["end"],
                byte_range["size"],
                _is_gzipped(byte_range),
            )
            offsets, successors = np.array(list(candidates), np.int64).reshape(-1, 2).T
        tail_indices, _ = _follow_chains(
            offsets, successors, np.zeros(len(offsets), bool)
        )
        scanned_range = byte_range | {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_indices],
        }
        yield {name: [value] for name, value in scanned_range.items()}


def _find_entry_offsets(scanned_ranges: DataFrame, max_hops: int) -> DataFrame:
    """Find where the chain from offset 0 enters each range of a file. Each iteration doubles the jump length."""
    reachable = scanned_ranges.filter("begin = 0").selectExpr("path", "begin AS entry")
    edges = scanned_ranges.selectExpr(
        "path", "end", "size", "inline(arrays_zip(offsets, exits)) AS (entry, target)"
    )
    edges = edges.filter("target >= end AND target < size").select(
        "path", "entry", "target"
    )
    candidate_entries = (
        edges.selectExpr("path", "target AS entry").union(reachable).distinct()
    )
    jumps = edges.join(candidate_entries, ["path", "entry"], "left_semi")
    for _ in range(max_hops.bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(
                reachable.join(jumps, ["path", "entry"]).select("path", "target")
            )
        )
        jump_pairs = jumps.toDF("path", "entry", "middle").join(
            jumps.toDF("path", "middle", "target"), ["path", "middle"]
        )
        jumps = jump_pairs.select("path", "entry", "target")
    return reachable


def _read_ranges(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for byte_range in _iter_rows(batches):
        offsets = np.array(byte_range["offsets"], np.int64)
        successors = np.array(byte_range["successors"], np.int64)
        _, reachable = _follow_chains(
            offsets, successors, offsets == byte_range["entry"]
        )
        if (
            strict
            and (chain_end := successors[reachable].max(initial=byte_range["entry"]))
            < byte_range["end"]
        ):
            raise CorruptArchiveError(
                f"{byte_range['path']} has no complete record at byte {chain_end}"
            )
        records, buffered_bytes = [], 0
        with open_file(byte_range["path"]) as stream:
            for offset in (record_offsets := offsets[reachable].tolist()):
                for fields, payload in warc_records.read_records(
                    stream, offset, _is_gzipped(byte_range)
                ):
                    records.append((byte_range["path"], offset, fields, payload))
                    buffered_bytes += len(payload)
                if buffered_bytes >= BATCH_BYTES or offset == record_offsets[-1]:
                    yield dict(
                        zip(("path", "offset", "fields", "payload"), zip(*records))
                    )
                    records, buffered_bytes = [], 0


def _follow_chains(
    offsets: np.ndarray, successors: np.ndarray, reachable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's chain tail index within a range, and the `reachable` mask propagated along the chains."""
    successor_indices = np.minimum(
        np.searchsorted(offsets, successors), len(offsets) - 1
    )
    pointers = np.where(
        offsets[successor_indices] == successors,
        successor_indices,
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return pointers, reachable


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def _is_gzipped(byte_range: dict) -> bool:
    return byte_range["path"].endswith(".gz")
