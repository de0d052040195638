"""End-to-end jobs over a corpus folder containing a `<table>.parquet` for each table in `SCHEMAS`.

Each job takes `(spark, folder)`, applies one operator to a whole table and returns results for every record.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, crc32, sha2, substring

from tapeyard.llm.corpus import broadcast_if_small
from tapeyard.llm.decontamination import build_contamination_report
from tapeyard.llm.language import LanguageModel, identify_languages
from tapeyard.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tapeyard.llm.packing import tokenize_and_chunk, pack_chunks
from tapeyard.llm.quality import QualityModel, score_quality
from tapeyard.llm.sentence_spans import remove_repeated_spans
from tapeyard.llm.surrogates import replace_entities
from tapeyard.llm.token_files import read_token_files, write_token_files
from tapeyard.llm.tokens import TextEncoder
from tapeyard.llm.toxicity import ToxicityModel, score_toxicity
from tapeyard.llm.warc import read_archives, write_archives
from tapeyard.operators.keyed import lookup_join
from tapeyard.sources.files import materialize, create_scratch_folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
# Spark redacts config values from its logs when the key contains "secret".
SECRET_SETTING = "spark.tapeyard.llm.surrogateSecret"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% holdout split, whose labels are never used for training.

    The flag is null when `doc_id` is null, so those rows belong to neither split.
    """
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def get_surrogate_key(docs: DataFrame) -> str:
    """Return the pseudonymization secret configured in `SECRET_SETTING`.

    Falls back to a digest of all texts, which can only be computed with access to the originals.
    """
    if configured_secret := docs.sparkSession.conf.get(SECRET_SETTING, None):
        return configured_secret
    digests = docs.select(sha2("text", 256).alias("digest"))
    sums = (
        F.sum(conv(substring("digest", start, 16), 16, 10).cast("decimal(38)"))
        for start in (1, 17, 33, 49)
    )
    return " ".join(map(str, digests.agg(*sums).first()))


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_entities(docs, get_surrogate_key(docs))


def archive_pages(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives at `root`, then read them back and return each page's record metadata.

    Revisit records take their payload size and digest from the response record they refer to.
    """
    root = root or create_scratch_folder(spark, "archives").path
    write_archives(read_table(spark, folder, "pages"), root)
    records = materialize(
        read_archives(spark, root).selectExpr(
            "bigint(fields['warc-page-id']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "coalesce(refers_to, record_id) AS response",
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "response", "page_id AS refers_to", "payload_bytes", "payload_digest"
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = lookup_join(revisits, originals, ["response"], "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response"
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(
        docs, LanguageModel.fit(docs.filter(~is_held_out())), ["doc_id", is_held_out()]
    )


def pack_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = build_training_chunks(read_table(spark, folder, "documents"), tokenizers)
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def build_training_chunks(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize `docs` with EOS id 1 and return chunks that fit a sequence, with their token ids and checksums."""
    chunks = tokenize_and_chunk(
        docs, _load_encoder(docs.sparkSession, tokenizers, end_id=1), SEQUENCE_TOKENS
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def predict_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity and toxic passages with a model trained without the holdout labels."""
    docs = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    scored = score_toxicity(docs, model, carry=["doc_id", is_held_out()])
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "evidence",
        "passages",
    )


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality metrics and a prediction for each document.

    The reference set consists of documents labelled high quality, excluding the holdout split.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    reference_ids = (
        read_table(spark, folder, "labels")
        .filter((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )
    return score_quality(
        docs,
        QualityModel.fit(
            docs.join(broadcast_if_small(reference_ids), "doc_id", "left_semi"), docs
        ),
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report which benchmark items appear in each document."""
    return build_contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def export_token_ids(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to token files at `root` with EOS id 2, then read them back and list their contents."""
    root = root or create_scratch_folder(spark, "tokens").path
    write_token_files(
        read_table(spark, folder, "documents"),
        _load_encoder(spark, tokenizers, end_id=2),
        root,
    )
    return read_token_files(spark, root).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence of each."""
    return remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _load_encoder(
    spark: SparkSession, tokenizers: str | None, end_id: int
) -> TextEncoder:
    """Load `TOKENIZER_FILE` from the `tokenizers` folder, defaulting to the `TOKENIZER_DIR` environment variable."""
    path = Path(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return TextEncoder.load(spark, path, end_id, by_word=True)
