"""From raw documents to packed training sequences. This file belongs to the subpackage `tapeyard.llm`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the corpus tables, and works on all of `docs`. All
but the last return the columns that they were given, whatever their names. An empty table passes through.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tapeyard import build_session
from tapeyard.llm.corpus import transform_preserving_columns
from tapeyard.llm.decontamination import drop_contaminated
from tapeyard.llm.jobs import (
    SEQUENCE_TOKENS,
    read_table,
    get_surrogate_key,
    build_training_chunks,
)
from tapeyard.llm.language import LanguageModel, filter_known_languages
from tapeyard.llm.near_duplicates import drop_near_duplicates
from tapeyard.llm.packing import assemble_sequences, pack_chunks
from tapeyard.llm.surrogates import replace_entities
from tapeyard.sources.files import create_scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the `lang` labels and drop documents that clearly match none of those languages.

    Null texts and texts with no letters are dropped. A null `lang` does not exclude a row unless all labels are null.
    """
    return filter_known_languages(docs, LanguageModel.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each cluster that shares 80% of its five-word shingles.

    Duplicate rows are reduced to one. Rows with a null id and distinct documents with no words are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the benchmark in `sf_dir`. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`. All rows are kept, and null texts stay null."""
    masked_df = transform_preserving_columns(
        docs, lambda df: replace_entities(df, get_surrogate_key(df))
    )
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ids and pack them into sequences. Null text is treated as empty."""
    return pack_chunks(build_training_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        docs = (output_dir / "rows").hold(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = output_dir
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Convert a corpus into padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    options = parser.parse_args(arguments)
    packed_df = run(SparkSession.getActiveSession() or build_session(), options.corpus)
    assemble_sequences(packed_df, SEQUENCE_TOKENS).write.parquet(options.output)


if __name__ == "__main__":
    main()
