"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tapeyard.llm.jobs import SCHEMAS, TOKENIZER_FILE
from tapeyard.session import create_small_df
from tests.support import create_arrow_table

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to va ze".split(),
    "bb": "sch ung ber ein ach keit ver ich ö tz".split(),
    "cc": "да но ми ру ле ва ти ко зу ша".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 ?!",
    "x",
    "a\x00b\x1cc\xa0d e",
    "İstanbul é 😀 豆粕 ΟΔΟΣ",
    "<|endoftext|>",
]
# Names that collide with the operators' temporary and output columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row",
    "rest",
    "key",
    "id",
    "Score",
    "kept",
    "order",
    "places",
    "names",
    "c0",
    "odd.`name",
]


def prose(seed: object, words: int = 60, language: str = "aa") -> str:
    """Generate deterministic synthetic text in six-word sentences."""
    rng = random.Random(f"{language} {seed}")
    word_list = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(words)
    ]
    return " ".join(
        " ".join(word_list[start : start + 6]).capitalize() + "."
        for start in range(0, words, 6)
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` pairs or plain texts, which use their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_small_df(spark, pairs, "doc_id long, text string")


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(lit(name).alias(name) for name in CLASHING_COLUMNS), "*")


def assert_clashing_columns_preserved(result: DataFrame) -> None:
    assert result.columns[: len(CLASHING_COLUMNS)] == CLASHING_COLUMNS
    assert {row[: len(CLASHING_COLUMNS)] for row in result.collect()} == {
        tuple(CLASHING_COLUMNS)
    }


def tokenizer_path(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    text: str | None, eos_id: int, name: str = TOKENIZER_FILE
) -> list[int]:
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(name)))


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def run_corpus_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(folder, name)}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
