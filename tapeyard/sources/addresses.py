"""Address stored rows by file ID and row index, so a scan can exclude them without a shuffle.

An address is valid until the row's partition is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

ROW_ADDRESS_COLUMNS = ["file_id", "row_index"]

# Number of 64-bit words in the deletion bitmap for one block of consecutive rows.
_WORDS_PER_BLOCK = 32
_BLOCK_INDEX_SQL = f"row_index DIV {64 * _WORDS_PER_BLOCK}"
_WORD_INDEX_SQL = f"int(row_index DIV 64 % {_WORDS_PER_BLOCK})"
_BIT_MASK_SQL = "shiftleft(1L, int(row_index % 64))"


def with_row_address(scan_df: DataFrame) -> DataFrame:
    """Add `ROW_ADDRESS_COLUMNS` to a DataFrame read directly from Parquet files."""
    if not scan_df.inputFiles():
        return scan_df.withColumns(
            dict.fromkeys(ROW_ADDRESS_COLUMNS, lit(None).cast("long"))
        )
    return scan_df.withColumns(
        dict(
            zip(
                ROW_ADDRESS_COLUMNS,
                [xxhash64("_metadata.file_path"), col("_metadata.row_index")],
            )
        )
    )


def drop_by_address(df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose address is not in `addresses_df`, without shuffling `df`.

    Broadcasts a bitmap with one bit per row of each affected block, regardless of how many rows are dropped.
    """
    words_sql = ", ".join(
        f"bit_or(IF(word = {word_index}, bit, 0L))"
        for word_index in range(_WORDS_PER_BLOCK)
    )
    bits_df = addresses_df.selectExpr(
        "file_id AS marked_file",
        f"{_BLOCK_INDEX_SQL} AS block",
        f"{_WORD_INDEX_SQL} AS word",
        f"{_BIT_MASK_SQL} AS bit",
    )
    bitmaps_df = bits_df.groupBy("marked_file", "block").agg(
        expr(f"array({words_sql}) AS words")
    )
    is_dropped = expr(
        f"file_id = marked_file AND {_BLOCK_INDEX_SQL} = block AND (words[{_WORD_INDEX_SQL}] & {_BIT_MASK_SQL}) != 0"
    )
    return df.join(broadcast(bitmaps_df), is_dropped, "left_anti")
