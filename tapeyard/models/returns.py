"""Daily return vectors per instrument and their dominant common factor."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count_if,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tapeyard.functions.prices import log_ratio
from tapeyard.models.kernels import matrix_to_list_array, to_matrix
from tapeyard.operators.daily import compute_daily_moves
from tapeyard.records import INSTRUMENT_KEY
from tapeyard.session import create_small_df
from tapeyard.sources.files import materialize

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-10


def compute_log_returns(bars: DataFrame) -> DataFrame:
    """Compute each instrument's `log_return` per `trading_day`, relative to the previous regular daily close."""
    log_return = log_ratio("close_price", "previous_close")
    return compute_daily_moves(bars).select(
        *INSTRUMENT_KEY, "trading_day", log_return.alias("log_return")
    )


@dataclass(frozen=True)
class ReturnVectors:
    """A set of `count` instruments, each with a hashed `id`, a `return_count` and a unit `vector` over `days`."""

    rows: DataFrame
    days: list[date]
    count: int

    @classmethod
    def of(cls, bars: DataFrame, min_returns: int = 30) -> ReturnVectors:
        """Build vectors for instruments with at least `min_returns` returns, not all zero. Missing days are 0."""
        histories = (
            compute_log_returns(bars)
            .groupBy(INSTRUMENT_KEY)
            .agg(
                F.count("*").alias("return_count"),
                F.max(F.abs("log_return")).alias("largest"),
                collect_list(struct("trading_day", "log_return")).alias("returns"),
            )
        )
        eligible = histories.filter(f"return_count >= {min_returns} AND largest > 0")
        eligible = materialize(eligible.withColumn("id", xxhash64(*INSTRUMENT_KEY)))
        exploded_days = eligible.select(posexplode("returns.trading_day"))
        days, count = exploded_days.agg(
            sort_array(collect_set("col")), count_if(col("pos") == 0)
        ).first()
        date_index = np.array(days, "datetime64[D]")

        @arrow_udf("array<double>")
        def to_unit_vector(trading_days: pa.Array, returns: pa.Array) -> pa.Array:
            dense = np.zeros((len(returns), len(date_index)))
            columns = np.searchsorted(
                date_index, trading_days.flatten().to_numpy(zero_copy_only=False)
            )
            dense[returns.value_parent_indices().to_numpy(), columns] = (
                returns.flatten().to_numpy()
            )
            return matrix_to_list_array(
                dense / np.linalg.norm(dense, axis=1, keepdims=True)
            )

        vector = to_unit_vector("returns.trading_day", "returns.log_return").alias(
            "vector"
        )
        return cls(
            eligible.select("id", *INSTRUMENT_KEY, "return_count", vector), days, count
        )


@dataclass(frozen=True)
class MarketFactor:
    """The first uncentred principal component of the return vectors over `days`, and its explained variance ratio."""

    days: list[date]
    values: np.ndarray
    explained_share: float

    @classmethod
    def fit(cls, vectors: ReturnVectors, width: int = 512) -> MarketFactor:
        """Fit by subspace iteration, with one Spark pass per iteration.

        Only a days-by-`width` matrix is collected to the driver. With at most `width` days the subspace is the
        full space, so the first iteration is exact.
        """
        if not vectors.count:
            return cls([], np.zeros(0), 0.0)
        num_days = len(vectors.days)
        gram_product = np.random.default_rng(0).normal(
            size=(num_days, min(num_days, width))
        )
        for _ in range(_MAX_ITERATIONS):
            basis = np.linalg.qr(gram_product).Q
            gram_product, vector_sum = _multiply_gram_matrix(vectors.rows, basis)
            eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
            top_eigenvalue = eigenvalues[-1]
            factor = basis @ eigenvectors[:, -1]
            if (
                np.linalg.norm(
                    gram_product @ eigenvectors[:, -1] - top_eigenvalue * factor
                )
                <= _TOLERANCE * top_eigenvalue
            ):
                sign = 1 if vector_sum @ factor >= 0 else -1
                return cls(
                    vectors.days, sign * factor, float(top_eigenvalue / vectors.count)
                )
        raise RuntimeError(
            f"the factor has not settled after {_MAX_ITERATIONS} passes; try a greater width"
        )

    def loading(self) -> Column:
        """Return the factor loading of the `vector` column."""
        factor = self.values

        @arrow_udf("double")
        def dot(vectors: pa.Array) -> pa.Array:
            return pa.array(to_matrix(vectors) @ factor)

        return dot("vector")

    def by_date(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark,
            zip(self.days, self.values.tolist()),
            "trading_day date, factor double",
        )


def _multiply_gram_matrix(
    df: DataFrame, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `X.T @ X @ basis` and the column sums of `X`, where `X` is the distributed matrix of vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(basis), basis.shape[1] + 1))
        for vectors in (to_matrix(batch["vector"]) for batch in batches):
            sums += vectors.T @ np.column_stack(
                [vectors @ basis, np.ones(len(vectors))]
            )
        yield pa.record_batch(
            {"day": np.arange(len(basis)), "sums": matrix_to_list_array(sums)}
        )

    partial_sums = df.select("vector").mapInArrow(
        compute_partial_sums, "day bigint, sums array<double>"
    )
    totals = dict(
        partial_sums.groupBy("day")
        .agg(Summarizer.sum(array_to_vector(col("sums"))))
        .collect()
    )
    matrix = np.array([totals[day].toArray() for day in range(len(basis))])
    return matrix[:, :-1], matrix[:, -1]
