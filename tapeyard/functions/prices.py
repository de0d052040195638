"""Validity checks for prices and quantities, and basic order-book metrics.

Gateways encode missing values as null, 0, NaN or the maximum double, and the store persists them unchanged.
The price checks return false, never null, for all of these sentinel values.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, expr, when

from tapeyard.records import BOOK_LEVELS

# Valid prices and quantities are below this bound. Spark orders NaN above every number, so NaN is excluded too.
_UPPER_BOUND = "1e15"


def is_positive(*columns: str) -> Column:
    """Check that every column holds a valid number greater than zero, as required for prices."""
    return _all_in_range(columns, "> 0")


def is_non_negative(*columns: str) -> Column:
    """Check that every column holds a valid number greater than or equal to zero."""
    return _all_in_range(columns, ">= 0")


def _all_in_range(columns: Iterable[str], lower_bound: str) -> Column:
    predicates = (
        f"`{name}` IS NOT NULL AND `{name}` {lower_bound} AND `{name}` < {_UPPER_BOUND}"
        for name in columns
    )
    return expr(" AND ".join(predicates))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def log_ratio(price: str, base: str) -> Column:
    """Return `ln(price / base)`, staying finite even when the ratio itself would overflow or underflow."""
    direct_expr = f"ln({price} / {base})"
    fallback_expr = f"ln({price}) - ln({base})"
    return expr(
        f"IF({price} / {base} BETWEEN 1e-300 AND 1e300, {direct_expr}, {fallback_expr})"
    )


def has_valid_quote() -> Column:
    """Check that the best bid and ask are valid prices and the bid is below the ask."""
    return is_positive("bid_price_1", "ask_price_1") & (
        col("bid_price_1") < col("ask_price_1")
    )


def has_top_of_book_volume() -> Column:
    """Check that the quote is valid and has positive volume at both the best bid and the best ask."""
    return has_valid_quote() & is_positive("bid_volume_1", "ask_volume_1")


def mid_price() -> Column:
    return (col("ask_price_1") + col("bid_price_1")) / 2


def relative_spread() -> Column:
    return (col("ask_price_1") - col("bid_price_1")) / mid_price()


def book_depth(side: str) -> Column:
    """Sum the resting volume on the "bid" or "ask" side across levels with a valid price and volume."""
    levels = [
        (f"{side}_price_{level}", f"{side}_volume_{level}") for level in BOOK_LEVELS
    ]
    level_volumes = (
        when(is_positive(price, volume), col(volume)).otherwise(0.0)
        for price, volume in levels
    )
    return reduce(operator.add, level_volumes)
