"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tapeyard.operators.keyed import lookup_join
from tapeyard.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `id` to the minimum id in its component, given edges (`id`, `root`) with `root < id`.

    The minimum id has no row of its own. The number of passes grows with the logarithm of a component's size,
    not with its diameter.
    """
    edges = materialize(edges.select("id", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one root and that no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, id, true, root, false) AS (node, has_root)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_root) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("id", "root"), ["root"], "left"
    )
    return joined.selectExpr("id", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["id"])
    return joined.selectExpr(
        "IF(root = least, id, root) AS id", "least AS root"
    ).distinct()
