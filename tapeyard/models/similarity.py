"""Nearest-neighbour search and threshold clustering of instruments by the cosine similarity of their returns.

An inverted file (IVF) index clusters return vectors into cells, and each query vector probes only the relevant
cells. A cell's members and queries are split into tiles of bounded size. Each tile is one matrix multiplication
in one task and emits only a few rows per vector. Candidate pairs are never materialised as rows, and identical
vectors are deduplicated before comparison. The algorithm is the same at every scale, and results do not depend
on the Spark session configuration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    first,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeyard.models.kernels import (
    matrix_to_list_array,
    to_matrix,
    top_k_matches,
    rank_centroids,
    summarize_edges,
)
from tapeyard.models.returns import ReturnVectors
from tapeyard.operators.components import connected_components
from tapeyard.operators.keyed import lookup_join, union_all
from tapeyard.records import INSTRUMENT_KEY
from tapeyard.session import get_shuffle_partitions
from tapeyard.sources.files import materialize

_MATCH_SCHEMA = "id bigint, peer_id bigint, similarity double"


class IVFIndex:
    """Inverted file index that partitions `n` distinct return vectors into `n ** granularity` cells.

    Centroids are trained with `num_iterations` iterations of k-means on `samples_per_cell` vectors per cell. Every
    vector is then assigned to a cell, so a poor centroid only costs time or probes. `members` holds each distinct
    vector's `id`, duplicate count (`copies`), assigned cell (`home`) and similarity to its centroid (`closeness`).
    """

    def __init__(
        self,
        vectors: ReturnVectors,
        granularity: float = 0.5,
        samples_per_cell: int = 32,
        num_iterations: int = 8,
        tile_vectors: int = 2048,
    ):
        self.tile_vectors = tile_vectors
        self.instruments = materialize(
            vectors.rows.withColumn("digest", sha2(to_json("vector"), 256))
        )
        aggregations = [
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        ]
        deduplicated = materialize(
            self.instruments.groupBy("digest").agg(*aggregations)
        )
        num_cells = math.ceil(deduplicated.count() ** granularity)
        sample = (
            deduplicated.orderBy("id").limit(num_cells * samples_per_cell).toArrow()
        )
        self.centres = centroids = (
            _fit_centroids(to_matrix(sample["vector"]), num_cells, num_iterations)
            if num_cells
            else np.ones((1, 1))
        )

        @arrow_udf("struct<home: bigint, closeness: double>")
        def assign_cell(batch: pa.Array) -> pa.Array:
            cell_ids = rank_centroids(to_matrix(batch), centroids).argmin(axis=1)
            similarity = (to_matrix(batch) * centroids[cell_ids]).sum(axis=1)
            return pa.StructArray.from_arrays(
                [cell_ids, similarity], ["home", "closeness"]
            )

        self.members = materialize(
            deduplicated.withColumn("cell", assign_cell("vector")).select(
                *deduplicated.columns, "cell.*"
            )
        )
        self.sizes = np.zeros(len(centroids), np.int64)
        self.radii = np.zeros(len(centroids))
        for cell, size, min_similarity in (
            self.members.groupBy("home").agg(count("*"), F.min("closeness")).collect()
        ):
            self.sizes[cell], self.radii[cell] = size, math.acos(
                np.clip(min_similarity, -1, 1)
            )

    def cells_within_reach(self, threshold: float) -> Column:
        """Select every cell that could hold a vector with similarity >= `threshold` (angular triangle inequality)."""
        centroids = self.centres
        max_angles = self.radii + math.acos(threshold) + 1e-6
        return self._cells_where(
            lambda vectors: np.arccos((vectors @ centroids.T).clip(-1, 1)) <= max_angles
        )

    def closest_cells(self, probes: int, min_members: int = 1) -> Column:
        """Select the `probes` nearest cells, plus as many more as are needed to cover `min_members` vectors."""
        centroids, sizes = self.centres, self.sizes

        def should_probe(vectors: np.ndarray) -> np.ndarray:
            ranks = rank_centroids(vectors, centroids)
            cutoff_rank = (
                sizes[ranks.argsort(axis=1)].cumsum(axis=1) < min_members
            ).sum(axis=1, keepdims=True)
            return ranks < np.maximum(probes, cutoff_rank + 1)

        return self._cells_where(should_probe)

    def probes_for_peers(
        self, k: int = 5, recall: float = 0.97, sample_size: int = 1000
    ) -> int:
        """Estimate the minimum probes to reach `recall` on the top `k` peers, by brute-force search on a sample."""
        queries = self._sample(sample_size)
        if not len(queries):
            return 1
        ids = queries["id"].to_numpy()
        vectors = to_matrix(queries["vector"])

        def find_exact_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                similarity = vectors @ to_matrix(batch["vector"]).T
                yield from top_k_matches(
                    ids, batch["id"].to_numpy(), similarity, k + 1
                ).to_batches()

        matches = (
            self.members.select("id", "vector")
            .mapInArrow(find_exact_top_k, _MATCH_SCHEMA)
            .where("id != peer_id")
        )
        ground_truth = (
            _select_top_matches(matches, k)
            .join(self.members.selectExpr("id AS peer_id", "home"), "peer_id")
            .toArrow()
        )
        query_idx = np.searchsorted(ids, ground_truth["id"].to_numpy())
        probe_depths = rank_centroids(vectors, self.centres)[
            query_idx, ground_truth["home"].to_numpy()
        ]
        return _min_probes_for_recall(
            np.bincount(probe_depths, queries["copies"].to_numpy()[query_idx], 1),
            recall,
        )

    def probes_for_links(
        self, threshold: float = 0.7, recall: float = 0.99, sample_size: int = 1000
    ) -> int:
        """Estimate the minimum probes to reach `recall` on similarity edges, by brute-force search on a sample."""
        queries = self._sample(sample_size)
        if not len(queries):
            return 1
        ids, query_cells, copies = (
            queries[name].to_numpy() for name in ("id", "home", "copies")
        )
        vectors = to_matrix(queries["vector"])
        ranks = rank_centroids(vectors, self.centres)

        def count_edges_by_depth(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                peer_cells = batch["home"].to_numpy()
                adjacency = vectors @ to_matrix(batch["vector"]).T >= threshold
                is_canonical_pair = np.where(
                    query_cells[:, None] == peer_cells,
                    ids[:, None] < batch["id"].to_numpy(),
                    query_cells[:, None] < peer_cells,
                )
                query_idx, peer_idx = np.nonzero(adjacency & is_canonical_pair)
                edge_counts = np.bincount(
                    ranks[query_idx, peer_cells[peer_idx]],
                    copies[query_idx] * batch["copies"].to_numpy()[peer_idx],
                    1,
                )
                yield pa.record_batch(
                    {
                        "depth": np.arange(len(edge_counts)),
                        "links": edge_counts.astype(float),
                    }
                )

        counts_by_depth = (
            self.members.mapInArrow(count_edges_by_depth, "depth bigint, links double")
            .groupBy("depth")
            .sum("links")
        )
        return _min_probes_for_recall(
            np.array(
                [edge_count for _, edge_count in sorted(counts_by_depth.collect())]
            ),
            recall,
        )

    def visits(self, cells: Column) -> DataFrame:
        """Explode `cells` into one row per member and probed `cell`, with the member's `id` and `home`."""
        return self.members.select("id", "home", explode(cells).alias("cell"))

    def compare(
        self,
        cell_probes: DataFrame,
        reduce_tile: Callable[[pa.Table, pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `reduce_tile(queries, members, similarity)` to every tile, with both sides sorted by `id`."""
        cell_probes = materialize(cell_probes.select("id", "cell"))
        sides = {
            "visitor": cell_probes,
            "member": self.members.selectExpr("id", "home AS cell"),
        }
        row_counts = {
            "visitor": dict(cell_probes.groupBy("cell").count().collect()),
            "member": dict(enumerate(self.sizes)),
        }
        num_buckets = {
            side: self._parts_per_cell(sizes) for side, sizes in row_counts.items()
        }
        # Assign each row to one bucket on its own side of the cell and replicate it across the other side's buckets.
        tile_assignments = union_all(
            sides[side].select(
                "*",
                lit(side).alias("side"),
                pmod("id", num_buckets[side]).alias(f"{side}_part"),
                explode(sequence(lit(0), num_buckets[other_side] - 1)).alias(
                    f"{other_side}_part"
                ),
            )
            for side, other_side in permutations(sides)
        )
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def process_tile(tile: pa.Table) -> pa.Table:
            queries, members = (
                tile.filter(pc.field("side") == side).sort_by("id")
                for side in ("visitor", "member")
            )
            if not (len(queries) and len(members)):
                return empty_result
            return reduce_tile(
                queries,
                members,
                to_matrix(queries["vector"]) @ to_matrix(members["vector"]).T,
            )

        # An explicit partition count stops Spark from coalescing partitions: tiles are small but compute-heavy.
        tile_key = ["cell", "visitor_part", "member_part"]
        num_partitions = get_shuffle_partitions(cell_probes.sparkSession)
        tiled_vectors = tile_assignments.join(
            self.members.drop("digest", "closeness"), "id"
        )
        return (
            tiled_vectors.repartition(num_partitions, *tile_key)
            .groupBy(*tile_key)
            .applyInArrow(process_tile, schema)
        )

    def _sample(self, size: int) -> pa.Table:
        """Sample `size` members, taking the most duplicated vectors first because they carry the most weight.

        Ids are hashes, so breaking ties by id gives a random sample.
        """
        return (
            self.members.orderBy(desc("copies"), "id")
            .limit(size)
            .toArrow()
            .sort_by("id")
        )

    def _cells_where(self, predicate: Callable[[np.ndarray], np.ndarray]) -> Column:
        is_nonempty = self.sizes > 0

        @arrow_udf("array<bigint>")
        def select_cells(batch: pa.Array) -> pa.Array:
            mask = predicate(to_matrix(batch)) & is_nonempty
            return matrix_to_list_array(
                np.broadcast_to(np.arange(len(is_nonempty)), mask.shape), mask
            )

        return select_cells("vector")

    def _parts_per_cell(self, sizes: dict[int, int]) -> Column:
        """Return the number of tile-sized buckets needed for the rows of each `cell`."""
        num_buckets = [
            max(1, math.ceil(sizes.get(cell, 0) / self.tile_vectors))
            for cell in range(len(self.centres))
        ]
        return get(
            from_json(lit(str(num_buckets)), "array<bigint>"), col("cell").cast("int")
        )


def find_nearest_peers(index: IVFIndex, probes: int, k: int = 5) -> DataFrame:
    """Find each instrument's `k` most similar peers in its `probes` nearest cells. Similarity scores are exact."""

    def reduce_tile(
        queries: pa.Table, members: pa.Table, similarity: np.ndarray
    ) -> pa.Table:
        return top_k_matches(
            queries["id"].to_numpy(), members["id"].to_numpy(), similarity, k + 1
        )

    # Fetch one extra match to allow for the self-match. All duplicates of a vector share its match list.
    vector_matches = _select_top_matches(
        index.compare(
            index.visits(index.closest_cells(probes, k + 1)), reduce_tile, _MATCH_SCHEMA
        ),
        k + 1,
    )
    instruments = _with_representative_ids(index)
    ranked_duplicates = instruments.withColumn(
        "copy", row_number().over(Window.partitionBy("stand_in").orderBy("id"))
    )
    candidates = ranked_duplicates.where(col("copy") <= k + 1).selectExpr(
        "stand_in AS match",
        "id AS peer_id",
        "symbol AS peer_symbol",
        "exchange AS peer_exchange",
    )
    vector_peers = _select_top_matches(
        vector_matches.selectExpr("id", "peer_id AS match", "similarity").join(
            candidates, "match"
        ),
        k + 1,
    )
    instrument_peers = lookup_join(
        instruments, vector_peers.withColumnRenamed("id", "stand_in"), ["stand_in"]
    ).where("id != peer_id")
    return _select_top_matches(instrument_peers, k).select(
        *INSTRUMENT_KEY, "place", "peer_symbol", "peer_exchange", "similarity"
    )


def cluster_by_similarity(
    index: IVFIndex, threshold: float = 0.7, probes: int | None = None
) -> DataFrame:
    """Group instruments into connected components over edges with similarity >= `threshold`.

    There are no false-positive edges. With `probes`, only that many cells are searched per vector. Without it,
    every edge is found, at close to the cost of comparing all pairs of distinct vectors unless they form tight
    clusters.
    """

    def reduce_tile(
        queries: pa.Table, members: pa.Table, similarity: np.ndarray
    ) -> pa.Table:
        is_cross_cell = queries["home"].to_numpy() != queries["cell"].to_numpy()
        is_canonical_pair = is_cross_cell[:, None] | (
            queries["id"].to_numpy()[:, None] < members["id"].to_numpy()
        )
        return summarize_edges(
            queries, members, (similarity >= threshold) & is_canonical_pair
        )

    # Evaluate each pair once: from the lower-numbered cell or, within a cell, from the lower id.
    cells = (
        index.cells_within_reach(threshold)
        if probes is None
        else index.closest_cells(probes)
    )
    cell_probes = index.visits(cells).where("cell >= home")
    edge_summaries = materialize(
        index.compare(cell_probes, reduce_tile, "id bigint, links bigint, root bigint")
    )
    vector_components = (
        index.members.join(
            edge_summaries.groupBy("id").agg(F.sum("links").alias("links")),
            "id",
            "left",
        )
        .join(connected_components(edge_summaries.where("root < id")), "id", "left")
        .selectExpr(
            "digest",
            "coalesce(root, id) AS root",
            "coalesce(links, 0) + copies - 1 AS link_count",
        )
    )
    instruments = lookup_join(
        index.instruments.select(*INSTRUMENT_KEY, "digest"),
        vector_components,
        ["digest"],
    )
    min_key = F.min(
        struct(*(col(name).alias(f"group_{name}") for name in INSTRUMENT_KEY))
    )
    groups = instruments.groupBy("root").agg(
        count("*").alias("group_size"), min_key.alias("lowest")
    )
    return lookup_join(instruments, groups, ["root"]).select(
        *INSTRUMENT_KEY, "link_count", "group_size", "lowest.*"
    )


def _fit_centroids(
    sample: np.ndarray, num_centroids: int, num_iterations: int
) -> np.ndarray:
    centroids = sample[:num_centroids]
    for _ in range(num_iterations):
        # Include each previous centroid with a tiny weight so that an empty cell keeps its position.
        sums = centroids * 1e-6
        for batch in np.array_split(sample, math.ceil(len(sample) / 4096)):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _min_probes_for_recall(hits_by_depth: np.ndarray, recall: float) -> int:
    return (
        int(np.searchsorted(hits_by_depth.cumsum(), recall * hits_by_depth.sum())) + 1
    )


def _with_representative_ids(index: IVFIndex) -> DataFrame:
    """Return each instrument with the id of its deduplicated vector in the index (`stand_in`)."""
    representatives = index.members.selectExpr("digest", "id AS stand_in")
    return lookup_join(
        index.instruments.select("id", *INSTRUMENT_KEY, "digest"),
        representatives,
        ["digest"],
    )


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "peer_id")
    return matches.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= k
    )
