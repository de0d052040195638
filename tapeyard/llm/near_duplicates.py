"""Near-duplicate detection using min-max hashing (Ji et al. 2013), verified by exact Jaccard similarity.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Each permutation yields a set's minimum and maximum hash. LSH banding puts similar sets in the same bucket.
3. Each bucket member is compared only with the bucket's most central member. This takes linear time and
   connects nearly all members of a group, regardless of its size.
4. For buckets that still span multiple groups, a prefix filter finds every cross-group pair that could meet the
   threshold. This avoids both capping bucket sizes and comparing all pairs in a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    row_number,
    size,
    to_json,
    xxhash64,
)

from tapeyard.llm.arrays import to_list_array, mix64, shingle_sets, segment_sums
from tapeyard.llm.corpus import broadcast_if_small, transform_preserving_columns
from tapeyard.llm.tasks import ColumnBatch, annotate
from tapeyard.operators.components import connected_components
from tapeyard.operators.keyed import latest_per_key, lookup_join
from tapeyard.sources.files import materialize, create_scratch_folder, scratch_scope

_SKETCH_SCHEMA = "n_shingles long, sum long, mixed_sum long, buckets array<long>"
_FINGERPRINT_COLUMNS = ["sum", "mixed_sum"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings.

    Two documents are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `percent / 100`. The probability that such a pair shares no bucket is at most
    `(1 - (percent / 100) ** band_size) ** bands`, which is 5 in a million with the defaults and drops sharply for
    more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or self.bands % 2
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "need positive sizes, an even number of bands and a percentage from 1 to 100"
            )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a signature column for each non-empty set beginning at `starts`: all minima, then all maxima."""
        multipliers = (
            mix64(np.arange(self.bands * self.band_size // 2, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        hashes = shingles.astype(np.uint32)
        permuted = np.empty_like(hashes)
        min_max = np.empty((2, len(multipliers), len(starts)), np.uint32)
        for i, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=min_max[0, i])
            np.maximum.reduceat(permuted, starts, out=min_max[1, i])
        return min_max.reshape(2 * len(multipliers), len(starts))

    def sketch(self, texts: pa.Array) -> ColumnBatch:
        """Compute each text's shingle count, fingerprint and LSH buckets.

        A permutation's minimum and maximum go to different bands, so the values within a band are independent.
        """
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        bands = self.signatures(shingles, starts).reshape(
            self.bands, self.band_size, len(starts)
        )
        buckets = mix64(np.arange(self.bands, dtype=np.uint64))[:, None]
        for band_row in range(self.band_size):
            buckets = mix64(buckets + bands[:, band_row])
        return {
            "n_shingles": sizes,
            "sum": segment_sums(shingles.view(np.int64), offsets),
            "mixed_sum": segment_sums(mix64(shingles).view(np.int64), offsets),
            "buckets": to_list_array(
                buckets.T.ravel().view(np.int64),
                self.bands * np.append(0, np.cumsum(sizes > 0)),
            ),
        }

    def sets(self, texts: pa.Array) -> ColumnBatch:
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        return {"shingles": to_list_array(shingles.view(np.int64), offsets)}


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest `doc_id` in the row's connected component, and `kept` is true if it equals the
    row's own id. Shingles are compared as 64-bit hashes. Texts with no words and rows with a null id are never
    matched; the latter are kept with a null `component_id`. Rows with the same id share their matches and result.
    """
    docs = docs.select(col("doc_id").cast("long").alias("id"), "text")
    output_folder = create_scratch_folder(docs.sparkSession, "groups") / "rows"
    with scratch_scope():
        sketches = materialize(
            annotate(docs, similarity.sketch, _SKETCH_SCHEMA, ["id"])
        )
        roots = _find_component_roots(
            docs, sketches.filter("n_shingles > 0 AND id IS NOT NULL"), similarity
        )
        columns = [
            "id AS doc_id",
            "n_shingles",
            "root AS component_id",
            "id <=> root AS kept",
        ]
        return output_folder.hold(
            _with_roots(sketches.select("id", "n_shingles"), roots).selectExpr(*columns)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by the highest row hash.

    Rows with a null id are always kept.
    """
    assignments = group_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    duplicates = materialize(
        assignments.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    tied_ids = duplicates.filter("kept").select("doc_id")

    def deduplicate(rows: DataFrame) -> DataFrame:
        unique_rows = rows.join(
            broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        if tied_ids.isEmpty():
            return unique_rows
        tied_rows = rows.join(broadcast_if_small(tied_ids), "doc_id", "left_semi")
        hashed_rows = tied_rows.withColumn("order", xxhash64("text", to_json("rest")))
        return unique_rows.unionByName(
            latest_per_key(hashed_rows, ["doc_id"], "order").drop("order")
        )

    return transform_preserving_columns(docs, deduplicate)


def _find_component_roots(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each non-root `id` to its `root`, the smallest id in its connected component."""
    representatives = sketches.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.min("id").alias("other"), first("buckets").alias("buckets")
    )
    representatives = materialize(representatives)
    exact_pairs = lookup_join(
        sketches.select("id", *_FINGERPRINT_COLUMNS),
        representatives.drop("buckets"),
        _FINGERPRINT_COLUMNS,
    ).select("id", "other")

    doc_buckets = representatives.selectExpr(
        "other AS id", "explode(buckets) AS bucket"
    )
    shared_buckets = materialize(
        doc_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = materialize(doc_buckets.join(shared_buckets, "bucket"))
    centrality = materialize(
        members.groupBy("id").agg(F.sum("size").alias("centrality"))
    )
    candidate_docs = docs.join(
        broadcast_if_small(centrality.select("id")), "id", "left_semi"
    ).distinct()
    sets = materialize(
        annotate(candidate_docs, similarity.sets, "shingles array<long>", ["id"])
    )

    verified_pairs = _confirmed(
        _pair_with_bucket_centres(members, centrality), sets, similarity.percent
    )
    roots = _compute_components(exact_pairs.union(verified_pairs))
    unresolved = materialize(_find_unresolved_bucket_members(members, roots))
    if unresolved.isEmpty():
        return roots
    prefixes = materialize(
        _build_prefix_index(
            sets.join(broadcast_if_small(unresolved), "id"), similarity.percent
        )
    )
    return _merge_components(
        roots,
        materialize(
            _confirmed(_find_cross_group_pairs(prefixes), sets, similarity.percent)
        ),
    )


def _pair_with_bucket_centres(members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's most central member.

    The document that most others were copied from appears in the largest buckets, so it tends to be the centre.
    """
    by_bucket = members.join(centrality, "id").groupBy("bucket")
    centres = by_bucket.agg(expr("max_by(id, struct(centrality, ~id)) AS other"))
    return (
        lookup_join(members, centres, ["bucket"])
        .select("id", "other")
        .filter("id != other")
        .distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    other_sets = sets.selectExpr("id AS other", "shingles AS other_shingles")
    joined = lookup_join(lookup_join(pairs, sets, ["id"]), other_sets, ["other"])
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other_shingles")
    return joined.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("id", "other")


def _compute_components(links: DataFrame) -> DataFrame:
    edges = links.filter("id != other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS root"
    )
    return connected_components(edges)


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(rows, roots, ["id"], "left").withColumn(
        "root", coalesce("root", "id")
    )


def _merge_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Update `roots` with the edges in `links`. Components are recomputed over roots only, not all members."""
    if links.isEmpty():
        return roots
    partially_resolved = _with_roots(links, roots).selectExpr(
        "other AS id", "root AS other"
    )
    merged_roots = _compute_components(
        _with_roots(partially_resolved, roots).selectExpr("root AS id", "other")
    )
    remapped_members = _with_roots(
        roots.selectExpr("id AS member", "root AS id"), merged_roots
    )
    return remapped_members.selectExpr("member AS id", "root").union(merged_roots)


def _find_unresolved_bucket_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the `id` and `root` of documents in buckets that span multiple groups.

    Buckets of size two are skipped because their only pair has already been compared.
    """
    members_with_roots = _with_roots(members.filter("size > 2"), roots)
    mixed_buckets = (
        members_with_roots.groupBy("bucket")
        .agg(expr("min(root) < max(root) AS divided"))
        .filter("divided")
    )
    return (
        lookup_join(members_with_roots, mixed_buckets, ["bucket"])
        .select("id", "root")
        .distinct()
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index the shingles that could be the rarest one a document shares with a near-duplicate in another group.

    Only shingles that occur in multiple groups are considered. `rest` is a shingle's rank within its document,
    most frequent first. A pair whose rarest shared shingle has that rank overlaps in at most `rest` shingles,
    which gives the upper bound `reach` on the other document's size.
    """
    postings = sets.selectExpr(
        "id", "root", "bigint(size(shingles)) AS size", "shingles"
    )
    postings = postings.select(
        "id", "root", "size", explode("shingles").alias("shingle")
    )
    stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"), expr("min(root) < max(root) AS crosses")
    )
    cross_group_postings = lookup_join(
        postings, stats.filter("crosses").drop("crosses"), ["shingle"]
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("frequency"), "shingle")
    ranked = cross_group_postings.withColumn(
        "rest", row_number().over(frequency_window).cast("long")
    )
    max_size_expr = f"{100 + percent} * rest DIV {percent} - size AS reach"
    return ranked.filter(f"100 * rest >= {percent} * size").selectExpr(
        "shingle", "id", "root", "size", max_size_expr
    )


def _find_cross_group_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each document with candidates of equal or smaller size in other groups, within both `reach` bounds.

    Documents are first joined to one aggregate row per shingle and group. This prunes their own group and groups
    that cannot match before joining to individual members.
    """
    smaller = prefixes.filter("reach >= size").toDF(
        "shingle", "other", "other_root", "other_size", "other_reach"
    )
    group_bounds = smaller.groupBy("shingle", "other_root").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    can_match = "root != other_root AND other_size <= least(size, reach) AND size <= other_reach"
    candidates = (
        lookup_join(prefixes, group_bounds, ["shingle"])
        .filter(can_match)
        .drop("other_size", "other_reach")
    )
    return (
        lookup_join(candidates, smaller, ["shingle", "other_root"])
        .filter(can_match)
        .select("id", "other")
        .distinct()
    )
