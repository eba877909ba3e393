"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Adjacent leaves are
packed into buckets of bounded size (the ``shelf`` column); a leaf with many duplicate vectors spans
several buckets. Each query traverses the tree to select the leaves to probe, is cogrouped with their
buckets in blocks of bounded size, and is scored exactly against those leaves. The number of probes is
calibrated against brute-force search.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from loamstar.llm.arrays import (
    changes,
    sizes_to_offsets,
    owners,
    concat_ranges,
    find_runs,
)
from loamstar.llm.frames import arrow_schema, to_record_batch, map_batches
from loamstar.llm.kmeans_tree import KMeansTree, fit_kmeans_tree
from loamstar.operators.joins import lookup
from loamstar.sources.scratch import materialize

SHELF_VECTORS = 16_384
BLOCK_QUERIES = 1024

_MIN_LEAF_POINTS = 8
_VECTORS_PER_BATCH = 1024
_CANDIDATE_SCHEMA = "query_id long, vec_id long, leaf int, score double"


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one double-precision ``vector`` per ``vec_id``, keeping the greatest if an id has several.

    Drops rows with a null id, and vectors that are null, all zero, or have a null or non-finite component.
    """
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    return (
        vectors.filter(is_valid & col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each row to ``width``.

    Missing components count as zero, so the truncated ones would add nothing to an inner product.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _sample_vectors(vectors: DataFrame, total: int, size: int) -> DataFrame:
    """Sample at most ``size`` of the ``total`` rows by id hash. Filtering first keeps the final sort small."""
    sample_key = pmod(xxhash64("vec_id"), lit(max(total, 1)))
    return (
        vectors.filter(sample_key < 2 * size + 100)
        .orderBy(sample_key, "vec_id")
        .limit(size)
    )


def _score_block(bucket: pa.Table, probes: pa.Table, width: int, k: int) -> Sequence:
    """Return each query's top ``k`` vectors in one bucket, considering only the leaves it probes."""
    bucket = bucket.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    vectors, queries = _to_matrix(bucket["vector"], width), _to_matrix(
        probes["vector"], width
    )
    # Duplicate vectors tie, so only the k + 1 with the smallest ids can be in any query's top k.
    group_ids = np.unique(
        np.ascontiguousarray(vectors).view(f"V{8 * width}").ravel(), return_inverse=True
    )[1]
    keep_idx = np.sort(
        group_ids.argsort(kind="stable")[concat_ranges(0, np.bincount(group_ids)) <= k]
    )
    vectors, ids, leaves = (
        vectors[keep_idx],
        bucket["vec_id"].to_numpy()[keep_idx],
        bucket["leaf"].to_numpy()[keep_idx],
    )

    leaf_lists = probes["leaves"].combine_chunks()
    probe_leaves = leaf_lists.flatten().to_numpy()
    by_leaf = probe_leaves.argsort(kind="stable")
    probe_leaves = probe_leaves[by_leaf]
    probe_queries = owners(leaf_lists.value_lengths().to_numpy())[by_leaf]

    # Matrix products round differently from block to block, so use them only to select candidates within a margin.
    margin = (
        4
        * width
        * np.finfo(float).eps
        * np.abs(queries).sum(axis=1)
        * np.abs(vectors).max()
    )
    top_scores = np.full((len(queries), k + 1), -np.inf)
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start, size in zip(
        *find_runs(changes(leaves, np.arange(len(leaves)) // _VECTORS_PER_BATCH))
    ):
        query_rows = probe_queries[
            slice(*probe_leaves.searchsorted([leaves[start], leaves[start] + 1]))
        ]
        scores = queries[query_rows] @ vectors[start : start + size].T
        top_scores[query_rows] = np.partition(
            np.hstack([top_scores[query_rows], scores]), size, axis=1
        )[:, size:]
        row, column = np.nonzero(
            scores >= (top_scores[query_rows, 0] - margin[query_rows])[:, None]
        )
        candidates.append((query_rows[row], start + column, scores[row, column]))
    query_idx, vector_idx, approx_scores = map(np.concatenate, zip(*candidates))
    query_ids = probes["query_id"].to_numpy()
    is_candidate = (approx_scores >= (top_scores[:, 0] - margin)[query_idx]) & (
        query_ids[query_idx] != ids[vector_idx]
    )
    query_idx, vector_idx = query_idx[is_candidate], vector_idx[is_candidate]

    exact_scores = sum(
        queries[query_idx, dim] * vectors[vector_idx, dim] for dim in range(width)
    )
    order = np.lexsort((ids[vector_idx], -exact_scores, query_idx))
    top_k = order[concat_ranges(0, np.bincount(query_idx)) < k]
    return (
        query_ids[query_idx[top_k]],
        ids[vector_idx[top_k]],
        leaves[vector_idx[top_k]],
        exact_scores[top_k],
    )


class Calibration(NamedTuple):
    """The number of leaves probed per query, the non-empty leaf count, and the recall on the calibration queries."""

    visits: int
    leaves: int
    recall: float


class VectorIndex(NamedTuple):
    """A k-means tree, the vector count of each leaf (indexed by node), and the stored vectors."""

    tree: KMeansTree
    sizes: np.ndarray
    vectors: DataFrame

    def _route(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return one row per query and bucket, with the ``leaves`` to probe in that bucket."""
        tree = self.tree
        sizes = self.sizes
        offsets = sizes_to_offsets(self.sizes)
        bucket_size = SHELF_VECTORS

        def select_leaves(query: np.ndarray) -> np.ndarray:
            leaves, num_candidates = [], 0
            for leaf in filter(sizes.__getitem__, tree.best_bins_first(query)):
                leaves.append(leaf)
                num_candidates += sizes[leaf]
                if len(leaves) >= num_probes and num_candidates > k:
                    break
            return np.sort(np.array(leaves, np.int32))

        def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for chunk in (
                batch[start : start + 256]
                for batch in batches
                for start in range(0, len(batch), 256)
            ):
                selected = [
                    select_leaves(query)
                    for query in _to_matrix(chunk["vector"], tree.centroids.shape[1])
                ]
                leaf, query = np.concatenate(selected), owners(
                    [len(leaves) for leaves in selected]
                )
                first_bucket = offsets[leaf] // bucket_size
                fan_out = (offsets[leaf + 1] - 1) // bucket_size - first_bucket + 1
                bucket, leaf, query = (
                    concat_ranges(first_bucket, fan_out),
                    leaf.repeat(fan_out),
                    query.repeat(fan_out),
                )
                starts, counts = find_runs(changes(query, bucket))
                leaf_lists = pa.LargeListArray.from_arrays(
                    sizes_to_offsets(counts), leaf
                )
                yield *chunk.take(query[starts]).columns, bucket[starts], leaf_lists

        return map_batches(
            queries,
            route_batches,
            "query_id long, vector array<double>, shelf long, leaves array<int>",
        )

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return each query's top ``k`` from ``num_probes`` leaves, probing more if they hold too few vectors.

        ``queries`` must be the output of ``get_valid_vectors``.
        """
        routed = materialize(self._route(queries, k, num_probes))
        block_counts = materialize(
            routed.groupBy("shelf").agg(
                ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")
            )
        )
        query_side = lookup(routed, block_counts, "shelf").withColumn(
            "block", pmod(xxhash64("query_id"), "blocks")
        )
        index_side = lookup(self.vectors, block_counts, "shelf", "inner")
        index_side = index_side.withColumn(
            "block", explode(expr("sequence(0, blocks - 1)"))
        )
        schema = arrow_schema(_CANDIDATE_SCHEMA)
        width = self.tree.centroids.shape[1]

        def score_block(bucket: pa.Table, probes: pa.Table) -> pa.Table:
            batches = (
                [to_record_batch(_score_block(bucket, probes, width, k), schema)]
                if len(bucket) and len(probes)
                else []
            )
            return pa.Table.from_batches(batches, schema)

        # Blocks are compute-heavy relative to their size, so Spark must not coalesce these partitions.
        num_partitions = block_counts.agg(F.sum("blocks")).first()[0] or 1
        sides = [
            side.drop("blocks").repartition(num_partitions, "shelf", "block")
            for side in (index_side, query_side)
        ]
        index_side, query_side = (side.groupBy("shelf", "block") for side in sides)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = (
            index_side.cogroup(query_side)
            .applyInArrow(score_block, _CANDIDATE_SCHEMA)
            .withColumn("rank", rank)
        )
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score", "leaf"
        )

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float
    ) -> Calibration:
        """Increase the number of probes until a small query sample reaches ``target_recall``.

        Probing every leaf gives the ground truth. Mean recall minus two standard errors must meet the target.
        """
        num_leaves = int(np.count_nonzero(self.sizes))
        ground_truth = self.search(queries, k, num_leaves).toArrow().sort_by("query_id")
        if not len(ground_truth):
            return Calibration(num_leaves, num_leaves, 1.0)
        sample = queries.toArrow()
        vectors = dict(
            zip(
                sample["vec_id"].to_pylist(),
                _to_matrix(sample["vector"], self.tree.centroids.shape[1]),
            )
        )
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()
        starts, counts = find_runs(changes(query_ids))
        probe_ranks = []
        for start, count in zip(starts, counts):
            probe_order = filter(
                self.sizes.__getitem__,
                self.tree.best_bins_first(vectors[query_ids[start]]),
            )
            rank_by_leaf = {leaf: rank for rank, leaf in enumerate(probe_order)}
            probe_ranks += [
                rank_by_leaf[leaf] for leaf in true_leaves[start : start + count]
            ]
        num_probes = 1
        while True:
            recalls = np.add.reduceat(np.less(probe_ranks, num_probes), starts) / counts
            if (
                num_probes == num_leaves
                or recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= target_recall
            ):
                return Calibration(num_probes, num_leaves, float(recalls.mean()))
            num_probes = min(math.ceil(1.1 * num_probes), num_leaves)


def build_vector_index(
    embeddings: DataFrame,
    branching_factor: int = 16,
    leaf_size: int = 128,
    sample_size: int = 32_768,
) -> VectorIndex:
    """Index all valid vectors with a k-means tree fitted on at most ``sample_size`` of them.

    ``leaf_size`` is the target number of vectors per leaf. Leaves are larger if the sample is too small
    to fit enough of them.
    """
    vectors = materialize(get_valid_vectors(embeddings))
    total, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = (
        _to_matrix(
            _sample_vectors(vectors, total, sample_size).toArrow()["vector"], width
        )
        if total
        else np.zeros((1, 1))
    )
    tree = fit_kmeans_tree(
        sample,
        branching_factor,
        max(leaf_size * len(sample) // max(total, 1), _MIN_LEAF_POINTS),
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield *batch.columns, tree.leaves_of(_to_matrix(batch["vector"], width))

    assigned = materialize(
        map_batches(
            vectors, assign_leaves, "vec_id long, vector array<double>, leaf int"
        )
    )
    leaf_counts = assigned.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.centroids), np.int64)
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()

    # Safe to broadcast: there is one row per node, and the sample size bounds the node count.
    layout = pa.table(
        {
            "leaf": np.arange(len(sizes), dtype=np.int32),
            "offset": sizes_to_offsets(sizes)[:-1],
            "size": sizes,
        }
    )
    bucketed = assigned.join(
        broadcast(embeddings.sparkSession.createDataFrame(layout)), "leaf"
    ).selectExpr(
        "vec_id",
        "vector",
        "leaf",
        f"(offset + pmod(xxhash64(vec_id), size)) DIV {SHELF_VECTORS} AS shelf",
    )
    return VectorIndex(tree, sizes, bucketed)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    calibration_size: int = 256,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries need ``vec_id`` and ``embedding`` columns, and never match their own id. A sample of at most
    ``calibration_size`` queries determines how many leaves every query probes to reach ``target_recall``;
    the outcome is reported in ``visited_leaves`` and ``calibrated_recall``. Scores are exact, and ties are
    broken by the smaller id.

    Both sides are filtered and deduplicated by ``get_valid_vectors``. Shorter vectors are zero-padded.
    A query with fewer than ``k`` candidates returns them all, and the result is empty if either side is.
    Other columns are ignored.
    """
    queries = materialize(get_valid_vectors(queries))
    calibration = index.calibrate(
        materialize(_sample_vectors(queries, queries.count(), calibration_size)),
        k,
        target_recall,
    )
    repartitioned = queries.repartition(
        max(
            queries.sparkSession.sparkContext.defaultParallelism,
            len(queries.inputFiles()),
        )
    )
    metrics = {
        "visited_leaves": lit(calibration.visits),
        "calibrated_recall": lit(calibration.recall),
    }
    return (
        index.search(repartitioned, k, calibration.visits)
        .drop("leaf")
        .withColumns(metrics)
    )
