"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots, and is stored in each of those pivots' posting
lists with the pivot's rank. Similar vectors have similar pivot permutations. A query reads the posting lists of its
nearest pivots, ranks the candidates by Spearman's footrule, and reranks the top ones by exact score, increasing the
search depth while lower-ranked candidates still reach the top k.

The index is hash-partitioned by vector id into evenly sized shards, so popular pivots and duplicate vectors do not
cause task skew. Queries run against the shards in blocks.

A row is skipped if its id is null, or if its vector is null, is all zeros, does not match the index dimension, or
has a null or non-finite component. Rows are deduplicated by id, keeping the maximum vector. Other columns are ignored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metersift.functions.sql import aggregate
from metersift.llm.batches import lengths_to_offsets, bind_arrow_args
from metersift.llm.corpus import bounded_sample
from metersift.runtime import materialize, get_parallelism

_ROW_BATCH_SIZE = 1024
_SHARD_SCHEMA = "shard int, ids binary, vectors binary, bounds binary, members binary, positions binary"

# Row indices within a shard, nearest first, and their scores.
SearchResult = tuple[np.ndarray, np.ndarray]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return rows.filter(
        f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    )


def _deduplicate_vectors(rows: DataFrame, dimension: int) -> DataFrame:
    return aggregate(
        rows.filter(f"size(vector) = {dimension}"), ["id"], {"vector": "max(vector)"}
    )


def _to_matrix(rows: pa.Table, dimension: int) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """Return the indices of each vector's ``length`` nearest pivots by angular distance, nearest first."""
    permutations = np.empty((len(vectors), length), np.uint16)
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        distances = -(vectors[start : start + _ROW_BATCH_SIZE] @ pivots.T)
        nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        permutations[start : start + _ROW_BATCH_SIZE] = np.take_along_axis(
            nearest, order, axis=1
        )
    return permutations


@dataclass(frozen=True)
class InvertedFiles:
    """Per-pivot posting lists of row indices (``members``) and pivot ranks (``positions``), delimited by ``bounds``."""

    bounds: np.ndarray
    members: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, permutations: np.ndarray, n_pivots: int) -> "InvertedFiles":
        """Build the posting lists from the output of :func:`nearest_pivots`."""
        members, positions = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), permutations.shape[1]
        )
        bounds = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )
        return cls(bounds, members.astype(np.int32), positions.astype(np.int16))

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance from ``permutation``. Missing pivots get rank ``len(permutation)``."""
        length = len(permutation)
        starts = self.bounds[:-1][permutation]
        ends = self.bounds[1:][permutation]
        spans = list(map(slice, starts.tolist(), ends.tolist()))
        query_ranks = np.repeat(np.arange(length, dtype=np.int16), ends - starts)
        overlap = length - np.maximum(
            query_ranks, np.concatenate([self.positions[span] for span in spans])
        )
        members = np.concatenate([self.members[span] for span in spans])
        return length * (length + 1) - 2 * np.bincount(
            members, overlap, len(self.members) // length
        )


def _estimate_footrule_cutoff(pivots: np.ndarray, length: int) -> float:
    """Estimate the footrule distance beyond which even an optimistic cosine prediction is negative.

    The estimate comes from a linear regression on pivot pairs. Permutations only capture direction, so the cutoff is
    used to weight candidates by norm, letting a larger norm compensate for a wider angle.
    """
    permutations = nearest_pivots(pivots, pivots, length)
    postings = InvertedFiles.of(permutations, len(pivots))
    sample_slice = slice(None, None, math.ceil(len(pivots) / 64))
    distances = np.concatenate(
        [postings.footrule(permutation) for permutation in permutations[sample_slice]]
    )
    cosines = (pivots[sample_slice] @ pivots.T).ravel()
    slope = np.cov(distances, cosines, bias=True)[0, 1] / max(distances.var(), 1)
    if slope > -1e-12:
        return length * (length + 1) + 1.0
    residuals = cosines - slope * distances
    return float((residuals.mean() + 2 * residuals.std()) / -slope)


def _top_k(
    vectors: np.ndarray, query: np.ndarray, rows: np.ndarray, k: int
) -> SearchResult:
    """Return the top ``k`` of ``rows`` by inner product, with their scores. ``rows`` must be sorted ascending."""
    # Unlike a matrix product, this gives identical vectors identical rounding, which preserves ties.
    scores = (vectors[rows] * query).sum(axis=1)
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return rows[top_indices], scores[top_indices]


def _rerank(
    vectors: np.ndarray,
    query: np.ndarray,
    approx_scores: np.ndarray,
    k: int,
    depth: int,
) -> SearchResult:
    """Rescore the top ``depth`` candidates exactly, doubling ``depth`` while the lower half has over 5% of the top k."""
    sorted_approx_scores = np.sort(approx_scores)[::-1]
    while depth < len(vectors):
        rows, scores = _top_k(
            vectors,
            query,
            np.flatnonzero(approx_scores >= sorted_approx_scores[depth]),
            k,
        )
        if (
            np.count_nonzero(approx_scores[rows] < sorted_approx_scores[depth // 2])
            <= k // 20
        ):
            return rows, scores
        depth *= 2
    return _top_k(vectors, query, np.arange(len(vectors)), k)


def _search_query_block(
    dimension: int, answer: Callable, shards: pa.Table, block: pa.Table
) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for shard in shards.to_pylist():
        ids, vectors = np.frombuffer(shard["ids"], np.int64), np.frombuffer(
            shard["vectors"]
        ).reshape(-1, dimension)
        results = zip(
            block["id"].to_numpy(),
            answer(shard, vectors, _to_matrix(block, dimension)),
            strict=True,
        )
        matches += [
            (np.full(len(rows), query_id), ids[rows], scores)
            for query_id, (rows, scores) in results
        ]
    return pa.table(
        [np.concatenate(column) for column in zip(*matches, strict=True)],
        ["query_id", "vec_id", "score"],
    )


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index of all valid vectors; see :func:`build_index`."""

    shards: DataFrame
    n_shards: int
    pivots: np.ndarray
    length: int

    def search(
        self, queries: DataFrame, k: int, depth: int = 512, block_size: int = 2048
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision inner product, with ties broken by the smaller id. A vector with the same
        id as the query is excluded.

        Args:
            queries: A DataFrame with ``vec_id`` and ``embedding`` columns.
            depth: The initial number of candidates to rerank per shard. It can grow to cover the whole shard.
            block_size: The upper bound on the average number of queries per block.
        """
        pivots, length = self.pivots, self.length
        cutoff = _estimate_footrule_cutoff(pivots, length) if length else 0.0

        def search_shard(
            shard: dict, vectors: np.ndarray, block: np.ndarray
        ) -> Iterator[SearchResult]:
            dtypes = {"bounds": np.int64, "members": np.int32, "positions": np.int16}
            postings = InvertedFiles(
                *(np.frombuffer(shard[name], dtype) for name, dtype in dtypes.items())
            )
            norms = np.linalg.norm(vectors, axis=1)
            for query, permutation in zip(
                block, nearest_pivots(block, pivots, length), strict=True
            ):
                yield _rerank(
                    vectors,
                    query,
                    norms * (cutoff - postings.footrule(permutation)),
                    k + 1,
                    max(depth, 2 * k),
                )

        return self._visit(queries, k, block_size, search_shard)

    def exact_search(
        self, queries: DataFrame, k: int, block_size: int = 2048
    ) -> DataFrame:
        """Run the brute-force equivalent of :meth:`search`, giving the ground truth for :func:`recall`."""

        def search_shard(
            shard: dict, vectors: np.ndarray, block: np.ndarray
        ) -> Iterator[SearchResult]:
            return (
                _top_k(vectors, query, np.arange(len(vectors)), k + 1)
                for query in block
            )

        return self._visit(queries, k, block_size, search_shard)

    def _visit(
        self, queries: DataFrame, k: int, block_size: int, answer: Callable
    ) -> DataFrame:
        """Run ``answer`` on every shard and merge the results. Shards return one extra row to allow for a self-match."""
        spark = queries.sparkSession
        dimension = self.pivots.shape[1]
        queries = _deduplicate_vectors(_filter_valid_vectors(queries), dimension)
        min_blocks = math.ceil(
            2 * spark.sparkContext.defaultParallelism / self.n_shards
        )
        n_blocks = max(math.ceil(queries.count() / block_size), min_blocks)
        block_expr = f"int(pmod(xxhash64(id), {n_blocks})) AS block"
        inputs = [
            self.shards.selectExpr(
                "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
            ),
            queries.selectExpr(
                "*", f"explode(sequence(0, {self.n_shards - 1})) AS shard", block_expr
            ),
        ]
        n_partitions = max(get_parallelism(spark), n_blocks, self.n_shards)
        shards, blocks = (
            df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
            for df in inputs
        )
        schema = "query_id long, vec_id long, score double"
        matches = shards.cogroup(blocks).applyInArrow(
            partial(_search_query_block, dimension, answer), schema
        )
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return (
            matches.filter("vec_id != query_id")
            .selectExpr("query_id", rank, "vec_id", "score")
            .filter(f"rank <= {k}")
        )


def _build_shard(pivots: np.ndarray, length: int, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    vectors = _to_matrix(rows, pivots.shape[1])
    postings = InvertedFiles.of(nearest_pivots(vectors, pivots, length), len(pivots))
    arrays = {"ids": rows["id"].to_numpy(), "vectors": vectors, **vars(postings)}
    return pa.table(
        {
            "shard": rows["shard"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def build_index(
    vectors: DataFrame,
    n_pivots: int = 2048,
    length: int = 128,
    shard_bytes: int = 16 << 20,
) -> PermutationIndex:
    """Index the ``vec_id`` and ``embedding`` of every valid row, using the most common embedding dimension.

    Args:
        n_pivots: The approximate number of vectors to sample as pivots, from 64 to 60,000. Nothing else is sampled.
        length: The number of nearest pivots that represent each vector.
        shard_bytes: The target shard size, including vectors and posting lists.
    """
    if not 64 <= n_pivots <= 60_000:
        raise ValueError("An index takes from 64 to 60,000 pivots")
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(F.size("vector").alias("dimension")).agg(
        F.count_distinct("id").alias("ids")
    )
    dimension, count = dimension_counts.orderBy(F.desc("ids"), "dimension").first() or (
        1,
        0,
    )
    rows = _deduplicate_vectors(valid_vectors, dimension)

    sample = _to_matrix(
        bounded_sample(rows, ["id"], n_pivots, "pivots").toArrow(), dimension
    )
    pivots = np.unique(sample / np.linalg.norm(sample, axis=1, keepdims=True), axis=0)
    length = min(length, len(pivots))
    n_shards = max(math.ceil(count * (8 * dimension + 6 * length) / shard_bytes), 1)
    by_shard = rows.selectExpr(
        "*", f"int(pmod(hash(id), {n_shards})) AS shard"
    ).groupBy("shard")
    shards = materialize(
        by_shard.applyInArrow(
            bind_arrow_args(_build_shard, pivots, length), _SHARD_SCHEMA
        ),
        "permutation_index",
    )
    return PermutationIndex(shards, n_shards, pivots, length)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    joined = exact.join(
        retrieved.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1d)").first()[0]
