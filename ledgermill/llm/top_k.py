"""Exact top-k inner product search by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Each dimension has a list of the candidates, sorted by descending magnitude. All lists are scanned
from the top to the same depth. A candidate's partial score, plus or minus the maximum contribution
of its unread entries, bounds its final score. A candidate is pruned once its upper bound falls below
the k-th best lower bound, and a query terminates when at most k candidates remain. The rest of the
lists is then read only to complete the top-k scores.

Candidates are hash-partitioned once into partitions of bounded size (the ``lane`` column), and every
query is replicated to every partition. Each partition builds its sorted lists once, in *shards*. A
query carries its k-th best score from shard to shard as a threshold, so that later shards prune more
and terminate earlier. Spark then merges the per-partition top-k results.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.llm import arrays
from ledgermill.relational import top_n_per_group

_QUERY_BATCH_SIZE = 128
# Number of intermediate bound checks, one each time the unread part of the lists halves.
_CHECKS = 7
# Vectors with a larger component may need arbitrary-precision integers and are searched separately.
_OUTLIER_THRESHOLD = 1 << 17
_TOP_K_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "vec_id", "score", "overflow"), pa.int64())
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each component x of ``embedding`` to floor(scale * x).

    The integers are stored as doubles, which is exact at any magnitude. Rows with a null id, a null
    embedding, or a null or non-finite component are dropped.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled)).otherwise(scaled)

    # Spark orders NaN above every number, so this rejects NaN too.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    vector = F.transform("embedding", quantize_component)
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_queries: int = 4096,
    shard_candidates: int = 4096,
    partition_entries: int = 1 << 23,
) -> DataFrame:
    """Return up to ``k`` best candidates for each query as ``query_id, rank, vec_id, score``.

    Both inputs must come from ``quantize``. Self-matches are excluded, and ties go to the smaller
    ``vec_id``. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
    zero-padded. Candidates are partitioned by id, so identical vectors cause no skew. If either
    input is empty, so is the result. Vectors of any magnitude are ranked exactly; an error is raised
    only if a score in the result overflows 64 bits.

    Each task holds about ``partition_entries`` candidate components and ``block_queries`` queries.
    """
    count, max_dim = candidates.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        math.ceil(count * max_dim / partition_entries),
        min(cores, count // shard_candidates),
    )
    keyed_candidates = candidates.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int").alias("lane"),
        F.lit(False).alias("is_query"),
        "vec_id",
        "vector",
    )
    replicated_queries = (
        queries.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .select(
            F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1))),
            F.lit(True),
            "vec_id",
            "vector",
        )
    )
    search = partial(_search_partition, k + 1, block_queries, shard_candidates)
    local_top_k = (
        keyed_candidates.union(replicated_queries)
        .repartitionById(num_partitions, "lane")
        .sortWithinPartitions("is_query", "vec_id", "vector")
        .mapInArrow(search, from_arrow_schema(_TOP_K_SCHEMA))
    )
    neighbors = local_top_k.where("query_id != vec_id")
    ranked = top_n_per_group(
        neighbors, ["query_id"], [F.desc("overflow"), F.desc("score"), "vec_id"], k
    )
    error_message = F.format_string(
        "The score of %d and %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return ranked.select(
        "query_id", F.col("rank_no").alias("rank"), "vec_id", score.alias("score")
    )


class SortedListIndex:
    """Indexes a matrix of integer vectors as one sorted list of (row, value) entries per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(-np.abs(vectors), axis=0).astype(
            np.min_scalar_type(len(vectors))
        )
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def search(
        self, queries: np.ndarray, k: int, thresholds: np.ndarray | float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows, their scores, and the depth at which it terminated.

        If fewer than ``k`` rows reach a query's threshold, arbitrary rows below it pad the result.
        """
        size, dimensions = self.values.shape
        # Bounds are scores scaled by size, so the remainder can break ties in favor of earlier rows.
        tie_break = np.arange(size)[::-1]
        max_score = int(np.abs(queries).sum(axis=1).max()) * int(
            np.abs(self.values).max(initial=0)
        )
        to_exact = (
            _as_doubles if (max_score + 1) * size < 2**53 else np.frompyfunc(int, 1, 1)
        )
        weights = to_exact(queries) * size
        known = to_exact(np.zeros((size, dimensions)))
        unread = to_exact(np.ones((size, dimensions)))
        top_rows = np.zeros((len(queries), k), np.int64)
        stop_depths = np.zeros(len(queries), np.int64)
        thresholds = np.nextafter(
            np.broadcast_to(thresholds, len(queries)) * size, -math.inf
        )
        live_rows = np.arange(size)

        for start, depth in self._strides():
            cells = self.rows[start:depth], np.arange(dimensions)
            known[cells], unread[cells] = to_exact(self.values[start:depth]), 0
            if not len(active := np.flatnonzero(stop_depths == 0)):
                continue
            frontier = to_exact(np.abs(self.values[depth - 1]))
            partial_scores = weights[active] @ known[live_rows].T + tie_break[live_rows]
            slack = (np.abs(weights[active]) * frontier) @ unread[live_rows].T
            upper = partial_scores + slack
            kth_lower = np.partition(partial_scores - slack, -k, axis=1)[:, -k]
            is_candidate = upper >= np.maximum(kth_lower, thresholds[active])[:, None]
            is_done = is_candidate.sum(axis=1) <= k
            best = np.argpartition(upper[is_done], -k, axis=1)[:, -k:]
            top_rows[active[is_done]], stop_depths[active[is_done]] = (
                live_rows[np.sort(best)],
                depth,
            )
            live_rows = live_rows[is_candidate[~is_done].any(axis=0) | (live_rows < k)]

        scores = (known[top_rows] * to_exact(queries)[:, None]).sum(axis=2)
        return top_rows, scores, stop_depths

    def _strides(self) -> Iterator[tuple[int, int]]:
        size = len(self.rows)
        depths = sorted(
            {size - (size >> check) for check in range(_CHECKS + 1)} | {size}
        )
        return zip(depths, depths[1:])


def _as_doubles(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float64)


def _search_partition(
    k: int, block_queries: int, shard_candidates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index the candidates, which must arrive first, then stream the queries against the shards."""
    shards = []
    for is_query, group in groupby(_deduplicate_sorted_batches(batches), itemgetter(0)):
        batch_size = block_queries if is_query else shard_candidates
        for table in _rebatch(map(itemgetter(1), group), batch_size):
            for ids, matrix in _split_by_magnitude(table):
                if not is_query:
                    shards.append((ids, SortedListIndex(matrix)))
                    continue
                for start in range(0, len(ids), _QUERY_BATCH_SIZE):
                    query_slice = slice(start, start + _QUERY_BATCH_SIZE)
                    yield _search_shards(
                        ids[query_slice], matrix[query_slice], shards, k
                    )


def _search_shards(
    query_ids: np.ndarray,
    queries: np.ndarray,
    shards: list[tuple[np.ndarray, SortedListIndex]],
    k: int,
) -> pa.RecordBatch:
    best = np.zeros((3, len(queries), 0), np.int64)
    thresholds = -math.inf
    for ids, index in shards:
        dimensions = index.values.shape[1]
        resized_queries = np.pad(
            queries[:, :dimensions],
            ((0, 0), (0, max(0, dimensions - queries.shape[1]))),
        )
        top_rows, scores, _ = index.search(
            resized_queries, min(k, len(ids)), thresholds
        )
        overflow = (scores >= 2**63).astype(int) - (scores < -(2**63))
        shard_top_k = (
            ids[top_rows],
            np.where(overflow, 0, scores).astype(np.int64),
            overflow,
        )
        ids, scores, overflow = best = np.concatenate([best, shard_top_k], axis=2)
        order = np.lexsort((ids, ~scores, -overflow))[None, :, :k]
        ids, scores, overflow = best = np.take_along_axis(best, order, axis=2)
        if ids.shape[1] == k:
            thresholds = np.where(
                overflow[:, -1], -math.inf, np.nextafter(scores[:, -1], -math.inf)
            )
    return pa.record_batch(
        [np.repeat(query_ids, best.shape[2]), *map(np.ravel, best)], _TOP_K_SCHEMA
    )


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Deduplicate sorted rows by id, yielding batches of only candidates or only queries."""
    last_ids = {}
    for batch in batches:
        for is_query in batch["is_query"].unique().to_pylist():
            sub_batch = batch.filter(np.asarray(batch["is_query"]) == is_query)
            ids = sub_batch["vec_id"].to_numpy()
            is_new = arrays.run_start_mask(ids)
            is_new[0], last_ids[is_query] = ids[0] != last_ids.get(is_query), ids[-1]
            yield is_query, sub_batch.filter(is_new)


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows; the last may be smaller."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        stop = table.num_rows - table.num_rows % batch_size
        yield from (
            table.slice(start, batch_size) for start in range(0, stop, batch_size)
        )
        buffered = table.slice(stop).to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _split_by_magnitude(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split vectors into inliers and outliers, returning ``(ids, matrix)`` for each non-empty group."""
    ids = table["vec_id"].to_numpy()
    matrix = _to_matrix(table)
    is_inlier = np.abs(matrix).max(axis=1, initial=0) <= _OUTLIER_THRESHOLD
    return [(ids[mask], matrix[mask]) for mask in (is_inlier, ~is_inlier) if mask.any()]


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = np.diff(arrays.list_bounds(vectors))
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
