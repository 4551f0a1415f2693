"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the lowest hash among itself and its neighbours,
then relabels the edges. The graph shrinks by a constant factor on average, so even a long chain
takes a logarithmic number of iterations. Each hash seed is used for two consecutive iterations,
which fully contracts a star of any size. No task ever holds a whole component or adjacency list.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.relational import record, skew_safe_join
from ledgermill.sources.scratch import Scratch
from ledgermill.tasks import map_batches


def with_components(
    nodes: DataFrame,
    key: str,
    edges: DataFrame,
    scratch: Scratch,
    max_local_edges: int = 0,
) -> DataFrame:
    """Add a ``component`` column that is equal for two rows if and only if a path connects them.

    ``edges`` holds undirected pairs of ``key`` values in the columns ``node`` and ``neighbour``.
    A component's ID is the key of one of its members. Iterations run eagerly and each is staged to
    ``scratch``, so a lost executor costs at most one iteration. Edges are counted before each one;
    once ``max_local_edges`` or fewer remain, a single-task union-find replaces the rest.
    """
    mappings: list[DataFrame] = []
    while edge_count := (edges := scratch.stage(_normalize_edges(edges))).count():
        if edge_count <= max_local_edges:
            node_type = dict(edges.dtypes)["node"]
            last_mapping = map_batches(
                edges.coalesce(1),
                _union_find,
                f"source {node_type}, target {node_type}",
            )
            mappings.append(scratch.stage(last_mapping))
            break
        mapping = scratch.stage(
            _compute_contraction_map(edges, seed=len(mappings) // 2)
        )
        edges = _remap_nodes(_remap_nodes(edges, "node", mapping), "neighbour", mapping)
        mappings.append(mapping)

    # Later mappings are smaller, so composing them in reverse order keeps the total work linear.
    labelled = nodes.withColumn("component", F.col(key))
    while len(mappings) > 1:
        last_mapping = mappings.pop()
        mappings[-1] = _remap_nodes(mappings[-1], "target", last_mapping)
    return _remap_nodes(labelled, "component", mappings[0]) if mappings else labelled


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    ordered = edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    )
    return ordered.where("node != neighbour").distinct()


def _compute_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    node = F.col("node")
    neighbour = F.col("neighbour")
    ranked = [
        record(rank=F.xxhash64(endpoint, F.lit(seed)), end=endpoint)
        for endpoint in (node, neighbour)
    ]
    return (
        edges.select(
            F.explode(F.array(node, neighbour)).alias("source"), node, neighbour
        )
        .groupBy("source")
        .agg(F.min(F.least(*ranked))["end"].alias("target"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    parent = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node], node = parent[parent_node], parent_node
        return node

    for batch in batches:
        for node, neighbour in zip(*batch.to_pydict().values()):
            parent[find_root(neighbour)] = find_root(node)
    return ((node, find_root(node)) for node in parent)


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        F.col("source").alias(column), F.col("target").alias("_moved")
    )
    joined = skew_safe_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).select(*df.columns)
