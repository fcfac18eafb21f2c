"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-hash node among itself and its neighbours as its leader, and edges
are relabelled to connect the leaders. This removes a constant fraction of the nodes on average, so even a long chain
converges in a logarithmic number of iterations. Each iteration first contracts edges locally within each partition.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.relational import join_lookup
from paysieve.sources.folders import materialize

_ARROW_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that has a neighbour in the bigint ``(src, dst)`` edges.

    Each component is identified by the id of one of its nodes.
    """
    leader_maps = []
    for iteration in count():
        edges = materialize(
            _contract_within_partitions(edges.filter("src != dst"), iteration), "edges"
        )
        if leader_maps and edges.isEmpty():
            break
        leader_maps.append(materialize(_choose_leaders(edges, iteration), "leaders"))
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "src", leader_maps[-1]), "dst", leader_maps[-1]
        )
        edges = edges.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        ).distinct()

    leaders = leader_maps.pop()
    while leader_maps:
        leaders = _replace_with_leaders(leader_maps.pop(), "leader", leaders)
    return leaders.withColumnRenamed("leader", "component")


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, option)"
    )
    priority = F.xxhash64(F.lit(iteration), "option")
    return candidates.groupBy("node").agg(F.min_by("option", priority).alias("leader"))


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged."""
    joined = join_lookup(
        df,
        leaders.select(F.col("node").alias(node_col), F.col("leader").alias("_next")),
        [node_col],
    )
    return joined.withColumn(node_col, F.coalesce("_next", node_col)).drop("_next")


def _contract_within_partitions(edges: DataFrame, iteration: int) -> DataFrame:
    priorities = (
        F.xxhash64(F.lit(iteration), endpoint).alias(f"{endpoint}_priority")
        for endpoint in ("src", "dst")
    )
    return edges.select("src", "dst", *priorities).mapInArrow(
        _contract_to_stars, "src bigint, dst bigint"
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each bounded chunk of edges as one star graph per component, centred on its lowest-priority node."""
    while chunk := list(islice(batches, _ARROW_BATCHES_PER_CHUNK)):
        src, dst, src_priority, dst_priority = (
            values.to_numpy() for values in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        priority_order = np.argsort(
            np.concatenate([src_priority, dst_priority])[first_indices]
        )
        nodes = nodes[priority_order]
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
        roots = nodes[find_component_roots(len(nodes), endpoints)]
        yield pa.record_batch(
            {"src": nodes[roots != nodes], "dst": roots[roots != nodes]}
        )


def find_component_roots(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component using vectorised union-find. Nodes are numbered from 0."""
    roots = np.arange(num_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots
