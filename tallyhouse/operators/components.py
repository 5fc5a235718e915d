"""Connected components by randomised contraction, with union-find within each block of edges.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020), except
that a node's leader can be any node reachable within a block, not just a direct neighbour.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.salting import salted_lookup
from tallyhouse.sources.scratch import materialise

BLOCK_BYTES = 2**24
EDGE_COLUMNS = ("a", "b")

# Pickle this module by value so that executors can run union-find without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the `component` of each `node` in a two-column edge list, ignoring self-loops.

    The label is an arbitrary node of the component. Each iteration gives every node a pseudorandom
    priority (`lot`) and replaces it with its leader: the node with the smallest priority value
    reachable within any single block of edges. This removes a constant fraction of the nodes for
    any graph topology, so even long chains need at most a logarithmic number of iterations. Each
    iteration is materialised and is smaller than the previous one.

    A task holds about `block_bytes` of edges at a time. This affects the number of iterations but
    not the components. A high-degree node's edges can span blocks and are never gathered together.
    """
    graph = _materialize_edges(edges.toDF(*EDGE_COLUMNS))
    leader_mappings = []
    while not graph.isEmpty():
        leader_mappings.append(
            materialise(
                _elect_leaders(graph, len(leader_mappings), block_bytes), "leaders"
            )
        )
        graph = _materialize_edges(_contract_edges(graph, leader_mappings[-1]))

    labels = leader_mappings.pop() if leader_mappings else graph
    for leaders in reversed(leader_mappings):
        labelled = salted_lookup(
            leaders, labels.toDF("leader", "label"), ["leader"], "left"
        )
        label = F.coalesce("label", "leader").alias("label")
        labels = materialise(labelled.select("node", label), "components")
    return labels.toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate undirected edges and materialise the result as a table.

    A checkpoint would carry over the plan's size estimate, which compounds with every iteration.
    """
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least(*EDGE_COLUMNS), F.greatest(*EDGE_COLUMNS)
    )
    return materialise(canonical_edges.toDF(*EDGE_COLUMNS).distinct(), "edges")


def _elect_leaders(graph: DataFrame, seed: int, block_bytes: int) -> DataFrame:
    """Map each `node` to the `leader` with the smallest priority value across its blocks."""
    node_type = graph.schema["a"].dataType.simpleString()
    with_priorities = graph.withColumns(
        {
            f"{endpoint}_lot": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in EDGE_COLUMNS
        }
    )
    candidates = with_priorities.mapInArrow(
        partial(_propose_leaders, block_bytes=block_bytes),
        f"node {node_type}, lot long, leader {node_type}",
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("lot", "leader"))["leader"].alias("leader")
    )


def _contract_edges(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    edges = graph
    for endpoint in EDGE_COLUMNS:
        joined = salted_lookup(
            edges, leaders.toDF(endpoint, "leader"), [endpoint], like=graph
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges


def _propose_leaders(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block, buffered_bytes = [], 0
    for batch in batches:
        block.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield _find_block_leaders(pa.Table.from_batches(block))
            block, buffered_bytes = [], 0
    if block:
        yield _find_block_leaders(pa.Table.from_batches(block))


def _find_block_leaders(edges: pa.Table) -> pa.RecordBatch:
    """Return each node in a block with its block-local leader and that leader's priority."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[node_indices] = np.concatenate([edges["a_lot"], edges["b_lot"]])
    sort_order = np.argsort(priorities)
    roots = _union_find(
        np.argsort(sort_order)[node_indices].reshape(2, -1), len(priorities)
    )
    nodes = endpoints.dictionary.take(sort_order)
    return pa.record_batch(
        {
            "node": nodes,
            "lot": priorities[sort_order][roots],
            "leader": nodes.take(roots),
        }
    )


def _union_find(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Run vectorised union-find: link each root to its smallest neighbour, then compress paths."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
