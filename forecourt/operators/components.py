"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize, make_loop_materializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative of its ``component``.

    Each iteration merges every node into a random leader that it is connected to. This shrinks the
    graph by at least a constant factor, so even a long chain takes O(log n) iterations.
    """
    edges = edges.toDF("a", "b")
    leader_mappings = []
    materialize_iteration = make_loop_materializer()
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize_iteration(_contract_edges(edges, leaders))

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = leaders.join(
            components.toDF("leader", "later"), "leader", "left"
        ).select("node", F.coalesce("later", "leader"))
    return components.toDF("node", "component")


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the lowest-hash node reachable within any single edge batch."""

    def find_candidate_leaders(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = pd.concat(
                [batch.set_index(endpoint)[f"hash_{endpoint}"] for endpoint in "ab"]
            )
            hashes = hashes[~hashes.index.duplicated()].sort_values()
            nodes = hashes.index
            roots = find_component_roots(
                *(nodes.get_indexer(batch[endpoint]) for endpoint in "ab"), len(nodes)
            )
            yield pd.DataFrame(
                {"node": nodes, "hash": hashes.array[roots], "leader": nodes[roots]}
            )

    node_type = edges.schema["a"].dataType.simpleString()
    # Sort so that adjacent edges end up in the same batch.
    return (
        edges.sortWithinPartitions("a")
        .withColumns(
            {f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInPandas(
            find_candidate_leaders, f"node {node_type}, hash bigint, leader {node_type}"
        )
        .groupBy("node")
        .agg(F.min(F.struct("hash", "leader"))["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "of_a"), "a")
        .join(leaders.toDF("b", "of_b"), "b")
        .where(F.col("of_a") != F.col("of_b"))
        .select(
            F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b")
        )
        .distinct()
    )
