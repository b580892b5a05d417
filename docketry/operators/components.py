"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import lookup_join
from docketry.sources.scratch import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (columns `a` and `b`) with a member of its `component`.

    Each iteration merges every node into the lowest-hash node reachable within a batch of edges, then
    relabels the edges. This removes a constant fraction of the nodes regardless of the graph's shape, so even
    a long chain takes a logarithmic number of iterations, and fully contracted components need no further
    work. No task holds more than one Arrow batch. Nodes with only self-loops are excluded.
    """
    remaining_edges = checkpoint_to_parquet(_deduplicate_edges(edges))
    contractions: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        leaders = checkpoint_to_parquet(
            _select_leaders(remaining_edges, seed=len(contractions))
        )
        contractions.append(leaders)
        remaining_edges = checkpoint_to_parquet(
            _deduplicate_edges(
                _relabel(_relabel(remaining_edges, "a", leaders), "b", leaders)
            )
        )

    labels = (
        contractions.pop() if contractions else _select_leaders(remaining_edges, seed=0)
    )
    while contractions:
        labels = _relabel(contractions.pop(), "component", labels)
        if contractions:
            labels = checkpoint_to_parquet(labels)
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of the node in `node_col`. An isolated node is its own component."""
    return _relabel(
        df.withColumn("component", F.col(node_col)),
        "component",
        connected_components(edges),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_cols = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"draw_{endpoint}")
        for endpoint in ("a", "b")
    ]
    hashed_edges = edges.select("a", "b", *hash_cols).sortWithinPartitions("a")
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = hashed_edges.mapInPandas(
        _label_batch_components, f"node {node_type}, draw bigint, leader {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("draw", "leader"))["leader"].alias("component")
    )


def _label_batch_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on each batch of edges, labelling each node with the lowest (hash, node) in its component."""
    parents: dict[tuple, tuple] = {}

    def find_root(hashed_node: tuple) -> tuple:
        while (parent := parents.setdefault(hashed_node, hashed_node)) != hashed_node:
            parents[hashed_node], hashed_node = parents[parent], parent
        return hashed_node

    for batch in batches:
        parents.clear()
        for a, b, hash_a, hash_b in batch.itertuples(index=False):
            min_root, max_root = sorted(
                (find_root((hash_a, a)), find_root((hash_b, b)))
            )
            parents[max_root] = min_root
        yield pd.DataFrame(
            [(hashed_node[1], *find_root(hashed_node)) for hashed_node in parents],
            columns=["node", "draw", "leader"],
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = lookup_join(df, label_lookup, [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
