"""Exact top-k search by inner product, with cover trees over both the queries and the data.

Both sides are hash-partitioned by id into blocks of bounded size, so duplicate vectors cannot cause task skew,
and each block is indexed once. Each query tree first searches one data tree to get a lower bound on each query's
kth score. It then searches the remaining trees, using those bounds to prune from the roots down and emitting only
the few candidates that meet them.

Vectors that are null, have a null id, or contain a null or non-finite component are dropped. Shorter vectors are
padded with zeros. A query is not compared with rows that have its own id, duplicate rows count separately, ties go
to the smaller id, and a query with fewer than k candidates returns them all.
"""

import io
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from docketry.llm.batches import positions_within
from docketry.llm.cover_tree import CoverTree, DualTreeSearch
from docketry.operators.joins import top_n_per_key
from docketry.sources.scratch import checkpoint_to_parquet

BLOCK_COMPONENTS = 1 << 19
# Query trees per salt bucket (`lane`). Each data tree is replicated to every bucket, which bounds a task's input.
TREES_PER_LANE = 16


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` vectors as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. If both have integer embeddings, scores are exact and must fit a
    bigint; otherwise they are doubles. A block holds about `block_components` vector components.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    inputs = [
        checkpoint_to_parquet(_filter_valid_vectors(df, numeric_type))
        for df in (queries, vectors)
    ]
    sizes = [
        df.agg(F.count("*"), F.max(F.array_size("embedding"))).first() for df in inputs
    ]
    dim = max(max_length or 1 for _, max_length in sizes)
    n_query_blocks, n_data_blocks = (
        1 + n_rows * dim // block_components for n_rows, _ in sizes
    )
    query_trees, data_trees = (
        _build_block_indexes(*args, dim)
        for args in zip(inputs, (n_query_blocks, n_data_blocks))
    )

    def search_rounds(
        query_df: DataFrame, first_round: int, last_round: int
    ) -> DataFrame:
        """In round t, search query block b against data block (b + t) % n_data_blocks."""
        probes = query_df.withColumn(
            "turn", F.explode(F.sequence(F.lit(first_round), F.lit(last_round)))
        )
        n_salts = -(
            -n_query_blocks
            * (last_round - first_round + 1)
            // (n_data_blocks * TREES_PER_LANE)
        )
        salt = F.pmod(F.xxhash64("block"), F.lit(n_salts))
        target_block = (F.col("block") + F.col("turn")) % n_data_blocks
        replicas = data_trees.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        combined = replicas.unionByName(
            probes.withColumns({"lane": salt, "block": target_block}),
            allowMissingColumns=True,
        )
        return (
            combined.repartition("block", "lane")
            .sortWithinPartitions("block", F.isnotnull("floors"))
            .select("block", "index", "floors")
            .mapInArrow(
                partial(_search_blocks, k),
                f"query_id bigint, vec_id bigint, score {numeric_type}",
            )
        )

    matches = checkpoint_to_parquet(
        search_rounds(query_trees.withColumn("floors", _empty_score_bounds()), 0, 0)
    )
    if n_data_blocks > 1:
        kth_matches = _rank_matches(matches, k).filter(F.col("rank") == k)
        bounds = F.collect_list(
            F.struct("query_id", F.col("score").cast("double").alias("floor"))
        ).alias("floors")
        with_bounds = query_trees.join(
            kth_matches.groupBy(_block("query_id", n_query_blocks)).agg(bounds),
            "block",
            "left",
        )
        matches = matches.union(
            search_rounds(
                with_bounds.withColumn(
                    "floors", F.coalesce("floors", _empty_score_bounds())
                ),
                1,
                n_data_blocks - 1,
            )
        )
    return _rank_matches(matches, k)


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def _filter_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
    )
    return typed.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))


def _build_block_indexes(df: DataFrame, n_blocks: int, dim: int) -> DataFrame:
    """Return one row per `block`, with its ids and cover tree serialized in `index`."""

    def build_index(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        vectors = block["embedding"].combine_chunks()
        values = vectors.flatten().to_numpy()
        lengths = vectors.value_lengths().to_numpy()
        points = np.zeros((len(block), dim), values.dtype)
        points[np.repeat(np.arange(len(block)), lengths), positions_within(lengths)] = (
            values
        )
        tree = CoverTree.build(points)
        index = io.BytesIO()
        np.savez(index, ids=block["vec_id"].to_numpy()[tree.order], **vars(tree))
        return pa.table({"block": block["block"][:1], "index": [index.getvalue()]})

    partitioned = df.select("*", _block("vec_id", n_blocks)).repartition(
        n_blocks, "block"
    )
    return checkpoint_to_parquet(
        partitioned.groupBy("block").applyInArrow(
            build_index, "block bigint, index binary"
        )
    )


def _search_blocks(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each query tree against the data tree of its block.

    Each data tree must come directly before its query trees, so only two trees are in memory at a time.
    """
    data_block = None
    for batch in batches:
        for block, index, bounds in zip(*batch.columns):
            arrays = dict(np.load(io.BytesIO(index.as_py())))
            ids, tree = arrays.pop("ids"), CoverTree(**arrays)
            if not bounds.is_valid:
                data_block, data_ids, data_tree = block, ids, tree
            elif block == data_block:
                bounds_by_query = {
                    row["query_id"]: row["floor"] for row in bounds.as_py()
                }
                initial_bounds = np.array(
                    [
                        bounds_by_query.get(query_id, -np.inf)
                        for query_id in ids.tolist()
                    ]
                )
                matches = DualTreeSearch(
                    tree, ids, initial_bounds, data_tree, data_ids, k
                ).run()
                yield pa.record_batch(matches, ["query_id", "vec_id", "score"])


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_key(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _block(id_column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(n_blocks)).alias("block")


def _empty_score_bounds() -> Column:
    return F.array().cast("array<struct<query_id: bigint, floor: double>>")
