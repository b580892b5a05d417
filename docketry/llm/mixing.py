"""Mix sources to target weights, producing shards that each resemble a random sample of the whole mix.

1. Each source gets a target word count, which determines an exact quota of equal-sized blocks.
2. The range of output shards is recursively bisected. At each tree node, one multivariate hypergeometric draw
   splits the node's blocks of each source between the two halves. This is equivalent to a global shuffle of the
   blocks and meets every quota exactly, while no task holds more than one count per source.
3. Each source's documents are concatenated in a seeded random order, once per epoch, and split into blocks. Each
   shard takes a disjoint range from a permutation of these blocks and shuffles their documents locally.

All randomness derives from the seed and the data, so reruns and task retries are deterministic. A null source is
treated as its own source, and null text has zero words. Duplicate rows (same id, source and text) all count and
are sampled together. Empty input produces an empty mix.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.corpus import WORD_PATTERN, count_matches, sanitized_text
from docketry.operators.joins import lookup_join
from docketry.sources.scratch import checkpoint_to_parquet

NODE_SCHEMA = (
    "first_shard bigint, shards bigint, source_id int, first_draw bigint, draws bigint"
)
LEVELS_PER_STAGE = 6
# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
STRIDE = 2_654_435_761
# Approximate cap on the block count, enforced by growing the block size. NumPy samples from fewer than 10^9 items.
MAX_BLOCKS = 1 << 29
DOCS_PER_BUCKET = 64

# Builds a weight column for a table with one row per `source` and its `source_id` (rank by code point, nulls last).
Weights = Callable[[DataFrame], Column]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using `default` for unlisted sources."""
    pairs = [item for name, weight in weights.items() for item in (name, float(weight))]
    return lambda sources: F.coalesce(
        F.create_map(*map(F.lit, pairs))[sources["source"]], F.lit(default)
    )


def repeating_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in `cycle` round-robin, in `source_id` order."""
    return lambda sources: F.lit([float(weight) for weight in cycle])[
        sources["source_id"] % len(cycle)
    ]


@dataclass(frozen=True)
class Mixture:
    """Weighted mix with a budget of `volume` times the corpus word count and at most `max_epochs` passes per source.

    If a source cannot meet its share, the shortfall is redistributed to the others by weight. Documents are never
    truncated, so a source meets its target to within half a document, and usually to within a few words. The
    sources table (one row per source) is sorted in a single task.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 4096
    shard_words: int = 4_000_000
    min_shards: int = 64
    seed: int = 0

    def account(self, docs: DataFrame) -> DataFrame:
        """Report each row's `doc_id`, `source`, `size`, `source_size`, source `target`, words `taken` and `shards`."""
        doc_sizes, sources, assignments = self._plan(docs)
        doc_shards = assignments.groupBy("doc").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shards = F.coalesce("shards", F.array())
        rows = _with_source(doc_sizes, sources).join(doc_shards, "doc", "left")
        return rows.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.array_size(shards)).alias("taken"),
            "doc.source",
            shards.alias("shards"),
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per time it is sampled. Each shard is in one partition, in shuffled order."""
        _, _, assignments = self._plan(docs)
        rows = docs.select(_document_key(), F.struct("*").alias("row")).join(
            checkpoint_to_parquet(assignments), "doc"
        )
        return (
            rows.repartition("shard")
            .sortWithinPartitions("shard", "place")
            .select("row.*")
        )

    def _plan(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return document sizes, source targets, and a `shard` and sort key (`place`) for each sample of a `doc`."""
        row_sizes = docs.select(
            _document_key(), count_matches(sanitized_text(), WORD_PATTERN).alias("size")
        )
        doc_sizes = checkpoint_to_parquet(
            row_sizes.groupBy("doc", "size").agg(F.count("*").alias("copies"))
        )
        sources = checkpoint_to_parquet(self._targets(doc_sizes))
        total_words = int(sources.agg(F.sum("target")).first()[0] or 0)
        block_words = max(self.block_words, total_words // MAX_BLOCKS)
        num_shards = max(self.min_shards, -(-total_words // self.shard_words))

        quotas = sources.select(
            "source_id", F.ceil(F.col("target") / block_words).alias("quota")
        ).filter("quota > 0")
        ranges = lookup_join(
            checkpoint_to_parquet(split_quotas(quotas, num_shards, self.seed)),
            quotas,
            ["source_id"],
        )
        draws = F.sequence("first_draw", F.col("first_draw") + F.col("draws") - 1)
        block = (
            F.col("draw") * STRIDE + F.pmod(self._random("source_id"), "quota")
        ) % F.col("quota")
        blocks = ranges.withColumn("draw", F.explode(draws)).select(
            "source_id", block.alias("block"), "shard"
        )
        assignments = self._laid_out(doc_sizes, sources, block_words).join(
            blocks, ["source_id", "block"]
        )
        return (
            doc_sizes,
            sources,
            assignments.select(
                "doc", "shard", self._random("doc", "epoch").alias("place")
            ),
        )

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's target word count by water-filling.

        Sources saturate in order of capacity per unit weight, and the rest share the remaining budget.
        """
        sources = doc_sizes.groupBy("doc.source").agg(
            F.sum(F.col("size") * F.col("copies")).alias("source_size"),
            F.count("*").alias("source_docs"),
        )
        ranked = sources.withColumn(
            "source_id",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        weighted = ranked.withColumn(
            "weight", F.greatest(self.weights(ranked), F.lit(0.0))
        )
        weight = F.col("weight")
        capacity = F.when(weight > 0, self.max_epochs * F.col("source_size")).otherwise(
            0
        )
        running_window = Window.orderBy(F.try_divide(capacity, weight), "source_id")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        remaining_words = self.volume * F.sum("source_size").over(full_window) - (
            F.sum(capacity).over(running_window) - capacity
        )
        remaining_weight = F.sum(weight).over(full_window) - (
            F.sum(weight).over(running_window) - weight
        )
        allocation_rates = weighted.withColumn(
            "offer", F.try_divide(remaining_words, remaining_weight)
        )
        target = F.least(
            capacity.cast("double"), weight * F.max("offer").over(full_window)
        )
        return allocation_rates.select(*ranked.columns, target.alias("target"))

    def _laid_out(
        self, doc_sizes: DataFrame, sources: DataFrame, block_words: int
    ) -> DataFrame:
        """Assign each `doc` to the `block` containing its midpoint, for each `epoch` where that is within the target.

        Running sums are computed at three levels: within small random buckets, across a group's buckets, and across
        a source's groups. This limits each window partition to roughly the square root of the source's size.
        """
        num_groups = F.ceil(F.sqrt(F.col("source_docs") / DOCS_PER_BUCKET))
        bucket = F.pmod(self._random("doc"), num_groups * num_groups)
        docs = _with_source(doc_sizes, sources).withColumns(
            {
                "words": F.col("size") * F.col("copies"),
                "group": bucket % num_groups,
                "bucket": bucket,
            }
        )

        def sum_preceding_words(
            partition_cols: Sequence[str], *order_cols: Column | str
        ) -> Column:
            return F.sum("words").over(
                Window.partitionBy(*partition_cols).orderBy(*order_cols)
            ) - F.col("words")

        keys = ["source_id", "group", "bucket"]
        buckets = checkpoint_to_parquet(
            docs.groupBy(*keys).agg(F.sum("words").alias("words"))
        )
        groups = buckets.groupBy(*keys[:2]).agg(F.sum("words").alias("words"))
        group_starts = groups.select(
            *keys[:2], sum_preceding_words(keys[:1], "group").alias("group_start")
        )
        bucket_start = F.col("group_start") + sum_preceding_words(keys[:2], "bucket")
        bucket_starts = buckets.join(group_starts, keys[:2]).select(
            *keys, bucket_start.alias("start")
        )

        midpoint = (
            F.col("start")
            + sum_preceding_words(keys, "overhang", self._random("doc"), "doc")
            + F.col("words") / 2
        )
        epochs = F.explode(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)))
        packed = docs.join(bucket_starts, keys).withColumn(
            "overhang", _overflow_size(keys)
        )
        doc_epochs = packed.withColumn("middle", midpoint).withColumn("epoch", epochs)
        offset = F.col("epoch") * F.col("source_size") + F.col("middle")
        return doc_epochs.filter(offset < F.col("target")).select(
            "doc", "epoch", "source_id", F.floor(offset / block_words).alias("block")
        )

    def _random(self, *columns: str) -> Column:
        return F.xxhash64(F.lit(self.seed), *columns)


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Split each `source_id`'s `quota` across shards, as disjoint ranges of length `draws` starting at `first_draw`.

    Shard sizes differ by at most one block. Each stage processes several tree levels, with one task per node.
    """
    nodes = quotas.select(
        F.lit(0).alias("first_shard"),
        F.lit(num_shards).alias("shards"),
        F.col("source_id").cast("int"),
        F.lit(0).cast("bigint").alias("first_draw"),
        F.col("quota").cast("bigint").alias("draws"),
    )
    for _ in range(0, (num_shards - 1).bit_length(), LEVELS_PER_STAGE):
        nodes = nodes.groupBy("first_shard").applyInArrow(
            lambda node: _split_node(node, seed), NODE_SCHEMA
        )
    return nodes.select(
        F.col("first_shard").alias("shard"), "source_id", "first_draw", "draws"
    )


def _split_node(node: pa.Table, seed: int) -> pa.Table:
    node = node.sort_by("source_id")
    source_ids = node["source_id"].to_numpy()
    constant_column = partial(np.full, len(source_ids), dtype=np.int64)

    def split(
        first_shard: int,
        num_shards: int,
        first_draw: np.ndarray,
        draws: np.ndarray,
        levels: int,
    ) -> Iterator[pa.Table]:
        if num_shards == 1 or not levels:
            columns = [
                constant_column(first_shard),
                constant_column(num_shards),
                source_ids,
                first_draw,
                draws,
            ]
            yield pa.table(columns, node.column_names).filter(draws > 0)
            return
        left_shards = num_shards // 2
        rng = np.random.default_rng([seed, first_shard, num_shards])
        left_draws = rng.multivariate_hypergeometric(
            draws, int(draws.sum()) * left_shards // num_shards
        )
        yield from split(first_shard, left_shards, first_draw, left_draws, levels - 1)
        yield from split(
            first_shard + left_shards,
            num_shards - left_shards,
            first_draw + left_draws,
            draws - left_draws,
            levels - 1,
        )

    first_shard = node["first_shard"][0].as_py()
    num_shards = node["shards"][0].as_py()
    return pa.concat_tables(
        split(
            first_shard,
            num_shards,
            node["first_draw"].to_numpy(),
            node["draws"].to_numpy(),
            LEVELS_PER_STAGE,
        )
    )


def _overflow_size(bucket_keys: Sequence[str]) -> Column:
    """Return the size of each document that does not fit in the bucket where its source's last epoch ends, else 0.

    Documents are packed greedily, largest first, to leave little unused capacity below the target.
    """
    words = F.col("words")
    bucket_window = Window.partitionBy(*bucket_keys)
    capacity = F.try_mod("target", "source_size") - F.col("start")
    is_last_bucket = capacity.between(0, F.sum(words).over(bucket_window))
    preceding_window = bucket_window.orderBy(words.desc(), "doc").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_sizes = F.collect_list(F.when(is_last_bucket, words)).over(
        preceding_window
    )
    remaining = F.aggregate(
        preceding_sizes,
        capacity,
        lambda acc, size: F.when(size <= acc, acc - size).otherwise(acc),
    )
    return F.when(is_last_bucket & (words > remaining), words).otherwise(0)


def _document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    fields = [
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(sanitized_text()).alias("digest"),
    ]
    return F.struct(*fields).alias("doc")


def _with_source(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    keyed_sources = sources.withColumn("key", F.struct("source")).drop("source")
    return lookup_join(
        doc_sizes.withColumn("key", F.struct("doc.source")), keyed_sources, ["key"]
    ).drop("key")
