"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering (Qin and Xiao, VLDB 2018).

The 64 bits are split into a ring of segments. If two fingerprints are within Hamming distance `distance`, some
segment starts a chain whose first k segments differ in at most k / segments of that distance, for every k. The
first few segments have a threshold of zero and form the join key. The next few have a threshold of one bit, so
one half of them also matches exactly and extends the key: to 40 bits at distance 2, which keeps random
collisions rare among tens of billions of texts. Candidate pairs are filtered on the remaining prefix thresholds
before all bits are compared.

Identical fingerprints are deduplicated into one node. Oversized buckets, such as those from large clusters of
near duplicates, skip the self-join: their members are linked through shared midpoints instead, which finds the
same groups in time linear in the bucket size.

A text with no words, including null, has fingerprint zero and is linked like any other. Every input row gets a
result, including duplicates, and empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import (
    hash_strings,
    map_batches,
    positions_within,
    split_words,
    text_slices,
)
from docketry.llm.corpus import select_ids_and_texts, exclude_doc_ids
from docketry.operators.components import connected_components
from docketry.operators.joins import lookup_join
from docketry.sources.scratch import checkpoint_to_parquet

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
DEFAULT_DISTANCE = 2
# Above this distance, each fingerprint has too many candidate midpoints to enumerate.
MAX_DISTANCE = 6
MAX_BUCKET_SIZE = 64
SLICE_BYTES = 1 << 20


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute the SimHash `fingerprint` of each `doc_id`: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased first. Repeated shingles count each time, and a text with fewer than
    `shingle_words` words is a single shingle.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words)
    return map_batches(
        select_ids_and_texts(docs), fingerprint_fn, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    distance: int = DEFAULT_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) that transitively connect all distinct `fingerprint` values within `distance` bits.

    `max_bucket_size` is the largest bucket that is self-joined. It affects performance, never the connected
    components.
    """
    chains = _chain_masks(distance)
    masks = _mask_array(key for key, _ in chains)
    entries = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("chain", "mask")
    ).select(
        "fingerprint",
        "chain",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
    )
    bucket_keys = ["chain", "key"]
    candidate_buckets = checkpoint_to_parquet(
        entries.groupBy(*bucket_keys).count().filter(F.col("count") > 1)
    )
    members = checkpoint_to_parquet(
        lookup_join(entries, candidate_buckets, bucket_keys)
    )

    small_bucket_members = members.filter(F.col("count") <= max_bucket_size)
    a, b = (
        small_bucket_members.select(*bucket_keys, F.col("fingerprint").alias(side))
        for side in "ab"
    )
    diff_bits = F.col("a").bitwiseXOR(F.col("b"))

    def prefix_within_threshold(threshold: int) -> Column:
        prefix_mask = _mask_array(prefixes[threshold] for _, prefixes in chains)[
            F.col("chain")
        ]
        return F.bit_count(diff_bits.bitwiseAND(prefix_mask)) <= threshold

    is_candidate = reduce(
        and_, map(prefix_within_threshold, range(1, distance)), F.col("a") < F.col("b")
    )
    pairwise_edges = (
        a.join(b, bucket_keys)
        .filter(is_candidate & (F.bit_count(diff_bits) <= distance))
        .select("a", "b")
    )
    large_bucket_members = (
        members.filter(F.col("count") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    return pairwise_edges.unionByName(
        _link_by_midpoints(large_bucket_members, distance)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DEFAULT_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component."""
    return group_fingerprints(
        checkpoint_to_parquet(compute_fingerprints(docs, shingle_words)), distance
    )


def group_fingerprints(
    fingerprints: DataFrame,
    distance: int = DEFAULT_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`."""
    nodes = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    node_components = connected_components(
        find_near_duplicate_edges(nodes, distance, max_bucket_size)
    ).withColumnRenamed("node", "fingerprint")
    labelled_nodes = checkpoint_to_parquet(
        nodes.join(node_components, "fingerprint", "left")
    )
    has_component = F.col("component").isNotNull()
    component_ids = (
        labelled_nodes.filter(has_component)
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    connected_nodes = lookup_join(
        labelled_nodes.filter(has_component),
        checkpoint_to_parquet(component_ids),
        ["component"],
    )
    isolated_nodes = labelled_nodes.filter(~has_component).select(
        "fingerprint", F.col("first_id").alias("component_id")
    )
    components = isolated_nodes.unionByName(
        connected_nodes.select(*isolated_nodes.columns)
    )
    return lookup_join(
        fingerprints, checkpoint_to_parquet(components), ["fingerprint"]
    ).select(*fingerprints.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DEFAULT_DISTANCE,
) -> DataFrame:
    """Keep the rows of `docs` with the smallest id in their group or a null id, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    by_id = near_duplicate_groups(docs, shingle_words, distance).groupBy("doc_id")
    id_stats = by_id.agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    affected_ids = checkpoint_to_parquet(
        id_stats.filter(~F.col("stays") | (F.col("rows") > 1))
    )
    unaffected_docs = exclude_doc_ids(docs, affected_ids)
    repeated_ids = affected_ids.filter("stays").select(
        F.col("doc_id").alias("repeated_id")
    )
    if repeated_ids.isEmpty():
        return unaffected_docs
    repeated_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["repeated_id"], "left_semi"
    )
    return unaffected_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _fingerprint_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, SLICE_BYTES):
        words, word_counts = split_words(pc.ascii_lower(batch["text"]))
        shingle_counts = np.maximum(
            word_counts - shingle_words + 1, np.minimum(word_counts, 1)
        )
        doc_ends = np.repeat(np.cumsum(word_counts), shingle_counts)
        starts = (
            doc_ends
            - np.repeat(word_counts, shingle_counts)
            + positions_within(shingle_counts)
        )
        columns = [
            words.take(pa.array(starts + i, mask=starts + i >= doc_ends))
            for i in range(shingle_words)
        ]
        shingles = pc.binary_join_element_wise(
            *columns, pa.scalar(" ", words.type), null_handling="skip"
        )
        hashes = hash_strings(shingles, SEED).view(np.int64)

        nonempty_rows = np.flatnonzero(shingle_counts)
        offsets = (np.cumsum(shingle_counts) - shingle_counts)[nonempty_rows]
        thresholds = shingle_counts[nonempty_rows] // 2
        fingerprints = np.zeros(len(batch), np.int64)
        for bit in range(FINGERPRINT_BITS):
            fingerprints[nonempty_rows] |= (
                np.add.reduceat(hashes >> bit & 1, offsets) > thresholds
            ).astype(np.int64) << bit
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _chain_masks(distance: int) -> list[tuple[int, list[int]]]:
    """Return each chain's join key mask and, per threshold, the mask of the longest prefix it applies to."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(
            f"The distance must lie between 0 and {MAX_DISTANCE}, not {distance}"
        )
    num_segments = 4 * max(distance, 1)
    segments = [
        (1 << FINGERPRINT_BITS * (i + 1) // num_segments)
        - (1 << FINGERPRINT_BITS * i // num_segments)
        for i in range(num_segments)
    ]
    chains = []
    for start in range(num_segments):
        ring = segments[start:] + segments[:start]
        prefixes = [sum(ring[: 4 * threshold + 3]) for threshold in range(distance)]
        chains += [
            (sum(ring[:3] + half), prefixes) for half in (ring[3:7:2], ring[4:7:2])
        ]
    return chains


def _link_by_midpoints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints that share a midpoint to the smallest fingerprint within half of `distance` of it.

    Any two fingerprints within `distance` bits share such a midpoint in Hamming space.
    """
    radius = (distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), size)
    ]
    probes = fingerprints.select(
        "fingerprint", F.explode(_mask_array(flip_masks)).alias("flip")
    )
    representative = F.min(
        F.when(F.bit_count("flip") <= distance // 2, F.col("fingerprint"))
    )
    by_midpoint = probes.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    neighbourhoods = by_midpoint.agg(
        representative.alias("a"), F.collect_list("fingerprint").alias("around")
    )
    return neighbourhoods.filter(F.col("a").isNotNull()).select(
        "a", F.explode(F.array_remove("around", F.col("a"))).alias("b")
    )


def _mask_array(masks: Iterable[int]) -> Column:
    """Convert unsigned masks to a constant bigint array column."""
    signed = np.fromiter(masks, np.uint64).view(np.int64)
    return F.split(F.lit(" ".join(map(str, signed))), " ").cast("array<bigint>")
