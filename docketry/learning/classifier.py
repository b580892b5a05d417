"""Multinomial naive Bayes classifier over token features.

Training needs only counts, so it is a single aggregation, and the model is a table of observed token-label pairs.
Rows are scored in blocks: a join gives each block one copy of the weights for each distinct token it contains.
Results do not depend on row order or partitioning.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from docketry.sources.scratch import checkpoint_to_parquet

SMOOTHING = 0.1
# Fixed-point units per nat. Weights are summed as integers so that the order of addition cannot affect ties.
UNITS = 1 << 30
TOKENS_PER_BLOCK = 1 << 20
# Each block is scored in batches that hold roughly this many weights and sums in memory.
WEIGHTS_AT_ONCE = 1 << 16


def categorical_token(name: str, value: Column) -> Column:
    """Encode a named categorical feature as a token. Null gets its own token."""
    return F.concat_ws("=", F.lit(f"#{name}"), value.cast("string"))


def binned_token(name: str, value: Column, bin_width: float) -> Column:
    """Bin a numeric feature by `bin_width` and encode the bin as a token."""
    return categorical_token(name, F.rint(value / bin_width).try_cast("int"))


def classify(
    rows: DataFrame, label: str, is_training: Column, prediction_col: str
) -> DataFrame:
    """Learn `label` from the `tokens` of the training rows, then replace `tokens` with `prediction_col` in all rows.

    Each row gets the most likely label among those it shares a token with, falling back to the most frequent label.
    The prediction is null only if there are no labeled training rows.
    """
    tokens = F.sort_array(F.transform("tokens", lambda token: F.xxhash64(token)))
    features = checkpoint_to_parquet(
        rows.withColumns({"tokens": tokens, "_row": F.monotonically_increasing_id()})
    )
    examples = features.filter(is_training & F.isnotnull(label)).select(
        F.col(label).alias("label"), "tokens"
    )
    labels = checkpoint_to_parquet(
        examples.groupBy("label").agg(
            F.count("*").alias("examples"), F.sum(F.array_size("tokens")).alias("uses")
        )
    )
    most_frequent = labels.orderBy(F.desc("examples"), "label").first()

    output_cols = [name for name in rows.columns if name != "tokens"]
    scored = _with_most_likely_label(
        features,
        output_cols,
        _compute_token_weights(examples, labels),
        labels.schema["label"],
    )
    prediction = F.coalesce(
        "_likeliest", F.lit(most_frequent and most_frequent.label)
    ).cast("string")
    return scored.select(*output_cols, prediction.alias(prediction_col))


def _compute_token_weights(examples: DataFrame, labels: DataFrame) -> DataFrame:
    """Collect each token's observed labels, each with a log-likelihood `weight` relative to an `unseen` token."""
    pairs = examples.select(F.explode("tokens").alias("token"), "label")
    counts = checkpoint_to_parquet(pairs.groupBy("token", "label").count())
    vocab_size = counts.select("token").distinct().count()
    entry = F.struct(
        (F.log1p(F.col("count") / SMOOTHING) * UNITS).cast("bigint").alias("weight"),
        F.log("examples").alias("prior"),
        F.log(SMOOTHING / (F.col("uses") + SMOOTHING * vocab_size)).alias("unseen"),
        "label",
    )
    return (
        counts.join(labels, "label")
        .groupBy("token")
        .agg(F.collect_list(entry).alias("evidence"))
    )


def _with_most_likely_label(
    features: DataFrame,
    output_cols: list[str],
    token_weights: DataFrame,
    label: StructField,
) -> DataFrame:
    """Return each row's `output_cols` and `_likeliest` label. Larger inputs use more blocks rather than larger ones."""
    total_size = features.agg(
        F.count("*") + F.coalesce(F.sum(F.array_size("tokens")), F.lit(0))
    ).first()[0]
    num_blocks = max(
        features.sparkSession.sparkContext.defaultParallelism,
        -(-total_size // TOKENS_PER_BLOCK),
    )
    block_rows = features.select(
        *output_cols,
        "tokens",
        F.pmod(F.xxhash64("_row"), F.lit(num_blocks)).alias("_block"),
    )
    block_tokens = block_rows.select(
        F.col("_block").alias("_wanted_by"), F.explode("tokens").alias("token")
    ).distinct()
    block_models = (
        block_tokens.join(token_weights, "token")
        .repartition(num_blocks, "_wanted_by")
        .groupBy("_wanted_by")
    )

    def score_block(block: pa.Table, model: pa.Table) -> pa.Table:
        return block.select(output_cols).append_column(
            "_likeliest", _likeliest(block["tokens"].combine_chunks(), model)
        )

    schema = StructType(
        [
            *(features.schema[name] for name in output_cols),
            StructField("_likeliest", label.dataType),
        ]
    )
    return (
        block_rows.repartition(num_blocks, "_block")
        .groupBy("_block")
        .cogroup(block_models)
        .applyInArrow(score_block, schema)
    )


def _likeliest(tokens: pa.ListArray, model: pa.Table) -> pa.Array:
    """Return the most likely label per token list, or null if no token is known. Ties go to the greater label."""
    evidence = model["evidence"].combine_chunks()
    weights, log_prior, log_unseen, entry_labels = evidence.flatten().flatten()
    if not len(entry_labels):
        return pa.nulls(len(tokens), entry_labels.type)
    labels = entry_labels.unique().sort()
    log_prior, log_unseen = (
        values.take(pc.index_in(labels, entry_labels)).to_numpy()
        for values in (log_prior, log_unseen)
    )
    weights = weights.to_numpy()
    label_idx = pc.index_in(entry_labels, labels).to_numpy()

    matches = pc.index_in(tokens.flatten(), model["token"])
    row_idx = tokens.value_parent_indices().filter(matches.is_valid()).to_numpy()
    token_idx = matches.drop_null().to_numpy()
    lengths = evidence.value_lengths().to_numpy()
    end_offsets = np.cumsum(lengths)
    num_known = np.bincount(row_idx, minlength=len(tokens))
    batch_ids = (
        np.cumsum(np.bincount(row_idx, lengths[token_idx], len(tokens)) + len(labels))
        // WEIGHTS_AT_ONCE
    )

    best_idx = np.zeros(len(tokens), np.int64)
    for start, end in pairwise(
        [*np.unique(batch_ids, return_index=True)[1], len(tokens)]
    ):
        batch = slice(*np.searchsorted(row_idx, [start, end]))
        entry_counts = lengths[token_idx[batch]]
        entry_idx = np.repeat(
            end_offsets[token_idx[batch]] - np.cumsum(entry_counts), entry_counts
        ) + np.arange(entry_counts.sum())
        flat_idx = (
            np.repeat((row_idx[batch] - start) * len(labels), entry_counts)
            + label_idx[entry_idx]
        )
        weight_sums = np.zeros((end - start, len(labels)), np.int64)
        np.add.at(weight_sums.reshape(-1), flat_idx, weights[entry_idx])
        scores = (
            log_prior + num_known[start:end, None] * log_unseen + weight_sums / UNITS
        )
        best_idx[start:end] = (
            len(labels)
            - 1
            - np.where(weight_sums > 0, scores, -np.inf)[:, ::-1].argmax(axis=1)
        )
    return labels.take(pa.array(best_idx, mask=num_known == 0))
