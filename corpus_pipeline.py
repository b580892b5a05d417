"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All stages except
the last preserve their input columns. Handling of nulls, long texts, duplicate rows and empty tables is defined
by each stage's operator.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import bpe, kneser_ney, pii, queries, simhash
from docketry.llm.corpus import read_corpus
from docketry.operators.sizing import repartition_if_small
from docketry.sources.scratch import checkpoint_to_parquet, temporary_copies


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a language model trained on the trusted documents."""
    docs = repartition_if_small(docs)
    return kneser_ney.filter_by_perplexity(
        docs, queries.fit_quality_model(docs, data_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return simhash.drop_near_duplicates(repartition_if_small(docs))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` for the modified texts."""
    report_col = f"replaced_{uuid.uuid4().hex}"
    pseudonymized = pii.pseudonymize(
        repartition_if_small(docs), queries.get_surrogate_secret(spark), report_col
    )
    n_chars = F.when(F.array_size(report_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized.withColumn("n_chars", n_chars).drop(report_col)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the training mix. A document appears once each time it is sampled and keeps its original ID."""
    return queries.TRAINING_MIX.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's `token_ids`, its token count and the SHA-256 digest of the decoded text."""
    return bpe.round_trip(
        repartition_if_small(docs), queries.load_word_tokenizer()
    ).select(
        "doc_id",
        "token_ids",
        F.array_size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mix_sources", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, checkpointing to Parquet between stages.

    Only the last stage's input is retained; earlier checkpoints are cleaned up.
    """
    docs = read_corpus(spark, data_dir, "documents")
    *initial_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    with temporary_copies(spark) as temp_checkpoint:
        for stage in initial_stages:
            docs = temp_checkpoint(stage(spark, docs, data_dir))
        docs = checkpoint_to_parquet(penultimate_stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)
