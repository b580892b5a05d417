"""Queries that run each operator with its production settings on a full dataset in a data directory."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import bpe, kneser_ney, pii, quality_rules, search, simhash, warc
from docketry.llm.corpus import fold, read_corpus
from docketry.llm.mixing import Mixture, repeating_weights
from docketry.llm.pitman_yor import PitmanYor
from docketry.llm.toxicity import ToxicityModel
from docketry.operators.sizing import repartition_if_small
from docketry.sources.scratch import create_scratch_dir

TRAINING_MIX = Mixture(repeating_weights([3, 1, 2]), volume=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7
SURROGATE_SECRET_CONF = "spark.docketry.surrogateSecret"
# This secret is public and only suitable for testing. Set the `SURROGATE_SECRET_CONF` Spark config for real data.
SAMPLE_SECRET = "docketry sample key"
# Use a fixed fetch time because the pages have no timestamp.
FETCHED_AT = datetime(2024, 1, 1, tzinfo=UTC)


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language and source thresholds."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality_rules.evaluate_quality(_read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "broken_rules"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a third of the documents held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = fold(3) == 1
    model = ToxicityModel().fit(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "clauses"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), load_word_tokenizer()
    ).select(
        "doc_id",
        F.array_size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/64, and find the top 20 matches for every twentieth one among all others."""
    embeddings = read_corpus(spark, data_dir, "embeddings").filter(
        search.is_finite(F.col("embedding"))
    )
    quantized = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    return search.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the replacements made."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymized = pii.pseudonymize(
        docs, get_surrogate_secret(spark), report="replacements"
    )
    return pseudonymized.withColumn(
        "n_replaced", F.array_size("replacements").cast("bigint")
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it is kept, using a model trained on high-quality documents."""
    docs = _read_documents(spark, data_dir)
    return kneser_ney.classify(docs, fit_quality_model(docs, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's capture."""
    archive_dir = f"{create_scratch_dir(spark)}/archives"
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir, FETCHED_AT)
    captures = warc.resolve_revisits(
        warc.assemble_captures(warc.read_archives(spark, archive_dir, payloads=False))
    )
    resolved_response = F.coalesce("original.response", "response")
    return captures.select(
        warc.metadata_field(F.col("metadata"), "page-id")
        .cast("bigint")
        .alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        warc.metadata_field(F.col("original.metadata"), "page-id")
        .cast("bigint")
        .alias("refers_to"),
        F.struct(
            "capture_id",
            "response.target_uri",
            "response.status",
            F.col("response.head").alias("response"),
            F.col("requests.head").alias("requests"),
            F.col("metadata.head").alias("metadata"),
        ).alias("capture"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its shard assignments."""
    return TRAINING_MIX.account(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under a Pitman-Yor model, with a tenth of the documents held out of training."""
    held_out = fold(10) == 0
    scores = PitmanYor().score(_read_documents(spark, data_dir), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> kneser_ney.KneserNey:
    """Fit a Kneser-Ney model on the `docs` labelled as high quality in `data_dir`."""
    trusted = read_corpus(docs.sparkSession, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return kneser_ney.fit_on_trusted(docs, trusted)


def get_surrogate_secret(spark: SparkSession) -> bytes:
    return spark.conf.get(SURROGATE_SECRET_CONF, SAMPLE_SECRET).encode()


def load_word_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the word-level tokenizer from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir, "documents"))
