"""Corpus dataset schemas and column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet dataset from `data_dir`. It is expected to have at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_ids_and_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, sanitized `text` and `extra_cols` to avoid name collisions with operator columns."""
    return docs_df.select(F.col("doc_id").cast("bigint"), sanitized_text(), *extra_cols)


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def count_text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes. Triggers a Spark job."""
    return docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def fold(num_folds: int) -> Column:
    """Assign each `doc_id` a deterministic fold number for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def exclude_doc_ids(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs_df` against `excluded_df` on `doc_id`. Rows with a null ID are kept."""
    excluded_ids_df = excluded_df.select(F.col("doc_id").alias("unwanted_id"))
    return docs_df.join(
        excluded_ids_df,
        docs_df["doc_id"] == excluded_ids_df["unwanted_id"],
        "left_anti",
    )
