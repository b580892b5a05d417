"""Completeness and uniqueness checks for uploaded files and orders."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.arrays import once
from docketry.operators.joins import lookup_join, top_n_per_key
from docketry.operators.parsing import is_pdf, filter_non_empty_files
from docketry.sources.scratch import checkpoint_to_parquet

ORDER_NUMBER_PATTERN = r"^[0-9]{1,18}\z"
# Each width is 32,768 times the previous one, and the last covers all 18-digit numbers.
RANGE_WIDTHS = (2**15, 2**30, 2**45, 2**60)


def file_inventory(files: DataFrame) -> DataFrame:
    """Return the size and SHA-256 of each non-empty file, with flags for PDF content and a PDF extension."""
    return filter_non_empty_files(files).select(
        "path",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
        is_pdf().alias("is_pdf"),
        F.col("path").endswith(".pdf").alias("has_pdf_name"),
    )


def unreadable_uploads(documents: DataFrame) -> DataFrame:
    """Return files that failed to parse, with the error message, so they can be sent to OCR or requested again."""
    parse_errors = documents.select(
        "path", once(F.col("parsed.error_message")).alias("reason")
    )
    return parse_errors.filter(F.isnotnull("reason"))


def duplicate_uploads(files: DataFrame) -> DataFrame:
    """Find byte-identical duplicates of earlier files. Each file is read once and only its digest is shuffled."""
    content_keys = ["digest", "size_bytes"]
    digests = checkpoint_to_parquet(
        filter_non_empty_files(files).select(
            "path",
            "modified_at",
            F.unhex(F.sha2("content", 256)).alias("digest"),
            F.length("content").cast("bigint").alias("size_bytes"),
        )
    )
    duplicate_groups = (
        digests.groupBy(*content_keys)
        .agg(
            F.min(F.struct("modified_at", "path"))["path"].alias("original_path"),
            F.count("*").alias("num_copies"),
        )
        .filter(F.col("num_copies") > 1)
    )
    duplicates = lookup_join(digests, duplicate_groups, content_keys).filter(
        F.col("path") != F.col("original_path")
    )
    return duplicates.select("path", "original_path", "num_copies", "size_bytes")


def duplicate_order_numbers(orders: DataFrame) -> DataFrame:
    """Find orders published from more than one file and count their distinct versions."""
    version_columns = [name for name in orders.columns if name != "source_file"]
    versions = orders.groupBy(*version_columns).agg(
        F.count("*").alias("files"),
        F.min("source_file").alias("first"),
        F.max("source_file").alias("last"),
    )
    return (
        versions.groupBy("ro_number")
        .agg(
            F.sum("files").alias("num_files"),
            F.min("first").alias("first_file"),
            F.max("last").alias("last_file"),
            F.count("*").alias("num_versions"),
            F.min("total_due").alias("min_total_due"),
            F.max("total_due").alias("max_total_due"),
        )
        .filter(F.col("num_files") > 1)
    )


def order_number_gaps(orders: DataFrame) -> DataFrame:
    """Return the ranges of missing numbers between the minimum and maximum order number.

    Gaps are found hierarchically: within buckets of 32,768 numbers, then between those buckets, and so on.
    This caps each window partition at 32,768 rows, regardless of how the numbers are distributed.
    """
    numeric_orders = orders.filter(F.col("ro_number").rlike(ORDER_NUMBER_PATTERN))
    spans = numeric_orders.select(
        F.col("ro_number").try_cast("bigint").alias("low")
    ).distinct()
    spans = spans.withColumn("high", F.col("low"))
    gaps_by_level = []
    for width in RANGE_WIDTHS:
        bucketed = spans.withColumn("range", F.expr(f"low div {width}"))
        prev_high = F.lag("high").over(Window.partitionBy("range").orderBy("low"))
        gaps_by_level.append(
            bucketed.select(
                (prev_high + 1).alias("gap_start"), (F.col("low") - 1).alias("gap_end")
            )
        )
        spans = bucketed.groupBy("range").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    gaps = reduce(DataFrame.unionByName, gaps_by_level)
    return gaps.withColumn("num_missing", gaps.gap_end - gaps.gap_start + 1).filter(
        F.col("num_missing") > 0
    )


def review_sample(orders: DataFrame, per_advisor: int = 5) -> DataFrame:
    """Sample up to `per_advisor` orders per advisor for manual review.

    Orders are ranked by a hash of source file and order number, so the sample is deterministic and a new
    order displaces at most one sampled order.
    """
    hashed_orders = orders.select(
        F.struct("service_advisor").alias("advisor"),
        "source_file",
        "ro_number",
        "total_due",
        F.sha2(F.concat_ws("|", "source_file", "ro_number"), 256).alias("draw"),
    )
    sample = top_n_per_key(
        hashed_orders, ["advisor"], ["draw", "source_file"], per_advisor, "sample_rank"
    )
    group_sizes = hashed_orders.groupBy("advisor").agg(F.count("*").alias("group_size"))
    return sample.join(group_sizes, "advisor").select(
        "advisor.service_advisor",
        "sample_rank",
        "source_file",
        "ro_number",
        "total_due",
        "group_size",
    )
