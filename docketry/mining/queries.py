"""Entry points that run the mining jobs on a folder of workshop datasets."""

from pyspark.sql import DataFrame, SparkSession

from docketry.mining import baskets, identity, themes
from docketry.sources.datasets import read_dataset, read_datasets


def link_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to a vehicle, allowing for redacted or misread VINs and changed plates."""
    return identity.link_vehicles(read_dataset(spark, data_dir, "ro_headers"))


def cluster_technician_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a technician's name to its most likely canonical spelling."""
    return identity.cluster_technician_names(read_dataset(spark, data_dir, "ro_lines"))


def frequent_operation_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of operations that frequently appear on the same order."""
    return baskets.frequent_operation_bundles(read_dataset(spark, data_dir, "ro_lines"))


def parts_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of parts that co-occur on at least three orders."""
    return baskets.parts_used_together(read_dataset(spark, data_dir, "ro_parts"))


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring complaint themes per vehicle model."""
    return themes.complaint_themes(
        *read_datasets(spark, data_dir, "ro_headers", "ro_lines")
    )
