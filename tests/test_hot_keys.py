"""Check that skew-safe operators match their standard Spark equivalents and distribute hot keys across tasks."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docketry.operators import ordered
from docketry.operators.joins import lookup_join, salted_join
from docketry.operators.medians import exact_medians
from docketry.reports.orders import join_orders_lines
from tests.support import get_query_plan, collect_sorted_rows, settings

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Return rows with 50% null keys, 25% on one hot key, a mostly null `mark` and widely spaced sort keys."""
    row_id = F.col("id")
    return spark.range(0, 12_000, numPartitions=6).select(
        F.when(row_id % 4 == 1, "hot")
        .when(row_id % 4 == 3, (row_id % 397).cast("string"))
        .alias("key"),
        F.pmod(F.xxhash64(row_id), F.lit(50)).alias("major"),
        F.md5(row_id.cast("string")).alias("minor"),
        F.when(F.pmod(F.hash(row_id), F.lit(900)) == 0, row_id).alias("mark"),
    )


def max_partition_fraction(df, condition):
    tagged_df = df.select(
        F.spark_partition_id().alias("task"), condition.alias("counts")
    )
    sizes = [
        size
        for _, size in tagged_df.groupBy("task").agg(F.count_if("counts")).collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("min_block_rows", [16, 500, 10**9])
def test_scan_matches_window_functions_for_any_block_size(skewed, min_block_rows):
    scanned_df = ordered.scan(
        skewed,
        ["key"],
        ["major", "minor"],
        min_block_rows,
        filled=ordered.latest(F.col("mark")),
        before=ordered.lag_columns("minor", "mark"),
        total=ordered.running_sum(F.col("mark")),
        number=ordered.running_count(),
    )
    window = Window.partitionBy("key").orderBy("major", "minor")
    expected_df = skewed.select(
        "*",
        F.last("mark", ignorenulls=True).over(window),
        F.lag(F.struct("minor", "mark")).over(window),
        F.sum("mark").over(window),
        F.row_number().over(window),
    )
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(expected_df)


def test_scan_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, NO_COALESCE_CONF):
        scanned_df = ordered.scan(
            skewed, ["key"], ["major", "minor"], 64, number=ordered.running_count()
        )
        assert (
            max_partition_fraction(scanned_df, F.isnull("key") & (F.col("number") > 0))
            < 0.3
        )


def test_distinct_scan_deduplicates_rows(spark, skewed):
    duplicated_df = skewed.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(0), F.when(F.isnull("mark"), 1).otherwise(900))),
    )
    scanned_df = ordered.scan(
        duplicated_df.drop("copy"),
        ["key"],
        ["minor"],
        64,
        distinct=True,
        n=ordered.running_count(),
    )
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("minor"))
    )
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(expected_df)


def test_scan_planning_is_fast_with_many_shuffle_partitions(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "50000"}):
        start = time.monotonic()
        get_query_plan(
            ordered.scan(
                skewed, ["key"], ["major", "minor"], number=ordered.running_count()
            )
        )
        assert time.monotonic() - start < 30


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("absent", 5)],
        "key string, n int",
    )
    assert collect_sorted_rows(
        salted_join(skewed, right_df, ["key"], how, rows_per_task=5)
    ) == collect_sorted_rows(skewed.join(right_df, "key", how))


@pytest.mark.parametrize(
    "columns", [["key", "minor"], ["key"]], ids=["different rows", "identical copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, columns):
    right_df = spark.createDataFrame([("hot", 1)], "key string, n int")
    with settings(spark, NO_COALESCE_CONF):
        joined_df = salted_join(
            skewed.select(*columns), right_df, ["key"], rows_per_task=100
        )
        assert max_partition_fraction(joined_df, F.col("key") == "hot") <= 0.5


@pytest.mark.parametrize(
    ("headers", "lines"), [(60_000, 50), (50, 60_000), (1700, 1700)]
)
def test_join_orders_lines_handles_skew_on_either_side(spark, headers, lines):
    def make_skewed_df(hot_row_count: int, id_column: str):
        ro_number = F.when(F.col("id") < hot_row_count, "hot").otherwise(
            (F.col("id") - hot_row_count).cast("string")
        )
        return spark.range(hot_row_count + 1000).select(
            ro_number.alias("ro_number"), F.col("id").alias(id_column)
        )

    with settings(spark, NO_COALESCE_CONF):
        joined_df = join_orders_lines(
            make_skewed_df(headers, "header"), make_skewed_df(lines, "line")
        )
        assert max_partition_fraction(joined_df, F.lit(True)) <= 0.25
        expected_df = make_skewed_df(headers, "header").join(
            make_skewed_df(lines, "line"), "ro_number"
        )
        checksum_aggs = [
            F.count("*"),
            F.bit_xor(F.xxhash64("ro_number", "header", "line")),
        ]
        assert collect_sorted_rows(
            joined_df.agg(*checksum_aggs)
        ) == collect_sorted_rows(expected_df.agg(*checksum_aggs))


def test_inaccurate_key_counts_do_not_change_salted_join_result(spark, skewed):
    right_df = spark.createDataFrame([("hot", 1), ("7", 2)], "key string, n int")
    misleading_keys_df = spark.range(500).select(F.lit("7").alias("key"))
    joined_df = salted_join(
        skewed, right_df, ["key"], "left", misleading_keys_df, rows_per_task=5
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key", "left")
    )


def test_lookup_join_is_salted_only_above_broadcast_threshold(spark, skewed):
    right_df = spark.range(5).select(F.col("id").cast("string").alias("key"))
    assert "_salt" not in get_query_plan(lookup_join(skewed, right_df, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "_salt" in get_query_plan(lookup_join(skewed, right_df, ["key"]))


def test_exact_medians_returns_lower_median(spark):
    values = {
        "odd": [9, 1, 5],
        "even": [4, 1, 3, 2],
        "tied": [7, 7, 7, 1, 9, None],
        "none": [None],
    }
    small_groups_df = spark.createDataFrame(
        [(key, n) for key, group_values in values.items() for n in group_values],
        "key string, n int",
    )
    large_group_df = spark.range(1, 100_002).select(
        F.lit("many"), F.col("id").cast("int")
    )
    assert collect_sorted_rows(
        exact_medians(small_groups_df.union(large_group_df), ["key"], "n")
    ) == [
        ("even", 2, 4),
        ("many", 50_001, 100_001),
        ("odd", 5, 3),
        ("tied", 7, 5),
    ]
