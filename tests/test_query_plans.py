"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from docketry.operators import archive, sizing
from docketry.operators import queries as operator_queries
from docketry.operators.parsing import parse_documents, parse_text
from docketry.plans.documents import DocumentJob
from docketry.presets import REPAIR_ORDERS
from docketry.quality import queries as quality_queries
from docketry.reports import queries as report_queries
from docketry.sources.datasets import read_dataset
from docketry.sources.scratch import checkpoint_to_parquet
from tests.support import get_query_plan, collect_sorted_rows, settings

JOB = DocumentJob(REPAIR_ORDERS)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        yield


def test_text_to_parts_pipeline_has_no_shuffle_or_python_udf(spark, data_dir):
    records_df = JOB.splitting.build(
        parse_text(read_dataset(spark, data_dir, "source_files"))
    )
    plan = get_query_plan(
        JOB.publishing("parts_detail").build(JOB.extraction.build(records_df))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_uploads_are_scanned_once_and_each_pdf_is_read_once(spark, data_dir):
    plan = get_query_plan(
        JOB.splitting.build(
            parse_documents(read_dataset(spark, data_dir, "source_files"))
        )
    )
    assert plan.count("FileScan") == plan.count("read_pdfs") == 1


@pytest.mark.parametrize("table", ["repair_orders", "service_lines", "parts_detail"])
def test_publishing_parses_each_payload_once_and_does_not_shuffle(
    spark, data_dir, table
):
    plan = get_query_plan(
        JOB.publishing(table).build(read_dataset(spark, data_dir, "extraction_results"))
    )
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        operator_queries.explode_elements,
        operator_queries.change_record_boundary,
        operator_queries.extract_carried_tables,
        quality_queries.dropped_content_audit,
    ],
)
def test_stored_documents_are_deserialized_once(spark, data_dir, query):
    assert get_query_plan(query(spark, data_dir)).count("from_json") == 1


def test_revenue_query_prunes_columns_and_pushes_down_pay_type_filter(spark, data_dir):
    plan = get_query_plan(report_queries.revenue_by_advisor(spark, data_dir))
    assert "EqualTo(pay_type,CUST)" in plan
    assert (
        sum(schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan)) == 5
    )


@pytest.mark.parametrize(
    "query", [report_queries.top_parts_per_model, quality_queries.review_sample]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(query(spark, data_dir))
    )


def test_top_parts_avoids_global_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        report_queries.top_parts(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        operator_queries.forward_fill,
        quality_queries.order_number_gaps,
        report_queries.vehicle_service_history,
    ],
)
def test_ordered_queries_avoid_single_partition_and_cross_joins(spark, data_dir, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", get_query_plan(query(spark, data_dir))
    )


def test_assemble_records_shuffles_text_twice_even_with_skew(spark):
    row_id = F.col("id")
    content = F.when(
        row_id % 30_000 == 0, F.concat(F.lit("RO "), row_id % 60_000)
    ).otherwise(row_id.cast("string"))
    elements_df = spark.range(120_000).select(
        F.lit("hot").alias("path"),
        row_id.alias("element_id"),
        F.when(row_id >= 0, "text").alias("element_type"),
        content.alias("element_content"),
        row_id.alias("page_id"),
    )
    checkpointed_df = checkpoint_to_parquet(elements_df.union(elements_df.limit(10)))
    filled_df = archive.forward_fill(
        archive.mark_elements(checkpointed_df, JOB.kind.boundary),
        JOB.kind.boundary,
        keep_blocks=True,
    )
    assert filled_df.select("_block").distinct().count() > 2

    records_df = archive.assemble_records(checkpointed_df, JOB.kind.boundary)
    shuffle_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)",
        get_query_plan(records_df, "formatted"),
    )
    assert (
        sum(
            bool(re.search(r"element_content#|buf#.*sum#", columns))
            for columns in shuffle_inputs
        )
        == 2
    )
    text = records_df.filter("ro_number = '0'").first().ro_content
    assert text.split("\n") == [
        "RO 0",
        *map(str, range(1, 30_000)),
        "RO 0",
        *map(str, range(60_001, 90_000)),
    ]


@pytest.mark.parametrize("num_files", [1, 500])
def test_partition_count_scales_with_archive_size(spark, monkeypatch, num_files):
    monkeypatch.setattr(sizing, "SHUFFLED_BYTES_PER_TASK", 1 << 20, raising=False)
    row_id = F.col("id")
    elements_df = spark.range(800_000).select(
        (row_id % num_files).cast("string").alias("path"),
        row_id.alias("element_id"),
        row_id.cast("string").alias("element_content"),
        F.when(row_id < num_files, row_id.cast("string")).alias("marker"),
    )
    filled_df = archive.forward_fill(
        elements_df.union(elements_df.filter("element_id % 100 = 0")), JOB.kind.boundary
    )
    partition_counts = collect_sorted_rows(
        filled_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("ro_number") == F.col("path"))
        )
    )
    assert sum(count for _, count in partition_counts) == 800_000
    assert (
        len(partition_counts) > 20
        and max(count for _, count in partition_counts) < 100_000
    )


def test_only_small_inputs_are_repartitioned(spark, data_dir, monkeypatch):
    documents_df = read_dataset(spark, data_dir, "parsed_documents")
    monkeypatch.setattr(sizing, "MIN_BYTES_PER_TASK", 1)
    assert (
        "Exchange" in get_query_plan(sizing.repartition_if_small(documents_df))
    ) == (spark.sparkContext.defaultParallelism > 2)
    monkeypatch.setattr(sizing, "NARROW_BYTES_PER_CORE", 100)
    assert sizing.repartition_if_small(documents_df) is documents_df
