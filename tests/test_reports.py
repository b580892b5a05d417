import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from docketry.presets.checked_orders import ORDER_EXPECTATIONS
from docketry.quality import expectations
from docketry.quality import queries as quality_queries
from docketry.quality.reconciliation import reconcile_totals
from docketry.reports import estimates, queries, questions
from docketry.reports.orders import lines_by_pay_type
from docketry.reports.revenue import revenue_rollup, work_mix_by_pay_type
from docketry.sources.datasets import read_dataset
from tests.support import make_dataset_df, collect_sorted_rows, run_sql


def descending(value):
    return (value is None, -(value or 0))


@pytest.mark.parametrize(
    ("query", "sort_key"),
    [
        (queries.all_orders, lambda row: row.ro_number),
        (queries.order_summary, lambda row: row.ro_number),
        (queries.revenue_by_advisor, lambda row: descending(row.customer_revenue)),
        (queries.work_mix_by_pay_type, lambda row: descending(row.total_value)),
        (queries.technician_productivity, lambda row: descending(row.total_hours)),
        (queries.top_parts, lambda row: (descending(row.total_qty), row.part_number)),
        (questions.orders_by_amount_due, lambda row: descending(row.total_due)),
        (
            quality_queries.reconcile_totals,
            lambda row: descending(row.delta and abs(row.delta)),
        ),
    ],
)
def test_reports_return_rows_in_sort_order(spark, awkward_dir, query, sort_key):
    keys = [sort_key(row) for row in query(spark, awkward_dir).collect()]
    assert len(set(keys)) > 1 and keys == sorted(keys)


def test_amounts_are_summed_and_rounded_as_decimals(spark):
    amounts = [
        ("CUST", 1.0),
        ("CUST", 0.005),
        ("WARR", -1.005),
        ("WARR", None),
        (None, None),
    ]
    lines_df = make_dataset_df(
        spark,
        "ro_lines",
        [{"ro_number": "1", "pay_type": p, "line_subtotal": s} for p, s in amounts],
    )
    assert collect_sorted_rows(work_mix_by_pay_type(lines_df)) == [
        (None, 1, 1, None),
        ("CUST", 2, 1, 1.01),
        ("WARR", 2, 1, -1.01),
    ]
    assert lines_by_pay_type(lines_df, "WARR").count() == 2


def test_nan_propagates_to_sum(spark):
    lines_df = make_dataset_df(
        spark,
        "ro_lines",
        [{"ro_number": "1", "line_subtotal": value} for value in (1.0, math.nan)],
    )
    assert math.isnan(work_mix_by_pay_type(lines_df).first().total_value)


def test_reconciliation_flags_deltas_strictly_above_tolerance(spark):
    cases = {
        "exact": (2.2, 1.2),
        "above": (2.21, 1.2),
        "no header": (None, 50.0),
        "no lines": (50.0, None),
    }
    orders_df = make_dataset_df(
        spark,
        "ro_headers",
        [{"ro_number": n, "total_charges": c} for n, (c, _) in cases.items()],
    )
    lines_df = make_dataset_df(
        spark,
        "ro_lines",
        [{"ro_number": n, "line_subtotal": s} for n, (_, s) in cases.items()],
    )
    assert collect_sorted_rows(reconcile_totals(orders_df, lines_df)) == [
        ("above", 2.21, 1.2, 1.01),
        ("no header", None, 50.0, None),
    ]


def test_rollup_of_empty_input_returns_grand_total_row(spark):
    assert collect_sorted_rows(
        revenue_rollup(make_dataset_df(spark, "ro_headers", []))
    ) == [(0, None, None, None, 0, None, None)]


def test_orders_are_routed_to_clean_or_quarantine_table(spark, database):
    orders = [
        {"ro_number": "1", "total_charges": 5.0, "vin": ""},
        {"ro_number": "2", "vehicle_year": 24, "miles_in": 5, "miles_out": 5},
    ]
    orders_df = make_dataset_df(spark, "ro_headers", orders)
    expectations.quarantine(orders_df.limit(1), ORDER_EXPECTATIONS, database, "orders")
    assert database.table("orders_quarantine").isEmpty()
    expectations.quarantine(orders_df, ORDER_EXPECTATIONS, database, "orders")
    assert collect_sorted_rows(database.table("orders_clean"), "ro_number") == [("1",)]
    assert collect_sorted_rows(
        database.table("orders_quarantine"), "ro_number", "failed_expectations"
    ) == [("2", ["charges_present", "year_range"])]


def test_approx_order_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    lines_df = read_dataset(spark, data_dir, "ro_lines").select(
        "pay_type", "op_code", "ro_number"
    )
    lines_df = lines_df.union(
        spark.range(200_000).selectExpr("'CUST'", "'BULK'", "string(id)")
    )
    exact = collect_sorted_rows(
        lines_df.groupBy("pay_type", "op_code").agg(
            F.count("*"), F.count_distinct("ro_number")
        )
    )
    estimated = collect_sorted_rows(estimates.approx_orders_by_operation(lines_df))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(estimated_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
        for estimated_row, exact_row in zip(estimated, exact)
    )
    estimated_with_duplicates = collect_sorted_rows(
        estimates.approx_orders_by_operation(lines_df.union(lines_df).repartition(5))
    )
    assert [row[3] for row in estimated_with_duplicates] == [
        row[3] for row in estimated
    ]


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT pay_type, list(line_subtotal ORDER BY line_subtotal)
        FROM ro_lines WHERE line_subtotal IS NOT NULL GROUP BY pay_type"""
    values_by_pay_type = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    rows = queries.approx_line_value_percentiles(spark, data_dir).collect()
    assert {row.pay_type for row in rows} == set(values_by_pay_type)
    for row in rows:
        values = values_by_pay_type[row.pay_type]
        assert (row.num_lines, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        tolerance = 0.001 * len(values) + 1
        for name, fraction in estimates.PERCENTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= fraction * len(values)
                <= max_rank + tolerance
            )


def test_frequent_parts_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    part_number = F.expr(
        "CASE WHEN id < 100000 THEN '' WHEN id < 101500 THEN 'just enough' WHEN id < 102699 THEN 'too few' "
        "WHEN id < 300000 THEN string(id) END"
    )
    parts_df = (
        spark.range(310_000).select(part_number.alias("part_number")).repartition(7)
    )
    frequent_parts = {
        row.part_number: row
        for row in estimates.approx_frequent_parts(parts_df).collect()
    }
    assert set(frequent_parts) == {"", "just enough"}
    for name, expected_uses in {"": 100_000, "just enough": 1500}.items():
        assert (
            frequent_parts[name].total_rows == 300_000
            and abs(frequent_parts[name].approx_uses - expected_uses) <= 300
        )


def test_approx_vehicle_counts_use_materialized_summaries(spark, data_dir, database):
    sql = """
        SELECT 2 - bit_count(grouping(make, model)), make, model, count(*), count(DISTINCT upper(trim(vin)))
        FROM ro_headers WHERE trim(vin) <> '' GROUP BY ROLLUP (make, model)"""
    exact = {
        row[:4]: row[4] for row in zip(*run_sql(sql, data_dir).to_pydict().values())
    }
    counts_df = queries.approx_vehicle_counts(spark, data_dir, database)
    estimated = {row[:4]: row[4] for row in collect_sorted_rows(counts_df)}
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - exact_count) <= max(2, 0.05 * exact_count)
        for key, exact_count in exact.items()
    )
    assert set(counts_df.inputFiles()) == set(
        database.table("vehicle_summaries").inputFiles()
    )
