"""Reports on each vehicle's visits in odometer order. They tolerate data skew caused by placeholder VINs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import Amount, exact
from docketry.functions.text import normalize_identifier
from docketry.operators import ordered
from docketry.operators.joins import lookup_join
from docketry.reports.orders import deduplicate_order_headers
from docketry.sources.scratch import checkpoint_to_parquet

VISIT_SORT_COLUMNS = ["miles_in", "ro_number"]


def vehicle_service_history(orders: DataFrame) -> DataFrame:
    """Return each visit's sequence number, miles since the previous visit and inclusive running total due."""
    amount_due = exact("total_due").or_zero()
    history = ordered.scan(
        _get_visits(orders, "total_due"),
        ["vin"],
        VISIT_SORT_COLUMNS,
        visit_number=ordered.running_count(),
        before=ordered.lag_columns("miles_in"),
        due=ordered.running_sum(amount_due.decimal),
        excess_due=ordered.running_sum(amount_due.excess),
    )
    return history.select(
        "vin",
        "ro_number",
        "visit_number",
        "miles_in",
        (F.col("miles_in").cast("bigint") - F.col("before.miles_in")).alias(
            "miles_since_last"
        ),
        Amount(F.col("due"), F.col("excess_due")).double().alias("running_due"),
    )


def repeat_repairs(
    orders: DataFrame, lines: DataFrame, within_miles: int = 1000
) -> DataFrame:
    """Find operations repeated on the same vehicle within `within_miles` of their previous occurrence."""
    operations = (
        lines.filter(F.col("op_code") != "").select("ro_number", "op_code").distinct()
    )
    repairs = checkpoint_to_parquet(
        lookup_join(operations, _get_visits(orders), ["ro_number"], origin=lines)
    )
    repairs_with_lag = ordered.scan(
        repairs,
        ["vin", "op_code"],
        VISIT_SORT_COLUMNS,
        before=ordered.lag_columns(*VISIT_SORT_COLUMNS),
    )
    return repairs_with_lag.select(
        "vin",
        "op_code",
        "ro_number",
        F.col("before.ro_number").alias("previous_ro_number"),
        (F.col("miles_in").cast("bigint") - F.col("before.miles_in")).alias(
            "miles_between"
        ),
    ).filter(F.col("miles_between") <= within_miles)


def _get_visits(orders: DataFrame, *columns: str) -> DataFrame:
    headers = deduplicate_order_headers(orders, "vin", "miles_in", *columns).withColumn(
        "vin", normalize_identifier("vin")
    )
    return headers.filter(F.isnotnull("vin") & F.isnotnull("miles_in"))
