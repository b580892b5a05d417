"""Reconciliation checks across the published order, line and part tables.

Tables are aggregated to one row per key before they are compared, which avoids join fan-out.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import Amount, exact, exact_sum
from docketry.operators import ordered
from docketry.operators.joins import lookup_join


def reconcile_totals(
    orders: DataFrame, lines: DataFrame, tolerance: float = 1
) -> DataFrame:
    """Find orders whose header charges differ from their line total by more than `tolerance`, largest difference first.

    Null charges are compared as 0 and produce a null `delta`. Lines are counted once per header with the same
    charges, so an order published from two files is reported as a mismatch.
    """
    header_counts = orders.groupBy(
        "ro_number", F.col("total_charges").alias("header_charges")
    ).count()
    line_totals = lines.groupBy("ro_number").agg(
        exact_sum("line_subtotal").alias("value")
    )
    charges = exact("header_charges")
    line_sum = Amount.stored("value") * F.col("count")
    return (
        lookup_join(header_counts, line_totals, ["ro_number"], origin=orders)
        .filter((charges.or_zero() - line_sum).exceeds(tolerance))
        .select(
            "ro_number",
            "header_charges",
            line_sum.rounded().alias("sum_line_subtotal"),
            (charges - line_sum).rounded().alias("delta"),
        )
        .orderBy(F.abs("delta").desc(), "ro_number", "header_charges")
    )


def reconcile_line_parts(
    lines: DataFrame, parts: DataFrame, tolerance: float = 1
) -> DataFrame:
    """Find numbered lines whose stated parts total differs from the sum of their parts by more than `tolerance`."""
    keys = ["ro_number", "line_number"]
    combined = _union_tables(
        lines=lines.select(*keys, "parts_total"), parts=parts.select(*keys, "part_sale")
    )
    stated_total = exact_sum("parts_total").or_zero()
    listed_total = exact_sum("part_sale").or_zero()
    return (
        combined.filter(F.isnotnull("line_number"))
        .groupBy(*keys)
        .agg(
            F.count("lines").alias("num_lines"),
            F.count("parts").alias("num_parts"),
            stated_total.double().alias("stated_total"),
            listed_total.double().alias("listed_total"),
            (stated_total - listed_total).alias("delta"),
        )
        .filter(Amount.stored("delta").exceeds(tolerance))
        .withColumn("delta", Amount.stored("delta").double())
    )


def relationship_audit(
    orders: DataFrame, lines: DataFrame, parts: DataFrame
) -> DataFrame:
    """Find order numbers with a missing or duplicate header, duplicate line numbers, or orphan parts."""
    keys = ["ro_number", "line_number"]
    tables = {
        "headers": orders.select("ro_number"),
        "lines": lines.select(*keys),
        "parts": parts.select(*keys),
    }
    counts_by_line = (
        _union_tables(**tables)
        .groupBy(*keys)
        .agg(*(F.count(name).alias(name) for name in tables))
    )
    is_numbered = F.isnotnull("line_number")
    audit = counts_by_line.groupBy("ro_number").agg(
        *(F.sum(name).alias(f"num_{name}") for name in tables),
        F.count_if(is_numbered & (F.col("lines") > 1)).alias("repeated_line_numbers"),
        F.sum(
            F.when(is_numbered & (F.col("lines") > 0), 0).otherwise(F.col("parts"))
        ).alias("orphan_parts"),
    )
    return audit.filter(
        (audit.num_headers != 1)
        | (audit.repeated_line_numbers > 0)
        | (audit.orphan_parts > 0)
    )


def carried_over_totals(
    orders: DataFrame, lines: DataFrame, tolerance: float = 1
) -> DataFrame:
    """Find orders whose totals match the previous order in the same file but not their own lines."""
    total_columns = ["total_charges", "total_due"]
    headers = orders.select(
        "source_file",
        "ro_number",
        F.length("ro_number").alias("digits"),
        *total_columns,
    )
    with_previous = ordered.scan(
        headers,
        ["source_file"],
        ["digits", "ro_number"],
        before=ordered.lag_columns("ro_number", *total_columns),
    )
    charges = F.col("total_charges")
    candidates = with_previous.filter(
        (charges != 0)
        & (charges == F.col("before.total_charges"))
        & (F.col("total_due") == F.col("before.total_due"))
    ).select(
        "source_file",
        "ro_number",
        F.col("before.ro_number").alias("previous_ro_number"),
        "total_charges",
    )

    line_totals = (
        lines.distinct()
        .groupBy("ro_number")
        .agg(exact_sum("line_subtotal").alias("value"))
    )
    line_sum = Amount.stored("value").or_zero()
    return (
        lookup_join(candidates, line_totals, ["ro_number"], "left", origin=orders)
        .filter((exact(charges) - line_sum).exceeds(tolerance))
        .select(*candidates.columns, line_sum.double().alias("own_line_total"))
    )


def _union_tables(**tables: DataFrame) -> DataFrame:
    """Union the tables by column name, adding a flag column per table that is true for its rows and null otherwise."""
    flagged_tables = [df.withColumn(name, F.lit(True)) for name, df in tables.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flagged_tables
    )
