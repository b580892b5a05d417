"""Named row-level expectations, with counts, violation lists and quarantine tables."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import exact, exact_sum
from docketry.operators.normalize import build_output_rows
from docketry.schema import DocumentKind, Expectation, OutputTable, Reconciliation
from docketry.sources.catalog import Database

FAILED_EXPECTATIONS_COLUMN = "failed_expectations"
QUARANTINE_TABLE_COMMENT = "Rows held back, with the expectations that they fail"


def quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"


def review_table_name(table: str) -> str:
    return f"{table}_review"


def failed_expectation_names(expectations: Sequence[Expectation]) -> Column:
    """Return an array column with the names of the expectations each row fails."""
    return F.array_compact(
        F.array(*(F.when(~F.expr(rule.condition), rule.name) for rule in expectations))
    )


def find_violations(
    rows: DataFrame, expectations: Sequence[Expectation], *columns: str
) -> DataFrame:
    """Return one row per violation, with `columns` and the name of the failed `expectation`."""
    return rows.select(
        *columns, F.explode(failed_expectation_names(expectations)).alias("expectation")
    )


def passing(rows: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return rows with no failed expectations."""
    return (
        rows.filter(F.array_size(failed_expectation_names(expectations)) == 0)
        if expectations
        else rows
    )


def failing(rows: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return each failing row once, with a `failed_expectations` column listing its failures."""
    return rows.withColumn(
        FAILED_EXPECTATIONS_COLUMN, failed_expectation_names(expectations)
    ).filter(F.array_size(FAILED_EXPECTATIONS_COLUMN) > 0)


def quarantine(
    rows: DataFrame, expectations: Sequence[Expectation], database: Database, table: str
) -> DataFrame:
    """Write rows with no failures to `<table>_clean`, and each failing row once to `<table>_quarantine`.

    Rows are read and validated in one pass. Returns the `passed`, `failed` and `skipped` counts per expectation.
    """
    clean_table = f"{table}_clean"
    quarantine_table = quarantine_table_name(table)
    evaluated_table = f"{table}_judged"
    results = F.array(*(F.expr(rule.condition) for rule in expectations))
    table_specs = {
        clean_table: (rows.columns, "Rows that fail no expectation"),
        quarantine_table: (
            [*rows.columns, FAILED_EXPECTATIONS_COLUMN],
            QUARANTINE_TABLE_COMMENT,
        ),
    }
    evaluated_rows = rows.withColumns(
        {
            "_met": results,
            FAILED_EXPECTATIONS_COLUMN: failed_expectation_names(expectations),
        }
    )
    database.materialize_apart(
        evaluated_table,
        evaluated_rows,
        F.when(F.array_size(FAILED_EXPECTATIONS_COLUMN) == 0, clean_table).otherwise(
            quarantine_table
        ),
        table_specs,
    )

    def count_outcomes(index: int, rule: Expectation) -> Column:
        result = F.col("_met")[index]
        return F.struct(
            F.lit(rule.name).alias("expectation"),
            F.count_if(result).alias("passed"),
            F.count_if(~result).alias("failed"),
            F.count_if(result.isNull()).alias("skipped"),
        )

    outcome_counts = F.array(*starmap(count_outcomes, enumerate(expectations)))
    return (
        database.table(evaluated_table)
        .agg(outcome_counts.alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def unreconciled(
    extractions: DataFrame, kind: DocumentKind, check: Reconciliation
) -> DataFrame:
    """Return records whose `stated` total differs from their `summed` items by more than the tolerance.

    Records with no item amounts pass the check.
    """
    (section,) = kind.schema.descend([check.section])
    total_column = next(
        field.column_name for field in kind.schema.fields if field.name == check.total
    )
    amount_column = next(
        field.column_name for field in section.fields if field.name == check.amount
    )
    items = build_output_rows(
        extractions,
        kind,
        OutputTable("items", "", [check.section], [check.total], source_file=True),
    )
    delta = exact(total_column).or_zero() - exact_sum(amount_column)
    return (
        items.groupBy("source_file", kind.boundary.key, total_column)
        .agg(
            exact_sum(amount_column).double().alias("summed"),
            delta.exceeds(check.tolerance).alias("_apart"),
        )
        .filter("_apart")
        .select(
            "source_file",
            kind.boundary.key,
            F.col(total_column).alias("stated"),
            "summed",
        )
    )
