"""Incrementally update tables from a stream of extractor calls.

Calls have `call_id`, `path`, `ro_number`, `extracted_at` and `extracted` columns. They may be delivered twice or
arrive arbitrarily late, and every call must be counted. These jobs therefore set no watermark, and reduce each
call to a few values before any stateful operation.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions import payloads
from docketry.functions.arrays import count_items, group_by_field, once
from docketry.functions.money import TOTAL_DECIMAL_TYPE, Amount, array_sum, exact
from docketry.operators import normalize
from docketry.operators.joins import max_row_per_key
from docketry.operators.merge import upsert_latest
from docketry.plans.publishing import VERSION_COLUMNS, merge_items
from docketry.presets import REPAIR_ORDERS
from docketry.sources.catalog import Database
from docketry.sources.overwrite import Overwrite, recover_overwrites, commit_overwrites
from docketry.streaming.sinks import append_to_tables, apply_batches, replace_table
from docketry.streaming.state import deduplicate_stream

SECONDS_PER_DAY = 86_400


def upsert_service_lines(calls: DataFrame, database: Database, table: str) -> None:
    """Replace all lines of a record whenever a newer extraction arrives. Read them with `read_merged_items`."""
    apply_batches(
        database,
        table,
        calls,
        lambda batch, _: merge_items(
            batch, REPAIR_ORDERS, "service_lines", database, table
        ),
    )


def track_failure_rates(calls: DataFrame, database: Database, table: str) -> None:
    """Maintain counts of total, unreadable and errored calls, and the failure rate, per UTC day."""
    call_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("extracted_at") / SECONDS_PER_DAY).cast("int")
    )
    outcomes = normalize.with_payload(calls).select(
        "call_id",
        call_date.alias("call_date"),
        F.isnull("payload").alias("is_unreadable"),
        payloads.error_message("payload").isNotNull().alias("is_error"),
    )
    counts = (
        deduplicate_stream(outcomes, "call_id")
        .groupBy("call_date")
        .agg(
            F.count("*").alias("num_calls"),
            F.count_if("is_unreadable").alias("num_unreadable"),
            F.count_if("is_error").alias("num_errors"),
        )
    )
    rates = counts.withColumn(
        "failure_rate", (counts.num_unreadable + counts.num_errors) / counts.num_calls
    )
    replace_table(database, table, rates, "Extractor calls and failures per UTC day")


def raise_reconcile_alerts(
    calls: DataFrame, database: Database, table: str, tolerance: float = 1
) -> None:
    """Append one alert per call whose header charges differ from the sum of its lines by more than `tolerance`.

    Deduplication runs after the check, so only calls that raise an alert are kept in the state store.
    """
    order = payloads.response("payload")
    amounts = F.struct(
        exact(order.number_text("total_charges")).alias("header"),
        array_sum(F.transform(order.items("service_lines"), _extract_subtotal)).alias(
            "lines"
        ),
    )
    header_total = Amount.stored("amounts.header")
    lines_total = Amount.stored("amounts.lines")
    alerts = (
        normalize.filter_successful(calls)
        .select("call_id", "path", "ro_number", once(amounts).alias("amounts"))
        .filter((header_total.or_zero() - lines_total).exceeds(tolerance))
        .select(
            "call_id",
            "path",
            "ro_number",
            header_total.double().alias("header_charges"),
            lines_total.double().alias("sum_line_subtotal"),
            (header_total - lines_total).double().alias("delta"),
        )
    )
    comment = "Extractions whose header disagrees with their lines"
    append_to_tables(
        database, [(table, deduplicate_stream(alerts, "call_id"), comment)]
    )


def track_work_mix(calls: DataFrame, database: Database, table: str) -> None:
    """Maintain line count, record count and value per pay type, using each record's latest successful extraction.

    `<table>_shares` stores each record's contribution and `<table>_running` stores the unrounded totals. A newer
    extraction retracts the contribution of the one it replaces, so no batch has to rescan the history.
    """
    keys = ["path", "ro_number"]
    shares = _compute_shares_by_pay_type(
        payloads.response("payload").items("service_lines")
    ).alias("shares")
    extractions = normalize.filter_successful(calls).select(
        *keys, *VERSION_COLUMNS, shares
    )
    totals = _aggregate_shares(_explode_signed_shares(extractions, 1), batch=0)
    database.declare(
        f"{table}_running", totals.schema, f"The exact totals behind {table}"
    )
    database.declare(
        table,
        _compute_work_mix(totals).schema,
        "Lines, records and value per pay type of the newest readings",
    )
    recover_overwrites(database, table)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        latest = max_row_per_key(batch, keys, VERSION_COLUMNS)
        comment = "What each record adds to each pay type"
        update_totals = partial(_update_running_totals, database, table, batch_id)
        upsert_latest(
            database,
            f"{table}_shares",
            latest,
            keys,
            VERSION_COLUMNS,
            comment,
            before_writing=update_totals,
        )

    apply_batches(database, table, extractions, upsert_batch)


def _update_running_totals(
    database: Database, table: str, batch: int, added: DataFrame, removed: DataFrame
) -> None:
    """Update the totals. They are written before the shares and carry the batch ID, so replays never double-count."""
    current = database.table(f"{table}_running")
    if current.filter(F.col("batch") >= batch).isEmpty():
        updated = _aggregate_shares(
            current.drop("batch")
            .union(_explode_signed_shares(added, 1))
            .union(_explode_signed_shares(removed, -1)),
            batch,
        )
        commit_overwrites(
            database,
            table,
            [
                Overwrite(f"{table}_running", updated),
                Overwrite(table, _compute_work_mix(updated)),
            ],
        )


def _explode_signed_shares(extractions: DataFrame, sign: int) -> DataFrame:
    value = Amount.stored("value")
    return extractions.select(F.inline("shares")).select(
        "pay_type",
        value.excess.alias("excess"),
        (sign * F.col("num_lines")).alias("num_lines"),
        F.lit(sign).alias("num_records"),
        (value.decimal if sign > 0 else -value.decimal).alias("value"),
    )


def _aggregate_shares(shares: DataFrame, batch: int) -> DataFrame:
    """Sum shares per pay type. Amounts that don't fit a decimal are counted by value, as doubles retract inexactly."""
    counts = (F.sum(name).alias(name) for name in ("num_lines", "num_records"))
    totals = shares.groupBy("pay_type", "excess").agg(
        *counts, F.sum("value").cast(TOTAL_DECIMAL_TYPE).alias("value")
    )
    return totals.withColumn("batch", F.lit(batch).cast("bigint"))


def _compute_work_mix(totals: DataFrame) -> DataFrame:
    value = Amount(
        F.col("value"),
        F.when(F.col("num_records") > 0, F.col("excess") * F.col("num_records")),
    )
    counts = (F.sum(name).alias(name) for name in ("num_lines", "num_records"))
    return (
        totals.groupBy("pay_type")
        .agg(*counts, value.sum().rounded().alias("total_value"))
        .filter("num_lines > 0")
    )


def _extract_subtotal(line: Column) -> Column:
    return payloads.VariantNode(line).number_text("line_subtotal")


def _compute_shares_by_pay_type(lines: Column) -> Column:
    """Compute one extraction's contribution per pay type. The key is wrapped in a struct so nulls form a group."""

    def to_keyed_subtotal(line: Column) -> Column:
        key = F.struct(payloads.VariantNode(line).text("pay_type").alias("pay_type"))
        return F.struct(key.alias("key"), _extract_subtotal(line).alias("subtotal"))

    def aggregate_group(group: Column) -> Column:
        return F.struct(
            F.get(group, 0)["key"]["pay_type"].alias("pay_type"),
            count_items(group).alias("num_lines"),
            array_sum(group["subtotal"]).alias("value"),
        )

    return F.transform(
        group_by_field(F.transform(lines, to_keyed_subtotal), "key"), aggregate_group
    )
