"""Checks on supplier invoices before they are paid.

They read the tables of `presets.invoices.INVOICE_COPIES`, in which each copy of an invoice has its own rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import Amount, exact, exact_sum, or_zero
from docketry.functions.text import normalize_identifier
from docketry.operators.joins import lookup_join

COPY_KEYS = ["source_file", "invoice_number", "copy_position"]


def reconcile_invoices(
    copies: DataFrame, items: DataFrame, tolerance: float = 0
) -> DataFrame:
    """Return invoice copies whose total is null or differs from the sum of their items by more than `tolerance`.

    `num_unpriced` counts items without a readable amount, the usual cause of a mismatch.
    """
    item_stats = items.groupBy(*COPY_KEYS).agg(
        F.count("*").alias("items"),
        F.count_if(F.isnull("amount")).alias("unpriced"),
        exact_sum("amount").alias("listed"),
    )
    items_total = Amount.stored("listed").or_zero()
    delta = exact("invoice_total") - items_total
    return (
        copies.join(item_stats, COPY_KEYS, "left")
        .filter(F.isnull("invoice_total") | delta.exceeds(tolerance))
        .select(
            *COPY_KEYS,
            "supplier",
            or_zero("items").alias("num_items"),
            or_zero("unpriced").alias("num_unpriced"),
            "invoice_total",
            items_total.double().alias("items_total"),
            delta.double().alias("delta"),
        )
    )


def duplicate_invoices(copies: DataFrame) -> DataFrame:
    """Find duplicate invoices per supplier, within or across files, and compute the potential overpayment.

    Supplier matching is case-insensitive. A copy with an unreadable supplier is attributed to the only supplier
    known to use that invoice number. If there is no such supplier, or more than one, those copies form their own group.
    """
    normalized = copies.withColumn("sender", normalize_identifier("supplier"))
    only_sender = F.when(F.min("sender") == F.max("sender"), F.min("sender")).alias(
        "only_sender"
    )
    total = F.col("invoice_total")
    return (
        lookup_join(
            normalized,
            normalized.groupBy("invoice_number").agg(only_sender),
            ["invoice_number"],
        )
        .groupBy("invoice_number", F.coalesce("sender", "only_sender").alias("sender"))
        .agg(
            F.max("supplier").alias("supplier"),
            F.count("*").alias("num_copies"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            (F.min(total) == F.max(total)).alias("totals_agree"),
            (exact_sum(total) - exact(F.max(total))).double().alias("amount_at_risk"),
        )
        .filter(F.col("num_copies") > 1)
        .drop("sender")
    )
