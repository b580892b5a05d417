"""Publish extractor output, handling failed, duplicate and late-arriving results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions import payloads
from docketry.operators import normalize
from docketry.operators.joins import max_row_per_key
from docketry.operators.merge import SEGMENT, upsert_latest
from docketry.schema import DocumentKind
from docketry.sources.catalog import Database

# The latest extraction of a record takes precedence; the higher call ID breaks timestamp ties.
VERSION_COLUMNS = ("extracted_at", "call_id")


def route_extractions(
    extractions: DataFrame, database: Database, table: str
) -> list[DataFrame]:
    """Write publishable rows to `table` and the rest, with their failure reason, to `<table>_quarantine`."""
    classified = normalize.with_status(extractions).drop("payload")
    quarantine_table = f"{table}_quarantine"
    tables = {
        table: (classified.columns, "Extractor output that may be published"),
        quarantine_table: (
            classified.columns,
            "Failed extractions, with payload and reason",
        ),
    }
    destination = F.when(F.col("status") == normalize.KEPT, table).otherwise(
        quarantine_table
    )
    return database.materialize_apart(
        f"{table}_judged", classified, destination, tables
    )


def merge_records(
    calls: DataFrame, kind: DocumentKind, database: Database, table: str
) -> None:
    """Upsert the top-level fields of each record's latest successful extraction into `table`."""
    keys = ["source_file", kind.boundary.key]
    extractions = normalize.flatten(
        normalize.filter_successful(calls), _call_columns(kind), kind.schema
    )
    comment = "The newest successful reading of each record"
    upsert_latest(
        database,
        table,
        max_row_per_key(extractions, keys, VERSION_COLUMNS),
        keys,
        VERSION_COLUMNS,
        comment,
    )


def merge_items(
    calls: DataFrame, kind: DocumentKind, section: str, database: Database, table: str
) -> None:
    """Upsert the items of each record's latest successful extraction into `table`.

    A newer extraction replaces all of a record's rows. If it has no items, it leaves a tombstone row with a null
    position, so a late-arriving older extraction cannot restore them. `read_merged_items` filters out tombstones.
    """
    keys = ["source_file", kind.boundary.key]
    (item_schema,) = kind.schema.descend([section])

    def cast_item(item: Column) -> Column:
        return F.struct(
            *(
                payloads.cast_field(item[f.name]["value"], f).alias(f.column_name)
                for f in item_schema.fields
            )
        )

    record = payloads.response("payload").cast(
        payloads.struct_type(kind.schema, [section])
    )
    typed_items = F.transform(record[section], cast_item)
    extractions = normalize.filter_successful(calls).select(
        *_call_columns(kind), typed_items.alias("items")
    )
    updates = (
        max_row_per_key(extractions, keys, VERSION_COLUMNS)
        .select(
            *keys, *VERSION_COLUMNS, F.posexplode_outer("items").alias("index", "item")
        )
        .select(
            *keys,
            (F.col("index") + 1).alias(item_schema.position_column),
            *VERSION_COLUMNS,
            "item.*",
        )
    )
    upsert_latest(
        database,
        table,
        updates,
        keys,
        VERSION_COLUMNS,
        f"The {section} of each record's newest reading",
    )


def read_merged_records(database: Database, table: str) -> DataFrame:
    """Read a table maintained by `merge_records`, dropping the internal segment column."""
    return database.table(table).drop(SEGMENT)


def read_merged_items(
    kind: DocumentKind, section: str, database: Database, table: str
) -> DataFrame:
    """Read a table maintained by `merge_items`, excluding tombstone rows."""
    (item_schema,) = kind.schema.descend([section])
    return read_merged_records(database, table).filter(
        F.isnotnull(item_schema.position_column)
    )


def _call_columns(kind: DocumentKind) -> list[Column | str]:
    return [
        F.col("path").alias("source_file"),
        kind.boundary.key,
        "call_id",
        "extracted_at",
    ]
