"""Batch pipeline from document files to published tables.

    files -> parsed documents -> records -> payloads -> one flat table per declared output

Each stage reads the table materialized by the previous stage. Files are therefore parsed once and records extracted
once, however many tables depend on them, and losing an executor only reruns tasks of the current stage.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.operators.chunking import chunk_records
from docketry.operators.extraction import extract_records
from docketry.operators.normalize import build_output_rows
from docketry.operators.parsing import parse_documents
from docketry.operators.sizing import repartition_if_small
from docketry.quality import expectations
from docketry.schema import DocumentKind, OutputTable
from docketry.sources import filesystem
from docketry.sources.catalog import Database
from docketry.sources.files import list_files, read_missed_files, scan_readable_files
from docketry.sources.live import LiveTable
from docketry.sources.scratch import checkpoint_to_parquet

WITHDRAWN_TABLE_COMMENT = "The files that were withdrawn and are never taken in again"


@dataclass(frozen=True)
class Step:
    """A target table, the transformation that builds it, and a `definition` used to detect logic changes."""

    table: str
    comment: str
    build: Callable[[DataFrame], DataFrame]
    definition: str = ""

    def store(self, source_df: DataFrame, database: Database) -> DataFrame:
        """Create or replace the table from `source_df`, and return the stored rows."""
        return store_steps([self], source_df, database)[0]


@dataclass(frozen=True)
class DocumentJob:
    """The pipeline for one kind of document. `parse` and `extract` can be replaced with custom backends.

    The built-in steps store their payloads as typed structs, which have no size limit of their own and are
    much cheaper to write and read. `variant_payloads` stores them as VARIANT instead, for SQL that reads
    paths such as `extracted:response.vin.value::string`; Spark then limits a payload to 128 MiB.

    A refresh detects changes to `kind`, but not to the `extract` function. Change `extractor_version` to force
    re-extraction of all records.
    """

    kind: DocumentKind
    parse: Callable[[DataFrame], DataFrame] = parse_documents
    extract: Callable[[DataFrame, DocumentKind], DataFrame] = extract_records
    variant_payloads: bool = False
    extractor_version: str = ""

    @property
    def parsing(self) -> Step:
        return Step(
            self.kind.parsed_table,
            "The layout elements of each file, or why it has none",
            lambda files: self._as_stored(self.parse(files), "parsed"),
        )

    @property
    def splitting(self) -> Step:
        split_records = partial(chunk_records, boundary=self.kind.boundary)
        comment = "The whole text of each record, by file and number"
        return Step(
            self.kind.record_table,
            comment,
            split_records,
            _serialize_declarations(self.kind.boundary),
        )

    @property
    def extraction(self) -> Step:
        return Step(
            self.kind.payload_table,
            "The fields read from each record as one nested payload, failures included",
            lambda records: self._as_stored(
                self.extract(records, self.kind), "extracted"
            ),
            _serialize_declarations(
                self.kind.schema,
                self.kind.instructions,
                self.variant_payloads,
                self.extractor_version,
            ),
        )

    def publishing(self, table: str) -> Step:
        """Return the step that publishes the rows that pass the output table's expectations."""
        return self._output_steps(self.kind.output(table))[0]

    @property
    def stages(self) -> list[list[Step]]:
        """All steps, grouped by stage in execution order. Steps within a stage are independent."""
        publish_steps = [
            step for output in self.kind.outputs for step in self._output_steps(output)
        ]
        return [[self.parsing], [self.splitting], [self.extraction], publish_steps]

    def run(
        self, source_dir: str, database: Database, pattern: str | None = None
    ) -> None:
        """Create or replace every table from the files in `source_dir`. Each unreadable file gets an error row."""
        parse_step = self.parsing
        listing = list_files(database.spark, source_dir, pattern)
        parsed_df = parse_step.store(
            scan_readable_files(database.spark, source_dir, pattern), database
        )
        missed_df = read_missed_files(listing, parsed_df, source_dir)
        if missed_df is not None:
            database.insert(parse_step.table, parse_step.build(missed_df))
        self.rebuild(database.table(parse_step.table), database)

    def load(self, files: DataFrame, database: Database) -> None:
        """Create or replace every table from rows of `path` and `content`."""
        self.rebuild(self.parsing.store(files, database), database)

    def rebuild(self, documents: DataFrame, database: Database) -> None:
        """Create or replace the downstream tables from stored parser output, e.g. after a schema change."""
        self.extract_and_publish(
            self.splitting.store(documents.select("path", "parsed"), database), database
        )

    def extract_and_publish(self, records: DataFrame, database: Database) -> None:
        """Create or replace the payload table and the published tables from record texts."""
        store_steps(self.stages[-1], self.extraction.store(records, database), database)

    def read(self, files: DataFrame) -> dict[str, DataFrame]:
        """Return the output DataFrames by table name, for ad hoc queries, without publishing any table.

        Records are rebalanced so that extraction from a single large file is spread across many tasks.
        """
        records = self.splitting.build(
            self.parsing.build(repartition_if_small(files))
        ).hint("rebalance")
        extractions = checkpoint_to_parquet(self.extraction.build(records))
        return {step.table: step.build(extractions) for step in self.stages[-1]}

    def attach(self, database: Database) -> None:
        """Register the tables of earlier runs with a session that has no metastore."""
        tables = {
            step.table: step.comment
            for stage in self.stages
            for step in stage
            if not database.has(step.table)
        }
        for table in tables:
            LiveTable(database, table).attach()
        database.attach(
            [*tables.items(), (self.kind.withdrawn_table, WITHDRAWN_TABLE_COMMENT)]
        )

    def _output_steps(self, output: OutputTable) -> list[Step]:
        def make_builder(filter_fn: Callable) -> Callable[[DataFrame], DataFrame]:
            return lambda extractions: filter_fn(
                build_output_rows(extractions, self.kind, output), output.expectations
            )

        tables = [(output.name, output.comment, make_builder(expectations.passing))]
        if output.expectations:
            build_quarantine = make_builder(expectations.failing)
            tables.append(
                (
                    expectations.quarantine_table_name(output.name),
                    expectations.QUARANTINE_TABLE_COMMENT,
                    build_quarantine,
                )
            )
        if output.review:
            build_review = partial(
                expectations.unreconciled, kind=self.kind, check=output.review
            )
            tables.append(
                (
                    expectations.review_table_name(output.name),
                    "Records whose totals need review",
                    build_review,
                )
            )
        return [Step(*table, _serialize_declarations(output)) for table in tables]

    def _as_stored(self, df: DataFrame, payload_col: str) -> DataFrame:
        if self.variant_payloads and isinstance(
            df.schema[payload_col].dataType, StructType
        ):
            return df.withColumn(payload_col, F.to_variant_object(payload_col))
        return df


def _serialize_declarations(*declarations: object) -> str:
    return json.dumps(declarations, default=asdict)


def store_steps(
    steps: Sequence[Step], source_df: DataFrame, database: Database
) -> list[DataFrame]:
    """Create or replace the tables of steps that read the same source."""
    for step in steps:
        if filesystem.exists(database.spark, database.progress_folder(step.table)):
            raise ValueError(
                f"{step.table} is kept current by a stream, whose next refresh follows any change"
            )
    input_df = repartition_if_small(source_df)
    return database.materialize_together(
        [(step.table, step.build(input_df), step.comment) for step in steps]
    )
