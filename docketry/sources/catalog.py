"""Manage Parquet tables and their comments in a database of the session catalog."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketry.schema import BATCH_COLUMN
from docketry.sources import filesystem
from docketry.sources.scratch import create_scratch_dir

TableDefinition = DataFrame | str | Callable[[], DataFrame]

# Glob patterns for Spark's data files, and for all entries except its hidden metadata files.
DATA_FILE_GLOB = "part-*.parquet"
VISIBLE_ENTRY_GLOB = "[^_.]*"
STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static"}


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_concurrently(spark: SparkSession, funcs: Sequence[Callable]) -> list:
    """Run `funcs` and their Spark jobs concurrently to improve cluster utilization. Return the results in order."""
    # Wrap each function separately: a wrapper holds one copy of the local properties, where Spark tracks the query.
    targets = [inheritable_thread_target(spark)(func) for func in funcs]
    with ThreadPoolExecutor(max(len(funcs), 1)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]


@dataclass(frozen=True)
class Database:
    """A database whose tables and streaming checkpoints are stored under `location`."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> Database:
        """Open `database` or `catalog.database`, creating it at `location` (default: the warehouse) if missing."""
        requested_location = filesystem.qualified(spark, location) if location else None
        location_clause = (
            f"LOCATION {_quote_literal(requested_location)}"
            if requested_location
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
        )
        actual_location = filesystem.qualified(
            spark, spark.catalog.getDatabase(name).locationUri
        )
        if requested_location and requested_location != actual_location:
            raise ValueError(
                f"Database {name} already lies at {actual_location}, not at {requested_location}"
            )
        return cls(spark, name, actual_location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create a temporary database in shared scratch storage, for tables that need not outlive the application."""
        return cls.open(
            spark, f"docketry_{uuid.uuid4().hex}", create_scratch_dir(spark)
        )

    def qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def folder(self, table: str) -> str:
        return f"{self.location}/{table}"

    def progress_folder(self, table: str) -> str:
        """Return the checkpoint location of the stream that writes to `table`."""
        return f"{self.location}/_progress/{table}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def refresh(self, table: str) -> None:
        """Invalidate the table's cached metadata so the session sees files a stream wrote since the last read."""
        self.spark.catalog.refreshTable(self.qualified(table))

    def table(self, table: str) -> DataFrame:
        """Refresh and read the table, dropping the batch column if it is an incremental table."""
        self.refresh(table)
        return self.spark.table(self.qualified(table)).drop(BATCH_COLUMN)

    def comment(self, table: str) -> str | None:
        return self.spark.catalog.getTable(self.qualified(table)).description

    @contextmanager
    def as_current(self) -> Iterator[None]:
        """Temporarily make this the current database, so unqualified table names resolve against it."""
        catalog = self.spark.catalog
        previous_database = f"{catalog.currentCatalog()}.{catalog.currentDatabase()}"
        self.spark.sql(f"USE {_quote_identifier(self.name)}")
        try:
            yield
        finally:
            self.spark.sql(f"USE {_quote_identifier(previous_database)}")

    def sql(self, query: str, **dataframes: DataFrame) -> DataFrame:
        """Run SQL with unqualified table names resolved in this database and `dataframes` bound as `{name}`."""
        with self.as_current():
            return self.spark.sql(query, **dataframes)

    def materialize(
        self, table: str, definition: TableDefinition, comment: str | None = None
    ) -> DataFrame:
        """Create or replace a table from a DataFrame, SQL query or callable, and return the saved table.

        If `comment` is omitted, the existing comment is preserved. Only tables registered in the catalog are
        overwritten: if the table's folder contains unrelated files, the write fails without modifying them.
        """
        if isinstance(definition, str):
            df = self.sql(definition)
        else:
            df = definition if isinstance(definition, DataFrame) else definition()
        self._check_folder(table, DATA_FILE_GLOB)
        table_exists = self.has(table)
        if table_exists and comment is None:
            comment = self.comment(table)
        mode = "overwrite" if table_exists else "errorifexists"
        df.write.saveAsTable(
            self.qualified(table), format="parquet", mode=mode, path=self.folder(table)
        )
        if comment is not None:
            self.spark.sql(
                f"COMMENT ON TABLE {self.qualified(table)} IS {_quote_literal(comment)}"
            )
        return self.spark.table(self.qualified(table))

    def materialize_together(
        self, tables: Sequence[tuple[str, DataFrame, str]]
    ) -> list[DataFrame]:
        """Materialize independent `(name, df, comment)` tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.materialize, *table) for table in tables]
        )

    def materialize_apart(
        self,
        parent_table: str,
        rows: DataFrame,
        destination: Column,
        tables: Mapping[str, tuple[Sequence[str], str]],
    ) -> list[DataFrame]:
        """Create or replace several `tables`, given as `{name: (columns, comment)}`, in one pass over `rows`.

        `destination` gives each row's target table. Each table is stored as a partition of `parent_table`.
        """
        self._check_folder(parent_table, "destination=*")
        mode = "overwrite" if self.has(parent_table) else "errorifexists"
        writer = rows.withColumn("destination", destination).write.partitionBy(
            "destination"
        )
        writer.saveAsTable(
            self.qualified(parent_table),
            "parquet",
            mode,
            path=self.folder(parent_table),
            **STATIC_OVERWRITE_OPTIONS,
        )
        for table, (columns, comment) in tables.items():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
            self._create(
                table,
                rows.select(*columns).schema,
                comment,
                f"{self.folder(parent_table)}/destination={table}",
            )
        return [self.spark.table(self.qualified(table)) for table in tables]

    def insert(
        self,
        table: str,
        rows: DataFrame,
        overwrite: bool = False,
        partition: Mapping[str, int] | None = None,
    ) -> None:
        """Append to or overwrite a table by column name. Overwriting a static `partition` with no rows clears it."""
        spec = ", ".join(
            f"{_quote_identifier(column)} = {value:d}"
            for column, value in (partition or {}).items()
        )
        clause = f"PARTITION ({spec})" if spec else ""
        statement = f"INSERT {'OVERWRITE' if overwrite else 'INTO'} IDENTIFIER(:table) {clause} BY NAME TABLE {{rows}}"
        rows.sparkSession.sql(statement, {"table": self.qualified(table)}, rows=rows)
        self.refresh(table)

    def declare(
        self,
        table: str,
        schema: StructType,
        comment: str,
        partitioned_by: str | None = None,
    ) -> None:
        """Register an incrementally loaded table, preserving any data that earlier runs wrote to its folder.

        Partitioned tables use dynamic partition overwrite, so only the partitions being written are replaced.
        """
        if self.has(table):
            return
        self._check_folder(
            table, f"{partitioned_by}=*" if partitioned_by else DATA_FILE_GLOB
        )
        partition_ddl = ""
        if partitioned_by:
            partition_ddl = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({_quote_identifier(partitioned_by)})"
        self._create(table, schema, comment, self.folder(table), partition_ddl)
        if partitioned_by:
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def redeclare(
        self, table: str, schema: StructType, comment: str, partitioned_by: str
    ) -> None:
        """Truncate a partitioned table and recreate it with a new schema."""
        self.declare(table, schema, comment, partitioned_by)
        self._check_folder(table, f"{partitioned_by}=*")
        name = self.qualified(table)
        empty_writer = (
            self.spark.range(0)
            .selectExpr("id", f"0 AS {partitioned_by}")
            .write.partitionBy(partitioned_by)
        )
        empty_writer.saveAsTable(
            name,
            "parquet",
            "overwrite",
            path=self.folder(table),
            **STATIC_OVERWRITE_OPTIONS,
        )
        self.spark.sql(f"DROP TABLE {name}")
        self.declare(table, schema, comment, partitioned_by)

    def attach(self, tables: Iterable[tuple[str, str]]) -> None:
        """Register the `(name, comment)` tables that an earlier application committed to this location.

        Only sessions without a metastore need this, as their catalog starts empty.
        """
        for table, comment in tables:
            folder = self.folder(table)
            markers = (f"{folder}/_SUCCESS", f"{folder}/_spark_metadata")
            if not self.has(table) and any(
                filesystem.exists(self.spark, marker) for marker in markers
            ):
                self.declare(table, self.spark.read.parquet(folder).schema, comment)

    def _create(
        self,
        table: str,
        schema: StructType,
        comment: str,
        folder: str,
        partition_ddl: str = "",
    ) -> None:
        filesystem.ensure_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({schema.toNullable().toDDL()}) USING parquet {partition_ddl} "
            f"LOCATION {_quote_literal(folder)} COMMENT {_quote_literal(comment)}"
        )

    def _check_folder(self, table: str, data_glob: str) -> None:
        """Raise if the table's folder contains unrelated files, which an overwrite would delete."""
        folder = self.folder(table)
        count_matches = partial(filesystem.count_entries, self.spark, folder)
        if count_matches(VISIBLE_ENTRY_GLOB) > count_matches(data_glob):
            raise FileExistsError(
                f"{folder} holds files that do not belong to the table {table}"
            )
