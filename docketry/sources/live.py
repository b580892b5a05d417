"""Incremental tables that support appending batches, overwriting individual batches and full rebuilds.

Each batch is a partition, so retrying a failed write is idempotent. A journal stored alongside the table
records the number of committed batches and the table definition they were written with.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.schema import BATCH_COLUMN
from docketry.sources import filesystem
from docketry.sources.catalog import Database


class LiveTable:
    def __init__(self, database: Database, name: str) -> None:
        self.database, self.name = database, name
        self._entries = self._count_entries()
        self.state = {"batches": 0}
        if self._entries:
            self.state = json.loads(
                filesystem.read_text(database.spark, self._entry(self._entries - 1))
            )

    @property
    def batches(self) -> int:
        return self.state["batches"]

    def attach(self) -> None:
        """Register the table from the schema in its journal, if any, unless it is already in the catalog."""
        if "schema" in self.state:
            self.database.declare(
                self.name,
                StructType.fromJson(self.state["schema"]),
                self.state["comment"],
                BATCH_COLUMN,
            )

    def define(self, schema: StructType, comment: str, definition: str) -> None:
        """Create the table, discarding any rows written under a previous definition."""
        database = self.database
        table_schema = StructType(list(schema)).add(BATCH_COLUMN, "integer")
        if self._entries:
            # Invalidate the journal state first, so a failure here forces a rebuild whatever the next definition is.
            self._note(definition=None, batches=0)
            database.redeclare(self.name, table_schema, comment, BATCH_COLUMN)
        elif (
            database.has(self.name)
            and BATCH_COLUMN
            not in database.spark.table(database.qualified(self.name)).columns
        ):
            raise ValueError(
                f"{self.name} was made by a full run; keep it current in another database"
            )
        else:
            database.declare(self.name, table_schema, comment, BATCH_COLUMN)
        self._note(
            definition=definition, schema=table_schema.jsonValue(), comment=comment
        )

    def rows(self) -> DataFrame:
        """Return the rows of all committed batches, including the batch column."""
        return self.database.spark.table(self.database.qualified(self.name)).filter(
            F.col(BATCH_COLUMN) < self.batches
        )

    def batch(self, batch_id: int) -> DataFrame:
        return self.rows().filter(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)

    def append(self, batches: Sequence[DataFrame], **metadata: int) -> None:
        """Write the next batches in a single job, then commit them to the journal along with `metadata`."""
        batch_dfs = (
            df.withColumn(BATCH_COLUMN, F.lit(batch_id))
            for batch_id, df in enumerate(batches, self.batches)
        )
        reduce(DataFrame.union, batch_dfs).write.insertInto(
            self.database.qualified(self.name), overwrite=True
        )
        self.database.refresh(self.name)
        self._note(batches=self.batches + len(batches), **metadata)

    def _note(self, **updates: object) -> None:
        filesystem.write_text(
            self.database.spark,
            self._entry(self._entries),
            json.dumps(self.state | updates),
        )
        self.state |= updates
        self._entries += 1

    def _entry(self, entry_id: int) -> str:
        return f"{self.database.progress_folder(self.name)}/journal/{entry_id}"

    def _count_entries(self) -> int:
        """Count journal entries. IDs are contiguous, so a binary search avoids listing the folder."""

        def is_missing(entry_id: int) -> bool:
            return not filesystem.exists(self.database.spark, self._entry(entry_id))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_missing)
