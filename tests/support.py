"""Shared test helpers for building small inputs, comparing results with DuckDB, and inspecting query plans."""

import io
import json
import math
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.plans.documents import DocumentJob
from docketry.sources.catalog import Database
from docketry.sources.datasets import SCHEMAS

START = datetime(2024, 3, 1, tzinfo=UTC)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def collect_table_contents(
    job: DocumentJob, database: Database
) -> dict[str, list[str]]:
    """Collect the rows of each of the job's tables, asserting that each table has its expected comment."""
    steps = [step for stage in job.stages for step in stage]
    assert all(database.comment(step.table) == step.comment for step in steps)
    return {
        step.table: sorted(map(str, database.table(step.table).collect()))
        for step in steps
    }


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named workshop dataset's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_dataset_df(
    spark: SparkSession, name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_dataset(
    data_dir: Path, name: str, rows: Sequence[Mapping], file_name: str | None = None
) -> None:
    data_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), data_dir / f"{file_name or name}.parquet"
    )


def element(
    element_id: int | None,
    content: str | None,
    kind: str | None = "text",
    page: int = 0,
) -> dict:
    return {
        "id": element_id,
        "type": kind,
        "content": content,
        "bbox": [{"page_id": page, "coord": [0, 0, 9, 9]}],
    }


def document(path: str, elements: Sequence[Mapping]) -> dict:
    return {
        "path": path,
        "parsed_at": START,
        "parsed": json.dumps({"document": {"elements": list(elements)}}),
    }


def wrap_payload(values: Mapping) -> dict:
    """Convert plain nested values to the extractor payload format."""
    return {
        name: (
            [wrap_payload(item) for item in value]
            if isinstance(value, list)
            else {"value": value}
        )
        for name, value in values.items()
    }


def make_extractor_call(
    call_id: int,
    ro_number: str,
    payload: Mapping | str | None,
    hours: float = 0,
    path: str = "a.pdf",
) -> dict:
    """Build an extractor call row. A mapping is wrapped as a successful response; strings and None pass through."""
    extracted = (
        json.dumps({"response": wrap_payload(payload)})
        if isinstance(payload, Mapping)
        else payload
    )
    extracted_at = START + timedelta(hours=hours)
    return {
        "call_id": call_id,
        "path": path,
        "ro_number": ro_number,
        "extracted_at": extracted_at,
        "extracted": extracted,
    }


def pdf_from_content(
    pages: Sequence[bytes], compress: bool = False, trailer: bytes = b""
) -> bytes:
    """Build a PDF from one content stream per page. Objects are written in reverse page order."""
    page_refs = b" ".join(b"%d 0 R" % (3 + 2 * index) for index in range(len(pages)))
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] >>" % page_refs,
    }
    for index, content in reversed(list(enumerate(pages))):
        stream, filter_entry = (
            (zlib.compress(content), b"/Filter /FlateDecode")
            if compress
            else (content, b"")
        )
        objects[3 + 2 * index] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            4 + 2 * index
        )
        objects[4 + 2 * index] = b"<< %s /Length %d >>\nstream\n%s\nendstream" % (
            filter_entry,
            len(stream),
            stream,
        )
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % item for item in objects.items())
    return b"%%PDF-1.4\n%strailer\n<< /Root 1 0 R %s >>\n%%%%EOF\n" % (body, trailer)


def pdf(
    pages: Sequence[Sequence[str]], compress: bool = False, trailer: bytes = b""
) -> bytes:
    """Build a PDF from the lines of text on each page."""

    def encode_line(line: str) -> bytes:
        escaped = re.sub(rb"[()\\]", rb"\\\g<0>", line.encode("cp1252"))
        return b"(%s) Tj T*\n" % re.sub(
            rb"[^ -~]", lambda match: b"\\%03o" % match[0][0], escaped
        )

    return pdf_from_content(
        [b"BT\n%sET" % b"".join(map(encode_line, lines)) for lines in pages],
        compress,
        trailer,
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with the datasets in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            dataset_path = Path(data_dir, f"{name}.parquet")
            if dataset_path.exists():
                file_pattern = (
                    dataset_path / "*.parquet"
                    if dataset_path.is_dir()
                    else dataset_path
                )
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
