"""Apply a user-supplied parser or extractor, such as an OCR engine or a language model, to every row.

A backend is any picklable callable. Each task gets its own copy, so an object can initialize its client lazily
and reuse it. Any exception it raises becomes that row's error message and does not affect other rows.

Backends may be slow, metered and nondeterministic. Materialize their results before reading them, as the jobs in
`docketry.plans` do, so that every downstream table sees the same results.
"""

import json
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.arrays import once
from docketry.functions.json_text import parse_payload
from docketry.operators.extraction import build_rule_payload
from docketry.operators.parsing import PARSED, UNREAD, filter_non_empty_files
from docketry.schema import DocumentKind

# (file bytes, options) -> {"elements": [{"type", "content", "confidence", "bbox"}], "metadata": {...}}
Parser = Callable[[bytes, Mapping[str, str]], Mapping[str, Any]]
# (record text, field schema, instructions) -> {field: value, section: [{field: value}]}
Extractor = Callable[[str, Mapping[str, Any], str], Mapping[str, Any]]


@dataclass(frozen=True)
class CallPolicy:
    """Per-task concurrency and retry settings for backend calls. Defaults to sequential calls with no retries.

    With `concurrency` above 1, the backend must be thread-safe. A call that raises one of the `transient`
    errors is retried up to `retries` times, with exponential backoff starting at `pause` seconds.
    """

    concurrency: int = 1
    retries: int = 0
    pause: float = 1.0
    transient: tuple[type[Exception], ...] = (ConnectionError, TimeoutError)

    def persistently(self, func: Callable[..., Any], *args: Any) -> Any:
        for attempt in range(self.retries):
            try:
                return func(*args)
            except self.transient:
                time.sleep(self.pause * 2**attempt)
        return func(*args)


SEQUENTIAL_POLICY = CallPolicy()


def parse_with_backend(
    files: DataFrame,
    parser: Parser,
    options: Mapping[str, str] | Column | None = None,
    calling: CallPolicy = SEQUENTIAL_POLICY,
) -> DataFrame:
    """Call `parser` once per non-empty file. Elements without an `id` are numbered in the order given.

    `options` is either a mapping applied to all files or a map column of per-file options.
    """
    options_json = (
        F.to_json(options)
        if isinstance(options, Column)
        else F.lit(json.dumps(dict(options or {})))
    )

    def parse(content: bytes, encoded_options: str | None) -> dict[str, Any]:
        result = parser(content, json.loads(encoded_options or "{}"))
        elements = [
            {"id": index, **element} for index, element in enumerate(result["elements"])
        ]
        return {"document": {"elements": elements}, "metadata": result.get("metadata")}

    unread_error = F.lit(json.dumps({"error_message": UNREAD}))
    parsed = F.from_json(
        F.coalesce(
            _call_per_row(parse, calling, F.col("content"), options_json), unread_error
        ),
        PARSED,
    )
    return filter_non_empty_files(files).select("path", parsed.alias("parsed"))


def extract_with_backend(
    records: DataFrame,
    kind: DocumentKind,
    extractor: Extractor,
    calling: CallPolicy = SEQUENTIAL_POLICY,
) -> DataFrame:
    """Call `extractor` once per record with the kind's schema and instructions. Payloads are VARIANTs."""
    with_responses = records.withColumn(
        "answer",
        _call_extractor(extractor, kind, calling, F.col(kind.boundary.content)),
    )
    return with_responses.select(
        "path",
        kind.boundary.key,
        _response_to_payload(with_responses).alias("extracted"),
    )


def extract_with_fallback(
    records: DataFrame,
    kind: DocumentKind,
    extractor: Extractor,
    calling: CallPolicy = SEQUENTIAL_POLICY,
) -> DataFrame:
    """Apply rule-based extraction, falling back to the expensive `extractor` only where the rules find nothing.

    The records are scanned once, and only the texts that need the extractor are sent to Python.
    """
    key = kind.boundary.key
    content = kind.boundary.content
    rule_results = records.select(
        "path", key, content, once(build_rule_payload(kind)).alias("by_rules")
    )
    rules_failed = F.isnotnull("by_rules.error_message")
    with_responses = rule_results.withColumn(
        "answer",
        _call_extractor(extractor, kind, calling, F.when(rules_failed, F.col(content))),
    )
    extracted = F.when(rules_failed, _response_to_payload(with_responses)).otherwise(
        F.to_variant_object("by_rules")
    )
    return with_responses.select(
        "path", key, extracted.alias("extracted"), rules_failed.alias("used_fallback")
    )


def _call_extractor(
    extractor: Extractor, kind: DocumentKind, calling: CallPolicy, texts: Column
) -> Column:
    schema = kind.schema.to_dict()
    instructions = kind.instructions

    def extract(text: str) -> dict[str, Any]:
        return {
            "error_message": None,
            "response": _wrap_scalars(extractor(text, schema, instructions)),
        }

    return _call_per_row(extract, calling, texts)


def _response_to_payload(df: DataFrame) -> Column:
    error_payload = F.to_variant_object(
        F.struct(F.lit("no usable result").alias("error_message"))
    )
    return F.coalesce(parse_payload(df.sparkSession, F.col("answer")), error_payload)


def _wrap_scalars(values: Mapping[str, Any]) -> dict[str, Any]:
    """Wrap each scalar as {"value": x}. Undeclared fields are kept so that schema drift can be detected."""
    wrapped = {}
    for name, value in values.items():
        is_section = isinstance(value, list | tuple) and all(
            isinstance(item, Mapping) for item in value
        )
        wrapped[name] = (
            [_wrap_scalars(item) for item in value] if is_section else {"value": value}
        )
    return wrapped


def _call_per_row(
    func: Callable[..., dict[str, Any]], calling: CallPolicy, *args: Column
) -> Column:
    """Apply `func` to each row and return the result as JSON. A null first argument skips the call and yields null.

    The UDF is marked nondeterministic so that the optimizer never duplicates it.
    """

    def call_safely(*row: pa.Scalar) -> str | None:
        if not row[0].is_valid:
            return None
        try:
            result = calling.persistently(func, *(value.as_py() for value in row))
            return json.dumps(result, allow_nan=False, default=str)
        except Exception as error:
            return json.dumps({"error_message": str(error) or type(error).__name__})

    def call_backend(*columns: pa.Array) -> pa.Array:
        if calling.concurrency == 1:
            return pa.array(list(map(call_safely, *columns)), pa.string())
        with ThreadPoolExecutor(calling.concurrency) as pool:
            return pa.array(list(pool.map(call_safely, *columns)), pa.string())

    return F.arrow_udf(call_backend, "string").asNondeterministic()(*args)
