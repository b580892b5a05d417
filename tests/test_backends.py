import threading
import uuid
from functools import partial

import pytest
from pyspark.sql import functions as F

from docketry.operators.backends import (
    CallPolicy,
    extract_with_backend,
    extract_with_fallback,
    parse_with_backend,
)
from docketry.operators.example_backends import PromptedExtractor
from docketry.operators.normalize import build_output_rows, with_status
from docketry.plans.documents import DocumentJob
from docketry.presets import REPAIR_ORDERS
from tests.support import make_dataset_df, collect_sorted_rows


def test_backends_are_called_once_per_row_with_multiple_output_tables(
    spark, database, tmp_path
):
    def parser(content, options):
        (tmp_path / f"parsed-{uuid.uuid4()}").touch()
        if content == b"bad":
            raise OSError
        return {
            "elements": [
                {"type": "text", "content": text}
                for text in content.decode().split(options["at"])
            ]
        }

    def extractor(text, schema, instructions):
        (tmp_path / f"extracted-{uuid.uuid4()}").touch()
        assert (
            "parts" in schema["service_lines"]["items"]["properties"]
            and "workshop order" in instructions
        )
        if text == "RO 2":
            raise TimeoutError("no answer")
        return {
            "vin": text,
            "service_lines": [{"line_number": 1, "parts": [{"quantity": "3"}]}],
        }

    job = DocumentJob(
        REPAIR_ORDERS,
        parse=partial(parse_with_backend, parser=parser, options={"at": "|"}),
        extract=partial(extract_with_backend, extractor=extractor),
    )
    uploads = {"a": b"RO 1|x|RO 2", "b": b"bad", "c": b""}
    job.load(
        make_dataset_df(
            spark,
            "source_files",
            [{"path": p, "content": c} for p, c in uploads.items()],
        ),
        database,
    )

    assert collect_sorted_rows(
        database.table("ro_documents_parsed"), "path", "parsed.error_message"
    ) == [
        ("a", None),
        ("b", "OSError"),
    ]
    assert collect_sorted_rows(
        with_status(database.table("ro_extracted")), "error_message"
    ) == [(None,), ("no answer",)]
    assert collect_sorted_rows(database.table("repair_orders"), "ro_number", "vin") == [
        ("1", "RO 1\nx")
    ]
    assert collect_sorted_rows(
        database.table("parts_detail"), "ro_number", "line_number", "quantity"
    ) == [("1", 1, 3)]
    assert (
        len(list(tmp_path.glob("parsed-*")))
        == len(list(tmp_path.glob("extracted-*")))
        == 2
    )


def test_invalid_backend_result_fails_only_its_own_row(spark):
    results = {
        "fine": {"year": 2020},
        "nothing": None,
        "not a number": {"total_due": float("nan")},
    }
    records_df = make_dataset_df(
        spark,
        "record_texts",
        [{"path": "a", "ro_number": key, "ro_content": key} for key in results],
    )
    extracted_df = extract_with_backend(
        records_df, REPAIR_ORDERS, lambda text, *_: results[text]
    )
    orders_df = build_output_rows(
        extracted_df, REPAIR_ORDERS, REPAIR_ORDERS.output("repair_orders")
    )
    assert collect_sorted_rows(orders_df, "ro_number", "vehicle_year") == [
        ("fine", 2020)
    ]
    assert with_status(extracted_df).filter(F.col("status") == "error").count() == 2


def test_fallback_is_called_only_when_rule_extraction_fails(spark, tmp_path):
    def extractor(text, schema, instructions):
        (tmp_path / f"{text} {uuid.uuid4()}").touch()
        return {"year": 1999}

    texts = {"1": "Year: 2020", "2": "prose"}
    records_df = make_dataset_df(
        spark,
        "record_texts",
        [{"ro_number": key, "ro_content": texts[key]} for key in texts],
    )
    extracted_df = extract_with_fallback(records_df, REPAIR_ORDERS, extractor)
    orders_df = build_output_rows(
        extracted_df, REPAIR_ORDERS, REPAIR_ORDERS.output("repair_orders")
    )
    assert collect_sorted_rows(orders_df, "ro_number", "vehicle_year") == [
        ("1", 2020),
        ("2", 1999),
    ]
    assert [file.name.split()[0] for file in tmp_path.iterdir()] == ["prose"]


def test_prompted_extractor_sends_schema_and_parses_json_from_response():
    prompts = []

    # The model responses in this test are synthetic.
    def complete(prompt):
        prompts.append(prompt)
        return 'Here it is:\n```json\n{"vin": "V{1}"}\n``` Anything else? {'

    schema = REPAIR_ORDERS.schema.to_dict()
    assert PromptedExtractor(complete)("RO {1}", schema, "Be exact.") == {"vin": "V{1}"}
    assert all(
        fragment in prompts[0]
        for fragment in ("RO {1}", "Be exact.", "Odometer at drop-off")
    )
    with pytest.raises(ValueError, match="no JSON"):
        PromptedExtractor(lambda prompt: "I cannot read this.")("RO 1", schema, "")


def test_backend_calls_run_concurrently_and_retry_transient_errors(spark):
    attempts, barriers = [], {}

    def extractor(text, schema, instructions):
        attempts.append(text)
        if attempts.count(text) == 1:
            barriers.setdefault("first attempts", threading.Barrier(3)).wait(30)
        if text == "refused":
            raise ValueError(f"refused on attempt {attempts.count(text)}")
        if text == "down" or attempts.count(text) < 3:
            raise TimeoutError(f"no answer to attempt {attempts.count(text)}")
        return {"vin": text}

    rows = [
        {"path": text, "ro_number": "1", "ro_content": text}
        for text in ("down", "flaky", "refused")
    ]
    records_df = make_dataset_df(spark, "record_texts", rows).coalesce(1)
    extracted_df = extract_with_backend(
        records_df,
        REPAIR_ORDERS,
        extractor,
        CallPolicy(concurrency=3, retries=2, pause=0.01),
    )
    assert collect_sorted_rows(with_status(extracted_df), "path", "error_message") == [
        ("down", "no answer to attempt 3"),
        ("flaky", None),
        ("refused", "refused on attempt 1"),
    ]
