import math
import random
from collections import Counter
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docketry.learning import classifier, queries
from docketry.learning.headers import learn_header_extraction
from docketry.learning.lines import (
    learn_labor_hours,
    learn_operation_codes,
    learn_pay_types,
)
from docketry.operators.expected_sql import ORDER_FIELDS
from docketry.operators.queries import extract_fields
from docketry.presets.repair_orders import PAY_TYPES, REPAIR_ORDERS
from docketry.sources.datasets import read_dataset
from tests import by_hand
from tests.support import make_dataset_df, collect_sorted_rows


def compute_holdout_accuracy(df, label_col, prediction_col):
    return (
        df.filter("held_out")
        .agg(F.avg(F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("int")))
        .first()[0]
    )


def test_header_extraction_holdout_accuracy(spark, data_dir):
    predictions_df = queries.learn_header_extraction(spark, data_dir)
    labeled_df = read_dataset(spark, data_dir, "keyed_values").join(
        predictions_df, ["path", "ro_number", "field_name"]
    )
    assert compute_holdout_accuracy(labeled_df, "keyed_value", "predicted_value") >= 0.9
    records_df = read_dataset(spark, data_dir, "record_texts")
    rows = predictions_df.join(records_df, ["path", "ro_number"]).collect()
    assert len(rows) == 6 * records_df.count()
    predicted_rows = [row for row in rows if row.predicted_value is not None]
    assert all(
        row.predicted_value and row.predicted_value in row.ro_content
        for row in predicted_rows
    )


def test_element_type_holdout_accuracy(spark, data_dir):
    labeled_df = queries.learn_element_types(spark, data_dir).filter(
        F.isnotnull("element_type")
    )
    assert (
        compute_holdout_accuracy(labeled_df, "element_type", "predicted_type") >= 0.97
    )


def test_operation_code_holdout_accuracy(spark, data_dir):
    labeled_df = queries.learn_operation_codes(spark, data_dir).filter("op_code != ''")
    assert compute_holdout_accuracy(labeled_df, "op_code", "predicted_op_code") >= 0.72


def test_pay_type_holdout_accuracy(spark, data_dir):
    labeled_df = queries.learn_pay_types(spark, data_dir).filter(
        F.col("pay_type").isin(*PAY_TYPES)
    )
    assert compute_holdout_accuracy(labeled_df, "pay_type", "predicted_pay_type") >= 0.9


def test_labor_hours_holdout_mae_beats_median_baseline(spark, data_dir):
    predictions_df = queries.learn_labor_hours(spark, data_dir)
    median = (
        predictions_df.filter("NOT held_out").agg(F.median("labor_hours")).first()[0]
    )
    hours = F.col("labor_hours")
    errors_df = predictions_df.filter("held_out").agg(
        F.avg(F.abs(hours - F.col("predicted_hours"))), F.avg(F.abs(hours - median))
    )
    model_mae, baseline_mae = errors_df.first()
    assert model_mae <= 0.3 * baseline_mae


@pytest.mark.parametrize(
    ("query", "inputs", "label", "other_label"),
    [
        (queries.learn_element_types, ["layout_elements"], "element_type", "figure"),
        (queries.learn_operation_codes, ["ro_lines"], "op_code", "ZZ"),
        (queries.learn_pay_types, ["ro_lines", "ro_headers"], "pay_type", "INTR"),
        (queries.learn_labor_hours, ["ro_lines", "ro_headers"], "labor_hours", 99.0),
        (
            queries.learn_header_extraction,
            ["keyed_values", "record_texts"],
            "keyed_value",
            "CUST",
        ),
    ],
)
def test_predicts_all_edge_case_rows_without_holdout_label_leakage(
    spark, awkward_dir, tmp_path, query, inputs, label, other_label
):
    held_out = F.expr(
        "element_id % 5 = 0" if label == "element_type" else "ro_number RLIKE '[05]$'"
    )
    for name in inputs:
        df = read_dataset(spark, awkward_dir, name)
        if label in df.columns:
            df = df.withColumn(
                label, F.when(held_out, other_label).otherwise(F.col(label))
            )
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))

    baseline_rows = collect_sorted_rows(query(spark, awkward_dir).drop(label))
    assert collect_sorted_rows(query(spark, str(tmp_path)).drop(label)) == baseline_rows
    if "ro_lines" in inputs:
        assert (
            len(baseline_rows) == read_dataset(spark, awkward_dir, "ro_lines").count()
        )
    if label == "labor_hours":
        assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in baseline_rows)
    elif label != "keyed_value":
        assert all(row[-1] for row in baseline_rows)


def test_predictions_require_at_least_one_training_example(spark):
    rows = [
        {"ro_number": "1", "op_code": "A", "labor_hours": 2.0},
        {"ro_number": "2", "complaint": "noise"},
    ]
    lines_df = make_dataset_df(spark, "ro_lines", rows)
    orders_df = make_dataset_df(spark, "ro_headers", [])
    for held_out, code, hours in ((True, None, None), (False, "A", 2.0)):
        assert (
            collect_sorted_rows(
                learn_operation_codes(lines_df, F.lit(held_out)), "predicted_op_code"
            )
            == [(code,)] * 2
        )
        assert (
            collect_sorted_rows(
                learn_labor_hours(orders_df, lines_df, F.lit(held_out)),
                "predicted_hours",
            )
            == [(hours,)] * 2
        )


def test_learns_high_cardinality_operation_codes(spark):
    unique_token = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    lines_df = spark.range(2000).select(
        F.explode(F.lit(["1", "5"])).alias("ro_number"),
        F.lit(1).alias("line_number"),
        F.col("id").cast("string").alias("op_code"),
        unique_token.alias("complaint"),
        F.lit("worn").alias("cause"),
        F.lit(None).cast("string").alias("correction"),
    )
    assert (
        compute_holdout_accuracy(
            learn_operation_codes(lines_df, F.col("ro_number") == "5"),
            "op_code",
            "predicted_op_code",
        )
        == 1
    )


def test_tokens_shared_by_many_codes_do_not_inflate_shuffle_size(spark):
    rng = random.Random(1)
    vocabulary = [first + second for first in "abcdefgh" for second in "abcde"]
    rows = [
        {
            "ro_number": str(n),
            "op_code": str(n % 200),
            "complaint": " ".join(rng.sample(vocabulary, 20)),
        }
        for n in range(4000)
    ]
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    assert len(
        learn_operation_codes(
            make_dataset_df(spark, "ro_lines", rows), F.lit(False)
        ).collect()
    ) == len(rows)
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert 0 < shuffle_bytes < 1000 * len(rows)


@pytest.mark.parametrize(
    ("tokens_per_block", "weights_at_once"),
    [(40, 1), (1 << 20, 50), (1 << 20, 1 << 16)],
)
def test_classifier_matches_reference_naive_bayes_for_any_block_size(
    spark, monkeypatch, tokens_per_block, weights_at_once
):
    rng = random.Random(2)
    examples = [
        (rng.choice("ABCDE"), rng.choices("abcdefghijkl", k=rng.randrange(6)))
        for _ in range(80)
    ]
    examples += [("Z", ["tied"]), ("É", ["tied"])]
    unlabeled_examples = [
        rng.choices("abcdefghijklmnop", k=rng.randrange(6)) for _ in range(200)
    ] + [["tied"], ["new"], None]
    rows = [
        (n, *row)
        for n, row in enumerate(
            examples + [(None, tokens) for tokens in unlabeled_examples]
        )
    ]
    label_counts = Counter(label for label, _ in examples)
    token_counts = {
        label: Counter(
            t
            for example_label, tokens in examples
            if example_label == label
            for t in tokens
        )
        for label in label_counts
    }
    vocabulary = set().union(*token_counts.values())

    def predict_label(tokens):
        def score(label):
            total = token_counts[label].total() + 0.1 * len(vocabulary)
            return label_counts[label] * math.prod(
                sorted(
                    (token_counts[label][t] + 0.1) / total
                    for t in tokens
                    if t in vocabulary
                )
            )

        scores = [
            (score(label), label)
            for label in label_counts
            if any(token_counts[label][t] for t in tokens)
        ]
        return (
            max(scores)[1]
            if scores
            else max(sorted(label_counts), key=label_counts.get)
        )

    monkeypatch.setattr(classifier, "TOKENS_PER_BLOCK", tokens_per_block)
    monkeypatch.setattr(classifier, "WEIGHTS_AT_ONCE", weights_at_once)
    features_df = spark.createDataFrame(
        rows, "number int, code string, tokens array<string>"
    )
    predictions_df = classifier.classify(features_df, "code", F.lit(True), "predicted")
    assert collect_sorted_rows(predictions_df) == [
        (n, label, predict_label(tokens or [])) for n, label, tokens in rows
    ]


def test_pay_type_prediction_uses_full_complaint_text(spark):
    examples = [
        ("1", "WARR", "noise under recall"),
        ("2", "CUST", "noise after pothole"),
        ("3", "CUST", "noise"),
    ]
    rows = [
        {"ro_number": n, "pay_type": p, "complaint": c}
        for n, p, c in [*examples, ("5", None, "noise again recall")]
    ]
    predictions_df = learn_pay_types(
        make_dataset_df(spark, "ro_headers", []),
        make_dataset_df(spark, "ro_lines", rows),
        F.lit(False),
    )
    assert collect_sorted_rows(
        predictions_df.filter("ro_number = '5'"), "predicted_pay_type"
    ) == [("WARR",)]


def test_labor_hours_applies_shrinkage_to_rare_vehicle_years(spark):
    years = [2020] * 40 + [2001] * 10
    orders = [
        {"ro_number": str(n), "vehicle_year": year, "source_file": "a"}
        for n, year in enumerate(years)
    ]
    lines = [
        {"ro_number": str(n), "labor_hours": 2.0 if year == 2001 else 1.0}
        for n, year in enumerate(years)
    ]
    predictions_df = learn_labor_hours(
        make_dataset_df(spark, "ro_headers", orders),
        make_dataset_df(spark, "ro_lines", lines),
        F.lit(False),
    )
    assert collect_sorted_rows(
        predictions_df.select("labor_hours", "predicted_hours").distinct()
    ) == [(1.0, 1.0), (2.0, 1.5)]


def test_header_extraction_tolerates_typo_in_long_label(spark):
    # The label and its misspelling in this test are synthetic.
    label = "Odometer reading as found when the car was handed in " * 40
    texts = {
        "1": f"{label}: 100\nOut: 101",
        "2": f"{label}: 200\nOut: 201",
        "new": f"Out: 12\nA{label[1:]}: 12345",
    }
    records_df = make_dataset_df(
        spark,
        "record_texts",
        [{"path": "a", "ro_number": n, "ro_content": t} for n, t in texts.items()],
    )
    labeled_rows = [
        {"path": "a", "ro_number": n, "field_name": "miles_in", "keyed_value": f"{n}00"}
        for n in "12"
    ]
    labeled_df = make_dataset_df(spark, "keyed_values", labeled_rows)
    predictions_df = learn_header_extraction(
        records_df, labeled_df, REPAIR_ORDERS, ["miles_in"], F.lit(False)
    )
    assert collect_sorted_rows(
        predictions_df.filter("ro_number = 'new'"), "predicted_value"
    ) == [("12345",)]


def test_nonstandard_layouts_are_published_using_stored_cues(spark, data_dir, database):
    result_df = queries.mixed_layouts_to_tables(spark, data_dir, database)
    rows_by_key = {(row.source_file, row.ro_number): row for row in result_df.collect()}
    for rule_row in extract_fields(spark, data_dir).collect():
        row = rows_by_key[rule_row[:2]]
        assert row.by_rules != rule_row.failed and (
            rule_row.failed or row[:18] == rule_row[:18]
        )
        assert row.published == (
            row.by_rules or any(value is not None for value in row[2:18])
        )
    assert database.table("repair_orders").count() == sum(
        row.published for row in rows_by_key.values()
    )
    unreadable_records = (
        read_dataset(spark, data_dir, "record_texts")
        .filter("ro_content LIKE '%[unreadable]'")
        .collect()
    )
    assert unreadable_records and not any(
        rows_by_key[record[:2]].published for record in unreadable_records
    )

    field_types = {name: field_type for name, _, field_type in ORDER_FIELDS}
    holdout_examples = (
        read_dataset(spark, data_dir, "keyed_values")
        .filter("ro_number RLIKE '[05]$'")
        .collect()
    )
    matches = [
        rows_by_key[example[:2]][example.field_name]
        == by_hand.cast_value(example.keyed_value, field_types[example.field_name])
        for example in holdout_examples
    ]
    assert sum(matches) >= 0.9 * len(matches)

    cue_files = database.table("ro_learned_cues").inputFiles()
    assert sorted(
        queries.mixed_layouts_to_tables(spark, data_dir, database).collect()
    ) == sorted(rows_by_key.values())
    assert database.table("ro_learned_cues").inputFiles() == cue_files


def test_operation_code_prediction_is_case_insensitive(spark):
    examples = [
        ("A", "squeal when braking"),
        ("B", "runs hot"),
        ("B", "very hot"),
        (None, "SQUEAL"),
        ("", "Hot"),
    ]
    lines_df = make_dataset_df(
        spark,
        "ro_lines",
        [
            {"ro_number": text, "op_code": code, "cause": text}
            for code, text in examples
        ],
    )
    predictions = dict(
        collect_sorted_rows(
            learn_operation_codes(lines_df, F.lit(False)),
            "ro_number",
            "predicted_op_code",
        )
    )
    assert (predictions["SQUEAL"], predictions["Hot"]) == ("A", "B")


def test_learns_new_field_label_despite_typo_and_incorrect_example(spark):
    # The layout, misspelled label and mistyped training example in this test are synthetic.
    texts = {str(n): f"Zurück ..... {n}99 | Ankunft ..... {n}00" for n in range(1, 5)}
    texts |= {
        "new": "Zurück = 799\nAnkvnft = 700",
        "absent": "Zurück = 1,799",
        "standard": "Miles In: 5",
    }
    labeled_values = {"1": "100", "2": "200", "3": "300", "4": "4O0"}
    records_df = make_dataset_df(
        spark,
        "record_texts",
        [{"path": "a", "ro_number": n, "ro_content": t} for n, t in texts.items()],
    )
    labeled_df = make_dataset_df(
        spark,
        "keyed_values",
        [
            {
                "path": "a",
                "ro_number": n,
                "field_name": "miles_in",
                "keyed_value": value,
            }
            for n, value in labeled_values.items()
        ],
    )
    predictions_df = learn_header_extraction(
        records_df, labeled_df, REPAIR_ORDERS, ["miles_in"], F.lit(False)
    )
    assert dict(
        collect_sorted_rows(predictions_df, "ro_number", "predicted_value")
    ) == {
        **labeled_values,
        "4": "400",
        "new": "700",
        "absent": None,
        "standard": "5",
    }
