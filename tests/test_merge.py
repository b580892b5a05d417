import random
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from docketry.operators.merge import upsert_latest
from docketry.plans.publishing import merge_records, read_merged_records
from docketry.presets import REPAIR_ORDERS
from docketry.sources.catalog import Database
from tests.support import make_extractor_call, make_dataset_df, collect_sorted_rows

LOADS = [
    [
        make_extractor_call(1, "1", {"vin": "old", "year": 2001}),
        make_extractor_call(2, "2", {"vin": "only"}),
        make_extractor_call(9, "3", {"vin": "higher id"}),
    ],
    [
        make_extractor_call(3, "1", {"vin": "new"}, hours=1),
        make_extractor_call(4, "2", '{"error_message": ""}', hours=1),
        make_extractor_call(5, "3", {"vin": "x"}),
    ],
]


def merge(database, rows, **options):
    updates_df = database.spark.createDataFrame(rows, "key int, version int")
    return upsert_latest(
        database, "things", updates_df, ["key"], ["version"], "Things", **options
    )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_merge_keeps_latest_successful_extraction_regardless_of_load_order(
    spark, database, order
):
    for index in order:
        merge_records(
            make_dataset_df(spark, "extraction_results", LOADS[index] * 2),
            REPAIR_ORDERS,
            database,
            "orders",
        )
    assert collect_sorted_rows(
        read_merged_records(database, "orders"),
        "ro_number",
        "call_id",
        "vin",
        "vehicle_year",
    ) == [
        ("1", 3, "new", None),
        ("2", 2, "only", None),
        ("3", 9, "higher id", None),
    ]


def segment_sizes(database) -> list[int]:
    return [
        size
        for _, size in database.table("things").groupBy("segment").count().collect()
    ]


def test_small_upsert_reads_and_writes_only_affected_segments(database):
    merge(database, [(key, 1) for key in range(0, 2000, 2)], rows_per_segment=200)
    assert segment_sizes(database) == [100] * 10
    (target_segment,) = collect_sorted_rows(
        database.table("things").filter("key = 1000"), "segment"
    )
    unaffected_files = [
        Path(urlparse(file).path)
        for file in database.table("things").inputFiles()
        if f"={target_segment[0]}/" not in file
    ]
    original_contents = [file.read_bytes() for file in unaffected_files]
    for file in unaffected_files:
        file.write_bytes(b"made unreadable for this test")

    assert merge(
        database, [(1000, 2), (1001, 1), (1002, 0)], rows_per_segment=200
    ) == list(target_segment)
    for file, content in zip(unaffected_files, original_contents):
        file.write_bytes(content)
    expected = dict.fromkeys(range(0, 2000, 2), 1) | {1000: 2, 1001: 1}
    assert collect_sorted_rows(database.table("things"), "key", "version") == sorted(
        expected.items()
    )


def test_repeated_upserts_compact_small_files_and_clean_up_scratch_data(
    database, monkeypatch, tmp_path
):
    monkeypatch.setattr("docketry.operators.merge.FILES_PER_SEGMENT", 3)
    monkeypatch.setattr(
        "docketry.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    for key in range(5):
        merge(database, [(key, 1)])
    assert (
        segment_sizes(database) == [5]
        and len(database.table("things").inputFiles()) <= 3
    )
    assert not list(tmp_path.iterdir())


def test_growing_segments_split_on_key_boundaries(database):
    rng, expected = random.Random(0), {}
    for version in (1, 3, 2):
        rows_per_key = {key: rng.randrange(1, 4) for key in rng.sample(range(60), 30)}
        merge(
            database,
            [
                (key, version)
                for key, num_rows in rows_per_key.items()
                for _ in range(num_rows)
            ],
            rows_per_segment=20,
        )
        expected |= {
            key: (version, num_rows)
            for key, num_rows in rows_per_key.items()
            if version > expected.get(key, (0,))[0]
        }
    assert max(segment_sizes(database)) <= 24
    expected_rows = [
        (key, version)
        for key, (version, num_rows) in expected.items()
        for _ in range(num_rows)
    ]
    assert collect_sorted_rows(database.table("things"), "key", "version") == sorted(
        expected_rows
    )


def test_merge_resumes_with_empty_catalog(spark, database):
    merge(database, [(1, 5), (2, 1)])
    spark.sql(f"DROP TABLE {database.qualified('things')}")
    merge(database, [(1, 4), (2, 2), (3, 1)])
    assert collect_sorted_rows(database.table("things"), "key", "version") == [
        (1, 5),
        (2, 2),
        (3, 1),
    ]


def test_interrupted_segment_overwrite_recovers_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def failing_insert(*_, **__):
        shutil.rmtree(tmp_path / "things" / "segment=0")
        raise ConnectionError

    database = Database.open(spark, "crashing", str(tmp_path))
    merge(database, [(1, 1), (2, 1)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Database, "insert", failing_insert)
        merge(database, [(2, 2)])

    merge(database, [(3, 1)])
    assert collect_sorted_rows(database.table("things"), "key", "version") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    merge(database, [(2, 3)])
    merge(database, [])
    assert collect_sorted_rows(database.table("things"), "key", "version") == [
        (1, 1),
        (2, 3),
        (3, 1),
    ]
    assert len(list((tmp_path / "_pending" / "things").iterdir())) == 1
