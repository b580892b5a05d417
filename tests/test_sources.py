import threading
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from docketry.sources import filesystem
from docketry.sources.catalog import Database, run_concurrently
from docketry.sources.files import list_files, scan_files
from docketry.sources.scratch import checkpoint_to_parquet, create_scratch_dir
from tests.support import collect_sorted_rows


def test_scan_files_returns_relative_unescaped_paths(spark, tmp_path):
    folder = tmp_path / "up loads [1]"
    (folder / "2024=march").mkdir(parents=True)
    names = ["a (1).pdf", "b%20[2]+é.txt", "2024=march/c.pdf"]
    for name in names:
        (folder / name).write_bytes(name.encode())
    (folder / "empty.pdf").touch()
    assert collect_sorted_rows(
        scan_files(spark, f"{folder}/"), "path", "content"
    ) == sorted((n, n.encode()) for n in names)
    assert collect_sorted_rows(scan_files(spark, str(folder), "*.pdf"), "path") == [
        ("2024=march/c.pdf",),
        ("a (1).pdf",),
    ]


def test_scan_files_includes_hidden_files(spark, tmp_path):
    (tmp_path / "_2024").mkdir()
    names = ["a.txt", "_b.txt", ".c.pdf", "_2024/d.txt", "scan 10:30.txt"]
    for name in [*names, ".a.txt.crc"]:
        (tmp_path / name).write_bytes(name.encode())
    assert collect_sorted_rows(
        scan_files(spark, str(tmp_path)), "path", "content"
    ) == sorted((n, n.encode()) for n in names)
    assert collect_sorted_rows(
        scan_files(spark, str(tmp_path), "*.{pdf,png}"), "path"
    ) == [(".c.pdf",)]


def test_list_files_falls_back_to_hadoop_filesystem(spark, tmp_path, monkeypatch):
    def failing_arrow_store(root):
        raise OSError(root)

    (tmp_path / "_2024" / "march").mkdir(parents=True)
    for name in ["a.txt", "_2024/march/.b.txt"]:
        (tmp_path / name).write_text(name)
    monkeypatch.setattr("docketry.sources.files._arrow_store", failing_arrow_store)
    assert collect_sorted_rows(list_files(spark, str(tmp_path)), "path") == [
        ("_2024/march/.b.txt",),
        ("a.txt",),
    ]


def test_materialize_accepts_dataframe_sql_or_callable(spark, database):
    database.materialize("numbers", spark.range(3), "It's \\ small")
    assert collect_sorted_rows(
        database.materialize("doubled", "SELECT id * 2 AS n FROM numbers")
    ) == [(0,), (2,), (4,)]
    assert collect_sorted_rows(
        database.materialize("last", lambda: database.table("numbers").filter("id = 2"))
    ) == [(2,)]
    assert database.comment("numbers") == "It's \\ small"


def test_materialize_overwrites_data_and_schema_and_preserves_comment(spark, database):
    database.materialize("numbers", spark.range(3), "First comment")
    database.materialize("numbers", "SELECT 'x' AS other")
    assert collect_sorted_rows(spark.table(f"{database.name}.numbers")) == [("x",)]
    assert database.comment("numbers") == "First comment"


def test_unqualified_table_names_resolve_only_inside_as_current(spark, database):
    database.materialize("numbers", spark.range(3))
    with database.as_current():
        assert spark.table("numbers").count() == 3
    assert not spark.catalog.tableExists("numbers")


def test_database_accepts_catalog_qualified_name(spark, tmp_path):
    database = Database.open(spark, "spark_catalog.two_part", str(tmp_path))
    database.materialize("numbers", spark.range(3), "Three")
    assert (
        database.sql("FROM numbers").count()
        == spark.table("spark_catalog.two_part.numbers").count()
        == 3
    )
    assert database.comment("numbers") == "Three"


def test_non_table_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "precious.txt").write_text("keep me")
    database = Database.open(spark, "occupied", str(tmp_path))
    database.attach([("orders", "")])
    with pytest.raises(FileExistsError):
        database.materialize("orders", spark.range(1))
    with pytest.raises(FileExistsError):
        database.declare("orders", spark.range(1).schema, "")
    assert (tmp_path / "orders" / "precious.txt").read_text() == "keep me"


def test_unregistered_parquet_files_are_not_overwritten(spark, database):
    spark.range(5).write.parquet(database.folder("orders"))
    with pytest.raises(AnalysisException):
        database.materialize("orders", spark.range(1))
    assert spark.read.parquet(database.folder("orders")).count() == 5


def test_database_open_rejects_conflicting_location(spark, database, tmp_path):
    assert Database.open(spark, database.name) == database
    with pytest.raises(ValueError, match="already lies at"):
        Database.open(spark, database.name, str(tmp_path))


def test_concurrent_calls_have_isolated_local_properties(spark):
    barrier = threading.Barrier(2)

    def set_and_get_property(value: str) -> str:
        spark.sparkContext.setLocalProperty("owner", value)
        barrier.wait(30)
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(
        spark, [partial(set_and_get_property, name) for name in "ab"]
    ) == ["a", "b"]


def test_checkpoints_are_written_to_shared_checkpoint_dir(spark):
    checkpointed_df = checkpoint_to_parquet(spark.range(5))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert filesystem.qualified(spark, checkpointed_df.inputFiles()[0]).startswith(
        filesystem.qualified(spark, checkpoint_dir)
    )
    assert checkpointed_df.count() == 5


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        create_scratch_dir(cluster_session)


def test_create_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.create_temporary_folder(spark, str(tmp_path))
