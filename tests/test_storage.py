"""Tests for the table state visible to readers before, during and after successful or failed writes."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from meterlake.functions.columns import quoted
from meterlake.storage.files import Files, Journal
from meterlake.storage.lakehouse import Lakehouse
from meterlake.storage.schemas import SchemaMismatchError
from meterlake.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_path,
)
from meterlake.storage.table import ExpiryResult
from tests.builders import collect_multiset, list_data_files


@pytest.fixture
def table(lake):
    return lake.table("readings")


@pytest.fixture
def rows(spark):
    return lambda *values, ddl="part string, x int": spark.createDataFrame(
        list(values), ddl
    )


class TestOverwrite:
    def test_updates_catalog_and_keeps_previous_edition_readable(
        self, spark, table, rows
    ):
        first_edition = table.overwrite(rows(("a", 1)))
        table.overwrite(rows(("b", 2)))
        assert collect_multiset(spark.table(table.name)) == {("b", 2): 1}
        assert collect_multiset(
            table.read_files(table.edition(first_edition.number))
        ) == {("a", 1): 1}
        assert table.unused_folders() == [first_edition.location]

    def test_can_read_from_table_being_overwritten(self, table, rows):
        table.overwrite(rows(("a", 1)))
        table.overwrite(table.read().withColumn("x", col("x") + 1))
        assert collect_multiset(table.read()) == {("a", 2): 1}

    def test_rejects_mismatched_columns_unless_replace_schema_is_set(self, table, rows):
        table.overwrite(rows(("a", 1)))
        files_before = list_data_files(table.root)
        mismatched_df = rows((1.5, 1), ddl="X double, y int")
        with pytest.raises(SchemaMismatchError) as exc_info:
            table.overwrite(mismatched_df)
        assert exc_info.value.columns == ["part", "x", "y"]
        assert list_data_files(table.root) == files_before
        table.overwrite(mismatched_df, replace_schema=True)
        assert table.read().dtypes == [("X", "double"), ("y", "int")]

    def test_schema_check_ignores_column_order_case_and_nullability(self, table, rows):
        table.overwrite(rows(("a", 1)))
        table.overwrite(rows((2, "b"), ddl="X int not null, PART string"))
        assert collect_multiset(table.read(), "part", "x") == {("b", 2): 1}

    def test_failed_write_leaves_table_unchanged(self, spark, table, rows):
        table.overwrite(rows(("a", 1)), ["part"])
        failing_df = spark.range(8).selectExpr(
            "'b' AS part", "int(if(id = 7, raise_error('disk gone'), id)) AS x"
        )
        with pytest.raises(Exception, match="disk gone"):
            table.overwrite(failing_df, ["part"])
        assert collect_multiset(table.read()) == {("a", 1): 1}

    def test_registers_partitions_with_special_values(self, spark, table, rows):
        values = [("a b=c/d%20+'é", 1), ("007", 2), (None, 3)]
        table.overwrite(rows(*values), ["part"])
        assert (
            collect_multiset(table.read())
            == collect_multiset(table.read_files())
            == dict.fromkeys(values, 1)
        )
        assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 3

    def test_does_not_replace_unrelated_catalog_table(self, spark, table, rows):
        spark.sql(f"CREATE TABLE {table.name} (x int) USING parquet")
        with pytest.raises(ValueError, match="something else"):
            table.overwrite(rows(("a", 1)))
        assert spark.table(table.name).columns == ["x"]


class TestAppend:
    def test_new_columns_evolve_schema_without_rewriting_files(
        self, spark, table, rows
    ):
        table.overwrite(rows(("a", 1)))
        mtimes_before = {
            path: path.stat().st_mtime_ns for path in list_data_files(table.root)
        }
        table.append(rows(("b", True), ddl="PART string, y boolean"))
        assert (
            collect_multiset(spark.table(table.name))
            == collect_multiset(table.read_files())
            == {("a", 1, None): 1, ("b", None, True): 1}
        )
        assert {
            path: path.stat().st_mtime_ns for path in mtimes_before
        } == mtimes_before

    def test_rejects_column_type_change(self, table, rows):
        table.overwrite(rows(("a", 1)))
        with pytest.raises(SchemaMismatchError, match="x"):
            table.append(rows(("a", 1.5), ddl="part string, x double"))

    @pytest.mark.parametrize("moves_done", [0, 1, 2])
    def test_append_with_batch_id_is_idempotent_after_interruption(
        self, table, rows, monkeypatch, moves_done
    ):
        table.overwrite(rows(("a", 0)), ["part"])
        batch_df = rows(("a", 1), ("b", 2), ("c", 3))
        original_move = Files.move
        completed_moves = []

        def move_or_interrupt(files, source, target):
            if len(completed_moves) == moves_done:
                raise KeyboardInterrupt
            completed_moves.append(original_move(files, source, target))

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Files, "move", move_or_interrupt)
            table.append(batch_df, once_as="batch-0")
        table.append(batch_df, once_as="batch-0")
        table.append(batch_df, once_as="batch-0")
        assert collect_multiset(table.read(), "x") == {(x,): 1 for x in range(4)}

    def test_add_partitions_skips_existing_partitions(self, table, rows):
        table.overwrite(rows(("a", 1)), ["part"])
        assert table.add_partitions(rows(("a", 9), ("b", 2))) == ["part=b"]
        assert collect_multiset(table.read()) == {("a", 1): 1, ("b", 2): 1}


class TestReplacePartitions:
    def test_relocates_only_affected_partitions(self, table, rows):
        first_edition = table.overwrite(rows(("a", 1), ("b", 2), ("c", 3)), ["part"])
        table.replace_partitions(rows(("b", 20), ("d", 40)), including=["part=c"])
        assert (
            collect_multiset(table.read())
            == collect_multiset(table.read_files())
            == {("a", 1): 1, ("b", 20): 1, ("d", 40): 1}
        )
        assert table.partitions()["part=a"] == table.partitions(first_edition)["part=a"]
        assert table.unused_folders() == [
            f"{first_edition.location}/part={name}" for name in "bc"
        ]

    def test_append_writes_to_relocated_partition(self, table, rows):
        table.overwrite(rows(("a", 1)), ["part"])
        table.replace_partitions(rows(("a", 2)))
        table.append(rows(("a", 3)))
        assert collect_multiset(table.read(), "x") == {(2,): 1, (3,): 1}


class TestReadByPath:
    def test_path_returns_current_rows_and_root_is_not_readable(
        self, spark, table, rows
    ):
        table.overwrite(rows(("a", 1)), ["part"])
        table.overwrite(rows(("b", 2)), ["part"])
        table.stage(rows(("half written", 3)), ["part"])
        assert collect_multiset(
            spark.sql(f"SELECT part, x FROM parquet.{quoted(table.path())}")
        ) == {("b", 2): 1}
        with pytest.raises(AnalysisException):
            spark.sql(f"SELECT * FROM parquet.{quoted(table.root)}")

    def test_path_excludes_replaced_partitions(self, spark, table, rows):
        table.overwrite(rows(("a", 1), ("b, c}", 2)), ["part"])
        table.replace_partitions(rows(("a", 10)))
        assert collect_multiset(
            spark.sql(f"SELECT x FROM parquet.{quoted(table.path())}")
        ) == {(10,): 1, (2,): 1}
        partitioned_df = spark.read.option("basePath", table.data_folder).parquet(
            table.path()
        )
        assert collect_multiset(partitioned_df, "part", "x") == collect_multiset(
            table.read()
        )


class TestExpiry:
    @pytest.fixture(autouse=True)
    def three_editions_and_a_stopped_write(self, table, rows):
        table.overwrite(rows(("a", 1)), ["part"])
        table.overwrite(rows(("a", 2), ("b", 2)), ["part"])
        table.replace_partitions(rows(("b", 3)))
        table.stage(rows(("c", 4)), ["part"])

    def test_removes_only_data_unreferenced_by_retained_editions(self, spark, table):
        unrelated_file = Path(table.root.removeprefix("file:"), "notes.txt")
        unrelated_file.write_text("not the table's")
        assert table.expire(keep=2).freed_bytes > 0
        assert (table.edition_numbers(), len(list_data_files(table.root))) == (
            [2, 3],
            3,
        )
        assert collect_multiset(table.read_files(table.edition(2))) == {
            ("a", 2): 1,
            ("b", 2): 1,
        }
        with pytest.raises(FileNotFoundError, match="expired"):
            table.edition(1)

        table.expire()
        assert len(list_data_files(table.root)) == 2 and unrelated_file.exists()
        assert (
            collect_multiset(spark.table(table.name), "part", "x")
            == collect_multiset(table.read_files())
            == {("a", 2): 1, ("b", 3): 1}
        )
        assert table.expire() == ExpiryResult(0, 0, [])

    def test_files_from_another_process_are_reported_but_not_deleted(
        self, table, monkeypatch
    ):
        files_before = list_data_files(table.root)
        monkeypatch.setattr("meterlake.storage.files._made_by_this_process", set())
        result = table.expire()
        assert (result.freed_files, result.left[2:]) == (0, table.unused_folders())
        assert list_data_files(table.root) == files_before

    def test_finds_latest_edition_despite_numbering_gap_left_by_later_process(
        self, table, monkeypatch
    ):
        monkeypatch.setattr("meterlake.storage.files._made_by_this_process", set())
        for batch_id in range(3):
            table.record_absorbed({"batch": batch_id})
            table.expire()
        assert (table.edition_numbers(), table.absorbed()) == (
            [1, 2, 3, 6],
            {"batch": 2},
        )


def test_caller_owned_paths_are_never_deleted(table, rows):
    location = table.overwrite(rows(("a", 1))).location
    for path in (table.root, table.data_folder, f"{location}/.."):
        with pytest.raises(PermissionError):
            table.files.remove_own(path)


@pytest.mark.parametrize("hint", [None, "torn", "7000"])
def test_finds_latest_journal_entry_without_listing_unless_hint_is_invalid(
    spark, tmp_path, hint
):
    for number in range(1, 5000):
        (tmp_path / f"{number:09d}.json").write_text("{}")
    files = Files(spark, str(tmp_path))
    journal = Journal(files, files.root)
    for number in range(5000, 5003):
        journal.write(number, {})
    if hint:
        (tmp_path / "_newest").write_text(hint)
    with mock.patch.object(Journal, "numbers", return_value=[5002]) as mock_listing:
        assert journal.last_number() == 5002
    assert mock_listing.called == bool(hint)


class TestLakehouse:
    def test_new_database_discovers_existing_tables_in_storage(
        self, spark, lake, table, rows
    ):
        table.overwrite(rows(("a", 1), ("b", 2)), ["part"])
        reopened_lake = Lakehouse(spark, lake.root, f"{lake.database}_again")
        assert reopened_lake.sql("SELECT sum(x) FROM readings").first()[0] == 3
        assert spark.catalog.currentDatabase() == "default"

    @pytest.mark.parametrize("name", ["../up", "a.b", "x; DROP TABLE y", ""])
    def test_rejects_invalid_table_names(self, lake, name):
        with pytest.raises(ValueError, match="lower-case letters"):
            lake.table(name)

    def test_different_roots_cannot_share_a_catalog_table(
        self, spark, lake, table, rows, tmp_path
    ):
        table.overwrite(rows(("a", 1)))
        Lakehouse(spark, str(tmp_path / "other"), f"{lake.database}_other").table(
            "readings"
        ).overwrite(rows(("b", 2)))
        with pytest.raises(ValueError, match="something else"):
            Lakehouse(spark, str(tmp_path / "other"), lake.database).table(
                "readings"
            ).read()

    def test_reading_missing_table_raises_file_not_found(self, table):
        with pytest.raises(FileNotFoundError, match="readings"):
            table.read()


def test_materialize_writes_to_session_shared_directory(spark):
    materialized_df = materialize(spark.range(5))
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert materialized_df.count() == 5
    assert all(
        Path(uri.removeprefix("file:")).is_relative_to(shared_dir)
        for uri in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_directory_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(mock_spark, "step")


def test_read_partitions_resolves_locations_without_listing_other_partitions(
    table, rows
):
    table.overwrite(rows(("a", 1), ("b", 2), ("c", 3)), ["part"])
    table.replace_partitions(rows(("b", 20)))
    with mock.patch.object(
        Files, "names", side_effect=AssertionError("a folder was listed")
    ):
        selected_df = table.read_partitions(
            ["part=a", "part=b", "part=a", "part=missing"]
        )
    assert collect_multiset(selected_df) == {("a", 1): 1, ("b", 20): 1}
    assert not any("part=c" in file for file in selected_df.inputFiles())
    empty_df = table.read_partitions(["part=missing"])
    assert empty_df.columns == ["part", "x"] and empty_df.isEmpty()
