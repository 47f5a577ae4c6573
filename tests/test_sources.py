"""Tests for landing directory reads, schema drift and zone CSV parsing."""

import json
import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from meterlake.session import clone_session
from meterlake.sources.landing import (
    CorruptFilesError,
    file_inventory,
    find_layouts,
    read_layouts,
    list_trip_files,
)
from meterlake.sources.schema_drift import SchemaTracker, build_drift_report
from meterlake.sources.zone_csv import (
    MissingColumnsError,
    load_zone_csv,
    read_zone_csv,
    parse_zone_csv,
)
from tests.builders import ZONE_CSV_LINES, collect_multiset
from tests.plans import operators


def find_trip_layouts(spark, landing_dir):
    return find_layouts(list_trip_files(spark, str(landing_dir)))


def write(path, **columns):
    pq.write_table(pa.table(columns), path)


class TestLanding:
    def test_inventory_lists_visible_files_with_exact_names(self, spark, landing):
        sizes = {
            "a b+%20.parquet": 3 << 19,
            "x.parquet.tmp": 5,
            "X.PARQUET": 7,
            "é [1].csv": 1,
            "0 +%.parquet": 0,
        }
        for name, size in (sizes | {"_SUCCESS": 1, ".x.crc": 1}).items():
            (landing / name).write_bytes(b"x" * size)
        assert collect_multiset(file_inventory(spark, str(landing))) == {
            (name, name.endswith(".parquet"), size, round(size / 2**20, 2)): 1
            for name, size in sizes.items()
        }

    def test_groups_files_by_schema_and_ignores_non_parquet_files(self, spark, landing):
        for name in ("c.parquet", "a.parquet"):
            write(landing / name, id=[1])
        write(landing / "b.parquet", ID=[1])
        (landing / "zones.csv").write_text("id\n1\n")
        actual = [
            (layout.schema.names, [path[-9] for path in layout.paths])
            for layout in find_trip_layouts(spark, landing)
        ]
        assert actual == [(["id"], ["a", "c"]), (["ID"], ["b"])]

    def test_rows_include_source_file_name_path_and_size(self, spark, landing):
        path = landing / "é {1} [x]+%41.parquet"
        write(path, id=[1])
        row = read_layouts(
            spark, find_trip_layouts(spark, landing), StructType.fromDDL("id int")
        ).first()
        assert (row.source_file, row["_source_file"]) == (path.name, f"file:{path}")
        assert row["_file_size"] == path.stat().st_size

    def test_coalesces_case_variant_columns_and_rescues_conflicting_values(
        self, spark, landing
    ):
        write(
            landing / "a.parquet", fee=[1.0, None, 3.0, 4.0], Fee=[None, 2.0, 3.0, 9.0]
        )
        df = read_layouts(
            spark, find_trip_layouts(spark, landing), StructType.fromDDL("fee double")
        )
        assert collect_multiset(df, "fee", "_rescued_data") == {
            (1, None): 1,
            (2, None): 1,
            (3, None): 1,
            (4, '{"Fee":9.0}'): 1,
        }
        assert spark.conf.get("spark.sql.caseSensitive") == "false"

    def test_files_accessible_only_to_spark_use_one_scan_per_layout(
        self, spark, landing, caplog
    ):
        for name in ("a.parquet", "b.parquet", "c.parquet"):
            write(landing / name, id=[1])
        viewfs_session = clone_session(
            spark, {"fs.viewfs.mounttable.feeds.link./landing": landing.as_uri()}
        )
        with caplog.at_level(logging.WARNING):
            layouts = find_trip_layouts(viewfs_session, "viewfs://feeds/landing")
        df = read_layouts(viewfs_session, layouts, StructType.fromDDL("id int"))
        assert (df.count(), operators(df)["Scan"]) == (3, 1)
        assert "cannot open 3 files" in caplog.text

    def test_corrupt_file_raises_error_with_file_name(self, spark, landing):
        # Simulate a corrupt Parquet file.
        (landing / "torn.parquet").write_bytes(b"PAR1 but nothing after it")
        with pytest.raises(CorruptFilesError, match="torn.parquet"):
            find_trip_layouts(spark, landing)


class TestSchemaDrift:
    @pytest.fixture
    def files(self):
        int32_ids = pa.array([1], pa.int32())
        return {
            "1.parquet": {"Id": int32_ids, "fee": pa.array([None], pa.float64())},
            "2.parquet": {"Id": int32_ids, "fee": [1.0]},
            "3.parquet": {"ID": [1], "note": ["x"]},
            "4.parquet": {"Id": int32_ids, "note": [1.5]},
            "5.parquet": {"Id": [0.5]},
        }

    def test_report_flags_type_drift_case_drift_and_missing_columns(
        self, spark, landing, files
    ):
        for name in ("1.parquet", "2.parquet", "3.parquet"):
            write(landing / name, **files[name])
        assert set(
            collect_multiset(
                build_drift_report(spark, find_trip_layouts(spark, landing))
            )
        ) == {
            *[(f"{n}.parquet", "id", "Id", "int", True, True, False) for n in (1, 2)],
            *[
                (f"{n}.parquet", "fee", "fee", "double", False, False, True)
                for n in (1, 2)
            ],
            *[(f"{n}.parquet", "note", None, None, False, False, True) for n in (1, 2)],
            ("3.parquet", "id", "ID", "bigint", True, True, False),
            ("3.parquet", "fee", None, None, False, False, True),
            ("3.parquet", "note", "note", "string", False, False, True),
        }

    @pytest.mark.parametrize(
        "stop_after", [(), ("1.parquet", "3.parquet")], ids=["in one go", "resumed"]
    )
    def test_stores_schema_version_for_each_file_that_adds_or_widens_columns(
        self, spark, landing, tmp_path, files, stop_after
    ):
        for name, columns in files.items():
            write(landing / name, **columns)
            if name in (*stop_after, "5.parquet"):
                SchemaTracker(spark, str(tmp_path / "schema")).observe(
                    find_trip_layouts(spark, landing)
                )
        tracker = SchemaTracker(spark, str(tmp_path / "schema"))
        assert (
            tracker.schema().simpleString()
            == "struct<id:double,fee:double,note:string>"
        )
        assert sorted(collect_multiset(tracker.history()).elements()) == [
            (1, "fee", "1.parquet", None, "double"),
            (1, "id", "1.parquet", None, "int"),
            (2, "id", "3.parquet", "int", "bigint"),
            (2, "note", "3.parquet", None, "string"),
            (3, "id", "5.parquet", "bigint", "double"),
        ]
        first_version = json.loads((tmp_path / "schema" / "000000001.json").read_text())
        assert first_version["schema"]["fields"][0]["type"] == "integer"


class TestZoneCsv:
    @pytest.fixture
    def edited(self, tmp_path):
        path = tmp_path / "zones.csv"
        path.write_bytes("".join(f"{line}\r\n" for line in ZONE_CSV_LINES).encode())
        return str(path)

    def test_parses_valid_lines_and_quarantines_malformed_lines(
        self, lake, edited, caplog
    ):
        with caplog.at_level(logging.WARNING):
            result = load_zone_csv(lake, edited)
        assert sorted(collect_multiset(result.records.read()).elements()) == [
            (1, "Corvane", "Quay", "Core"),
            (2, "Esk", "Quay", "Core"),
            (3, "Corvane", 'The "Yard", West', "Core"),
            (5, "Esk", None, None),
            (77, "Île", "First try", "Outer"),
            (77, "Île", "Second try ", "N/A"),
        ]
        assert dict(result.rejected.read().select("line", "reason").collect()) == {
            "": "blank",
            **{ZONE_CSV_LINES[i]: "no integer id" for i in (6, 7, 12)},
            **{ZONE_CSV_LINES[i]: "wrong number of fields" for i in (8, 9)},
        }
        assert collect_multiset(result.repeated_ids) == {(77, 2): 1}
        assert "zone 77 on 2 lines" in caplog.text

    def test_keeps_last_line_for_duplicate_id(self, spark, edited):
        assert (
            parse_zone_csv(spark, edited)
            .last_per_id()
            .filter("locationid = 77")
            .first()
            .zone_name
            == "Second try "
        )

    def test_strict_reader_preserves_text_verbatim(self, spark, tmp_path):
        (tmp_path / "z.csv").write_text(
            ZONE_CSV_LINES[0] + '\r\n1,"N/A"," a,""b""",""\r\n2,,x,y\r\n', newline=""
        )
        df = read_zone_csv(spark, str(tmp_path / "z.csv"))
        assert collect_multiset(df) == {
            (1, "N/A", ' a,"b"', ""): 1,
            (2, None, "x", "y"): 1,
        }

    @pytest.mark.parametrize(
        "read", [read_zone_csv, lambda *args: parse_zone_csv(*args).last_per_id()]
    )
    def test_resolves_columns_by_header_name(self, spark, tmp_path, read):
        (tmp_path / "z.csv").write_text(
            '\ufeff"ZONE",remark,locationid,Borough\nQuay,new,7,Esk\n', encoding="utf-8"
        )
        assert collect_multiset(read(spark, str(tmp_path / "z.csv"))) == {
            (7, "Esk", "Quay", None): 1
        }
        (tmp_path / "z.csv").write_text("LocationID,Name,service_zone\n7,Quay,Core\n")
        with pytest.raises(MissingColumnsError, match="lacks Borough, Zone"):
            read(spark, str(tmp_path / "z.csv"))

    def test_strict_reader_fails_on_malformed_line(self, spark, edited):
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            read_zone_csv(spark, edited).collect()
