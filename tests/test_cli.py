"""End-to-end tests that run CLI commands in sequence against a lakehouse, as an operator would."""

import pytest

from meterlake.cli import main
from tests.builders import (
    DELIVERIES_SCHEMA,
    LEGACY_SCHEMA,
    delivery,
    make_trips_df,
    trip,
    write_trip_file,
)


@pytest.fixture
def command(spark, lake, capsys):
    def run_command(*args, status=0):
        assert (
            main(
                ["--lake", lake.root, "--database", lake.database, *map(str, args)],
                spark,
            )
            == status
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture(autouse=True)
def two_files(landing):
    write_trip_file(
        landing / "february.parquet", [trip("2023-02-05"), trip(None)], LEGACY_SCHEMA
    )
    write_trip_file(landing / "march.parquet", [trip(), trip()])


def test_builds_and_inspects_layers_step_by_step(command, landing, zones_csv):
    assert "|march.parquet|true|" in command("inventory", landing)
    assert "|february.parquet|vendorid|vendorid|bigint|true|" in command(
        "drift", landing
    )
    assert "|march.parquet|2|" in command("ingest", landing)
    assert "{None:1,2:1,3:2}" in command("reingest", landing)
    assert "|duplicate_rows|*|1.0|" in command("audit")
    assert "|6|time_order|4|3|1|" in command("funnel")
    assert "silver_rows=2" in command(
        "--period", "2023-03-01", "2023-04-01", "silver", zones_csv
    )
    assert "'daily_revenue':1" in command("gold")
    assert "|Corvane|24.0|2|1|" in command("report")
    describe_output = command("describe", "silver")
    assert (
        "pickup_zone:string" in describe_output
        and "/silver/_data/write=" in describe_output
    )
    assert command("salvage", landing).count("|loaded|") == 2


def test_maintenance_commands_update_existing_lakehouse(
    command, landing, zones_csv, tmp_path
):
    assert "|silver|1|3|" in command("run", landing, zones_csv)
    write_trip_file(landing / "late.parquet", [trip()])
    command("ingest", landing)
    command("reconcile", status=1)
    assert "refined_files=['late.parquet']" in command("refresh", landing, zones_csv)
    command("reconcile")

    assert "pickup_month=3" in command("compact", "silver")
    assert "|pickup_year=2023/pickup_month=3|2023|3|1|" in command("files", "silver")
    assert "%gained" in command("optimize")
    assert (
        command("window", "2023-03-15", "2023-03-16", "--borough", "Corvane").count(
            "|Quay|"
        )
        == 3
    )
    (tmp_path / "revised.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,Harbour,Quay,Core\n"
    )
    assert "|Corvane|Harbour|4|48.0|4|" in command("rezone", tmp_path / "revised.csv")
    command("refresh", landing, tmp_path / "revised.csv")
    assert "|Harbour|4|" in command(
        "sql", "SELECT pickup_borough, total_trips FROM zone_performance"
    )


def test_reissue_applies_to_later_jobs_with_or_without_delivery_log(
    spark, command, landing, zones_csv, tmp_path
):
    deliveries_df = make_trips_df(
        spark,
        [delivery("mended.parquet", "2023-08-01", replaces="march.parquet")],
        DELIVERIES_SCHEMA,
    )
    deliveries_df.write.parquet(str(tmp_path / "log"))
    command("refresh", landing, zones_csv, "--deliveries", tmp_path / "log")
    write_trip_file(landing / "mended.parquet", [trip(total_amount=13.0)] * 2)
    for job in ("refresh", "refresh", "run"):
        command(job, landing, zones_csv)
        assert "|3|38.0|" in command(
            "sql", "SELECT sum(total_trips), sum(total_revenue) FROM daily_revenue"
        )
        command("reconcile")
