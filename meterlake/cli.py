"""The `meterlake` CLI, which runs a single job against a lakehouse and prints the results."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.corrections.refresh import refresh
from meterlake.corrections.silver import rename_zones
from meterlake.layout.compaction import compact
from meterlake.layout.optimize import optimize_silver
from meterlake.layout.skipping import scan_window
from meterlake.layout.stats import get_file_stats, get_table_size
from meterlake.operators import profiles
from meterlake.plans import reports
from meterlake.plans.bronze import reingest
from meterlake.plans.gold import build_gold
from meterlake.plans.raw_to_gold import run_raw_to_gold, summarize_run
from meterlake.plans.reissues import record_reissues
from meterlake.plans.silver import build_silver
from meterlake.plans.uploads import load_readable_files
from meterlake.quality.bronze import (
    build_file_lineage,
    audit_loaded_files,
    count_nulls_by_month,
)
from meterlake.quality.layers import reconcile_layers
from meterlake.quality.validation import audit_strict_rules
from meterlake.session import build_session
from meterlake.sources.landing import file_inventory, find_layouts, list_trip_files
from meterlake.sources.schema_drift import build_drift_report
from meterlake.sources.zone_csv import read_zone_csv
from meterlake.storage.lakehouse import Lakehouse
from meterlake.streaming.ingest import ingest_new_files
from meterlake.trips import KEY_MEASURES, REPORTING_PERIOD, Period, validity_rules
from meterlake.zones import Zones

_ARGUMENT_HELP = {
    "landing": "folder that the feeds drop their Parquet files in",
    "zones_csv": "the zone lookup, a CSV file with a header",
    "table": "name of a table, such as silver",
    "statement": "SQL that names the tables without their database",
    "start": "first pickup time to fetch, such as 2023-03-31T08:00",
    "end": "pickup time to stop before",
    "--borough": "fetch only this pickup borough",
    "--deliveries": "the receiving log as a Parquet table, by which reissues replace their originals from now on",
    "--keep": "how many of the newest editions count as in use (default 1)",
    "--run-id": "give the id of a stopped run to resume it",
}


class Commands:
    """CLI handlers. Each method's docstring is the command's help text, and its return value is the exit code."""

    def __init__(self, lake: Lakehouse, period: Period, max_rows: int) -> None:
        self._lake = lake
        self._period = period
        self._rules = validity_rules(period)
        self._max_rows = max_rows

    def inventory(self, landing: str) -> None:
        """List the files in the landing directory with their sizes."""
        self._show(
            "Files", file_inventory(self._lake.spark, landing).orderBy("file_name")
        )

    def drift(self, landing: str) -> None:
        """Report schema drift across raw files: type conflicts, column name case conflicts and missing columns."""
        report_df = build_drift_report(
            self._lake.spark, find_layouts(list_trip_files(self._lake.spark, landing))
        )
        drift_df = report_df.filter(
            "type_conflict OR case_conflict OR sometimes_absent"
        )
        self._show("Drifting columns", drift_df.orderBy("column_name", "source_file"))

    def ingest(self, landing: str) -> None:
        """Incrementally load new files into bronze."""
        loaded_files = ingest_new_files(self._lake.bronze, landing)
        df = self._lake.bronze.read()
        self._show(
            "Loaded",
            audit_loaded_files(df.filter(df.delivery.isin(loaded_files))).orderBy(
                "source_file"
            ),
        )

    def salvage(self, landing: str) -> None:
        """Load the readable files from a directory with failed uploads, and show which files were skipped."""
        self._show(
            "Files",
            load_readable_files(self._lake.bronze, landing).orderBy("file_name"),
        )

    def reingest(self, landing: str) -> None:
        """Rebuild bronze from all files."""
        print("Rows by pickup month:", reingest(self._lake.bronze, landing))

    def audit(self) -> None:
        """Profile bronze: nulls, key measures, duplicates, and months with null key columns."""
        bronze_df = self._lake.bronze.read()
        self._show("Profile", profiles.audit(bronze_df, KEY_MEASURES))
        self._show(
            "Nulls by month",
            count_nulls_by_month(build_file_lineage(bronze_df)).orderBy("pickup_month"),
        )

    def funnel(self) -> None:
        """Count the bronze rows that each silver rule rejects, and those the strict rules would reject."""
        bronze_df = self._lake.bronze.read()
        self._show("Silver rules", self._rules.funnel(bronze_df))
        self._show("Strict rules", audit_strict_rules(bronze_df))

    def silver(self, zones_csv: str) -> None:
        """Rebuild silver from bronze."""
        zones = Zones(read_zone_csv(self._lake.spark, zones_csv))
        print(build_silver(self._lake.bronze, self._lake.silver, zones, self._rules))

    def gold(self) -> None:
        """Rebuild the four gold tables from silver."""
        print("Rows:", build_gold(self._lake))

    def run(
        self, landing: str, zones_csv: str, run_id: str | None, deliveries: str | None
    ) -> None:
        """Rebuild bronze, silver and gold in a single run."""
        if deliveries:
            record_reissues(
                self._lake.bronze, self._lake.spark.read.parquet(deliveries)
            )
        run_record = run_raw_to_gold(
            self._lake, landing, zones_csv, run_id, self._rules
        )
        self._show(f"Run {run_record.run_id}", summarize_run(self._lake, run_record))

    def refresh(self, landing: str, zones_csv: str, deliveries: str | None) -> None:
        """Load new files and incrementally update silver and gold."""
        spark = self._lake.spark
        deliveries_df = spark.read.parquet(deliveries) if deliveries else None
        print(
            refresh(
                self._lake,
                landing,
                Zones(read_zone_csv(spark, zones_csv)),
                deliveries_df,
                self._rules,
            )
        )

    def rezone(self, zones_csv: str) -> None:
        """Update zone names in silver from a revised lookup, and show how trips are reassigned between boroughs."""
        changes_df = rename_zones(
            self._lake.silver, Zones(read_zone_csv(self._lake.spark, zones_csv))
        )
        self._show(
            "Moves",
            changes_df.filter("changed_trips > 0").orderBy(
                "old_borough", "new_borough"
            ),
        )

    def report(self) -> None:
        """Print the summary reports from the gold tables."""
        for title, report_df in reports.build_reports(self._lake).items():
            self._show(title, report_df)

    def reconcile(self) -> int:
        """Reconcile trip counts and revenue across layers; exit with code 1 on a mismatch."""
        monthly_df = reconcile_layers(self._lake, self._period)
        self._show("Layers", monthly_df.orderBy("pickup_year", "pickup_month"))
        return 0 if monthly_df.filter("NOT balanced").isEmpty() else 1

    def optimize(self) -> None:
        """Compact silver and cluster it by pickup time and borough, timing a benchmark query before and after."""
        report = optimize_silver(self._lake.silver, repeats=3)
        print(f"{report}: {report.percent_gained}% gained")

    def compact(self, table: str) -> None:
        """Compact a table's small files."""
        print("Rewritten partitions:", compact(self._lake.table(table)))

    def describe(self, table: str) -> None:
        """Show a table's row count, file count, size, schema, and the path for querying it with plain SQL."""
        lake_table = self._lake.table(table)
        df = lake_table.read()
        size = get_table_size(lake_table)
        print(
            f"{lake_table.name}: {df.count()} rows, {len(df.columns)} columns, {size}"
        )
        print("Path:", lake_table.path())
        df.printSchema()

    def files(self, table: str, keep: str | None) -> None:
        """Show a table's file statistics per partition and its unreferenced directories."""
        lake_table = self._lake.table(table)
        self._show("In use", get_file_stats(lake_table).orderBy("partition"))
        print("No longer in use:", *lake_table.unused_folders(int(keep or 1)), sep="\n")

    def window(self, start: str, end: str, borough: str | None) -> None:
        """Show silver trips in a time range, using data skipping to read only files that may match."""
        self._show(
            "Trips",
            scan_window(
                self._lake.silver, *map(datetime.fromisoformat, (start, end)), borough
            ),
        )

    def sql(self, statement: str) -> None:
        """Run a SQL statement on the published tables."""
        self._show("Result", self._lake.sql(statement))

    def _show(self, title: str, df: DataFrame) -> None:
        print(title)
        df.show(self._max_rows, truncate=False)


_COMMANDS: dict[Callable, Sequence[str]] = {
    Commands.inventory: ["landing"],
    Commands.drift: ["landing"],
    Commands.ingest: ["landing"],
    Commands.salvage: ["landing"],
    Commands.reingest: ["landing"],
    Commands.audit: [],
    Commands.funnel: [],
    Commands.silver: ["zones_csv"],
    Commands.gold: [],
    Commands.run: ["landing", "zones_csv", "--run-id", "--deliveries"],
    Commands.refresh: ["landing", "zones_csv", "--deliveries"],
    Commands.rezone: ["zones_csv"],
    Commands.report: [],
    Commands.reconcile: [],
    Commands.optimize: [],
    Commands.compact: ["table"],
    Commands.describe: ["table"],
    Commands.files: ["table", "--keep"],
    Commands.window: ["start", "end", "--borough"],
    Commands.sql: ["statement"],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlake", description=__doc__)
    parser.add_argument("--lake", required=True, help="folder that holds the tables")
    parser.add_argument(
        "--database",
        default="meterlake",
        help="catalog database that they are registered in",
    )
    parser.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        default=(REPORTING_PERIOD.start, REPORTING_PERIOD.end),
        metavar=("FIRST_DAY", "DAY_AFTER"),
        help="the pickups that silver accepts",
    )
    parser.add_argument(
        "--max-rows", type=int, default=200, help="rows to print of each result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arguments:
            subparser.add_argument(name, help=_ARGUMENT_HELP[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    lake = Lakehouse(
        spark or build_session(), options.pop("lake"), options.pop("database")
    )
    commands = Commands(lake, Period(*options.pop("period")), options.pop("max_rows"))
    return options.pop("command")(commands, **options) or 0
