"""Resumable end-to-end pipeline from the landing directory to the published gold tables."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from meterlake.operators.conform import union_all
from meterlake.operators.rules import RuleSet
from meterlake.plans.bronze import new_load_id, rebuild_bronze
from meterlake.plans.gold import GOLD_TABLES, publish_gold_table
from meterlake.plans.silver import build_silver
from meterlake.session import run_concurrently
from meterlake.sources.zone_csv import read_zone_csv
from meterlake.storage.files import Journal
from meterlake.storage.lakehouse import Lakehouse
from meterlake.trips import VALIDITY_RULES
from meterlake.zones import Zones

log = logging.getLogger(__name__)


class RunRecord:
    """The attempts and completed tables of a pipeline run, persisted alongside the tables."""

    def __init__(self, lake: Lakehouse, run_id: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
            raise ValueError(
                f"the run id {run_id!r} cannot serve as the name of a folder"
            )
        self.run_id = run_id
        self._files = lake.files
        self._built = f"{lake.root}/_runs/{run_id}/built"
        self._attempts = Journal(lake.files, f"{lake.root}/_runs/{run_id}/attempts")

    def start_attempt(self, inputs: dict) -> int:
        """Record a new attempt and return its number. Inputs must be unchanged so completed layers can be reused."""
        attempt = self._attempts.last_number() + 1
        if attempt > 1 and self._attempts.read(1) != inputs:
            raise ValueError(
                f"run {self.run_id} was started with other inputs: {self._attempts.read(1)}"
            )
        self._attempts.write(attempt, inputs)
        return attempt

    def mark_built(self, table_name: str, attempt: int) -> None:
        self._files.write_note(f"{self._built}/{table_name}", {"attempt": attempt})

    def built_in_attempt(self) -> dict[str, int]:
        """Map each completed table to the attempt that built it."""
        table_names = self._files.names(self._built)
        return {
            name: self._files.read_note(f"{self._built}/{name}")["attempt"]
            for name in table_names
        }


def run_raw_to_gold(
    lake: Lakehouse,
    landing_dir: str,
    zones_csv: str,
    run_id: str | None = None,
    rules: RuleSet = VALIDITY_RULES,
) -> RunRecord:
    """Rebuild bronze, silver and gold, each from its registered upstream layer.

    Rerunning with the same `run_id` builds only the remaining tables. A new or omitted `run_id`
    rebuilds every table.
    """
    run_record = RunRecord(lake, run_id or new_load_id())
    attempt = run_record.start_attempt(
        {"landing": landing_dir, "zones_csv": zones_csv, "rules": rules.conditions}
    )
    built_tables = run_record.built_in_attempt()
    log.info(
        "run %s, attempt %d; already built: %s",
        run_record.run_id,
        attempt,
        sorted(built_tables),
    )

    if "silver" not in built_tables:
        # Fail fast on an invalid zone lookup, before writing bronze.
        zones = Zones(read_zone_csv(lake.spark, zones_csv))
        if "bronze" not in built_tables:
            rebuild_bronze(lake.bronze, landing_dir, run_record.run_id)
            run_record.mark_built("bronze", attempt)
        build_silver(lake.bronze, lake.silver, zones, rules)
        run_record.mark_built("silver", attempt)

    silver_df = lake.silver.read()

    def build_gold_table(name: str) -> None:
        publish_gold_table(lake, name, silver_df)
        run_record.mark_built(name, attempt)

    run_concurrently(
        lake.spark,
        build_gold_table,
        [name for name in GOLD_TABLES if name not in built_tables],
    )
    return run_record


def summarize_run(lake: Lakehouse, run_record: RunRecord) -> DataFrame:
    """Return one row per completed table, with the attempt that built it and the number of trips it covers."""

    def summarize_table(name: str, attempt: int) -> DataFrame:
        trip_count = (
            coalesce(F.sum("total_trips"), lit(0))
            if name in GOLD_TABLES
            else count("*")
        )
        labels = lit(name).alias("table_name"), lit(attempt).alias("built_in_attempt")
        return lake.table(name).read().agg(*labels, trip_count.alias("trips_covered"))

    return union_all(
        summarize_table(name, attempt)
        for name, attempt in run_record.built_in_attempt().items()
    )
