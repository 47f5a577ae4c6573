"""A versioned Parquet table. Overwrites are staged in a new directory and then committed, never done in place.

    <root>/_data/write=<id>/...    plain Parquet data files written by Spark
    <root>/_editions/<n>.json      metadata for each edition (table version): data location and schema

Readers see the old files until the new ones are committed, a job may read the table it is overwriting, and a
failed job leaves only an orphaned directory. The metadata files let a session without a persistent catalog
rediscover its tables. Spark ignores names that start with '_', so reading the root fails rather than mixing
editions; use `Table.path` to get a readable path. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.functions.columns import quoted
from meterlake.storage import catalog
from meterlake.storage.files import Files, Journal, literal_path, build_glob_pattern
from meterlake.storage.schemas import (
    SchemaMismatchError,
    align_to_schema,
    find_mismatched_columns,
    merge_schemas,
    as_nullable,
)
from meterlake.storage.writing import write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Edition:
    """Metadata for one table version. `number` is 0 until the edition is published."""

    location: str
    schema: StructType
    partition_by: Sequence[str] = ()
    relocated: Mapping[str, str] = field(default_factory=dict)
    """Location overrides for partitions that were rewritten after the initial write to `location`."""
    absorbed: Mapping[str, Any] = field(default_factory=dict)
    """The input processed so far, in a format defined by the job that maintains the table."""
    number: int = 0

    @property
    def progress_folder(self) -> str:
        """The streaming checkpoint location, stored with the data so that both are always reset together."""
        return f"{self.location}/_progress"


@dataclass(frozen=True)
class ExpiryResult:
    freed_files: int
    freed_bytes: int
    left: list[str]
    """Expired paths created by an earlier process, metadata files first. These must be deleted manually."""


def changed_partitions(
    fingerprints: Mapping[str, str], since: Mapping[str, str]
) -> list[str]:
    """Return the partitions in `fingerprints` that are new or changed relative to `since`."""
    return [
        partition
        for partition, fingerprint in fingerprints.items()
        if since.get(partition) != fingerprint
    ]


class Table:
    """A versioned Parquet table stored under `root` and registered in the catalog as `name`."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark = spark
        self.name = name
        self.files = Files(spark, root)
        self.root = self.files.root
        self.data_folder = f"{self.root}/_data"
        self._editions = Journal(self.files, f"{self.root}/_editions")

    def beside(self, suffix: str) -> Table:
        """Return the companion table named `<name>_<suffix>`."""
        return Table(self.spark, f"{self.name}_{suffix}", f"{self.root}_{suffix}")

    def exists(self) -> bool:
        return self._editions.last_number() > 0

    def edition(self, number: int | None = None) -> Edition:
        """Load an edition by number, defaulting to the current one."""
        number = number or self._editions.last_number()
        if not number:
            raise FileNotFoundError(f"the table {self.name} has not been written yet")
        if not self._editions.holds(number):
            raise FileNotFoundError(
                f"the table {self.name} has no edition {number}; it may have expired"
            )
        metadata = self._editions.read(number)
        return Edition(
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def edition_numbers(self) -> list[int]:
        """Return the numbers of the editions that are still readable."""
        return self._editions.numbers()

    def path(self) -> str:
        """One path by which plain SQL reads exactly the current rows: ``SELECT * FROM parquet.`<path>` ``.

        It is a folder unless single partitions have been replaced. Then it is a pattern of their folders, which
        shows the partition columns only to a reader that is given `data_folder` as its option `basePath`.
        """
        edition = self.edition()
        if not edition.relocated:
            return literal_path(edition.location)
        return build_glob_pattern(self.data_folder, self.partitions(edition).values())

    def partitions(self, edition: Edition | None = None) -> dict[str, str]:
        """Map each partition to its directory. An unpartitioned table has a single partition, ''."""
        edition = edition or self.edition()
        paths = [""]
        for _ in edition.partition_by:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self.files.names(edition.location + path)
            ]
        return {path[1:]: edition.location + path for path in paths} | dict(
            edition.relocated
        )

    def stamps(self) -> dict[str, str]:
        """Fingerprint each partition for change detection. Size and path suffice, as directories are append-only."""
        return {
            name: f"{self.files.bytes_in(path)} bytes in {path}"
            for name, path in self.partitions().items()
        }

    def absorbed(self) -> Mapping[str, Any]:
        """Return the current processed-input metadata, or an empty mapping if the table does not exist yet."""
        return self.edition().absorbed if self.exists() else {}

    def read(self) -> DataFrame:
        """Read the current edition through the catalog."""
        edition = self.ensure_registered()
        return self.spark.table(self.name).selectExpr(
            *map(quoted, edition.schema.names)
        )

    def read_files(self, edition: Edition | None = None) -> DataFrame:
        """Read any edition by path, bypassing the catalog."""
        edition = edition or self.edition()
        paths = (
            self.partitions(edition).values()
            if edition.relocated
            else [edition.location]
        )
        return self.read_folders(edition, paths)

    def read_partitions(self, names: Iterable[str]) -> DataFrame:
        """Read the named partitions of the current edition without listing any others. Missing ones are skipped."""
        edition = self.edition()
        paths = {
            edition.relocated.get(name, f"{edition.location}/{name}") for name in names
        }
        return self.read_folders(edition, sorted(filter(self.files.exists, paths)))

    def read_folders(self, edition: Edition, paths: Iterable[str]) -> DataFrame:
        """Read the given partition directories or files of an edition without listing any others."""
        reader = self.spark.read.schema(edition.schema).option(
            "basePath", self.data_folder
        )
        return reader.parquet(*map(literal_path, paths)).selectExpr(
            *map(quoted, edition.schema.names)
        )

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        replace_schema: bool = False,
        absorbed: Mapping[str, Any] | None = None,
    ) -> Edition:
        """Replace all rows. A different schema raises SchemaMismatchError unless `replace_schema` is set."""
        if not replace_schema and self.exists():
            mismatched_columns = find_mismatched_columns(
                self.edition().schema, df.schema
            )
            if mismatched_columns:
                raise SchemaMismatchError(mismatched_columns)
        return self.publish(
            replace(self.stage(df, partition_by), absorbed=absorbed or {})
        )

    def create_if_missing(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> Edition:
        """Return the current edition, publishing an empty one first if there is none."""
        edition = (
            self.edition()
            if self.exists()
            else self.publish(self.draft(schema, partition_by))
        )
        if list(edition.partition_by) != list(partition_by):
            raise ValueError(
                f"{self.name} is partitioned by {edition.partition_by}, not by {partition_by}"
            )
        return edition

    def append(self, df: DataFrame, once_as: str | None = None) -> None:
        """Append `df` with schema evolution. New columns read as null in existing rows.

        `once_as` is an idempotency key. A retry with the same key ignores the rows in `df` and only
        completes any work the first attempt left unfinished.
        """
        edition = self._extend_schema(df.schema)
        pending = replace(
            edition,
            location=f"{edition.location}/_appends/{once_as or uuid.uuid4()}",
            relocated={},
        )
        if not self.files.exists(pending.location):
            staged = self.stage(
                align_to_schema(df, edition.schema), edition.partition_by
            )
            self.files.move(staged.location, pending.location)
        existing, added = self.partitions(edition), {}
        for partition, path in self.partitions(pending).items():
            added[partition] = existing.get(
                partition, f"{edition.location}/{partition}"
            )
            if partition in existing:
                for name in self.files.names(path):
                    self.files.move(f"{path}/{name}", f"{added[partition]}/{name}")
            else:
                self.files.move(path, added[partition])
        catalog.refresh_partitions(self.spark, self.name, added)

    def add_partitions(self, df: DataFrame) -> list[str]:
        """Add the new partitions in `df`, each atomically, and return their names.

        Existing partitions are skipped, so the call is idempotent.
        """
        edition = self._extend_schema(df.schema)
        staged = self.stage(align_to_schema(df, edition.schema), edition.partition_by)
        existing, added = self.partitions(edition), {}
        for partition, path in self.partitions(staged).items():
            if partition not in existing:
                added[partition] = f"{edition.location}/{partition}"
                self.files.move(path, added[partition])
        catalog.refresh_partitions(self.spark, self.name, added)
        return list(added)

    def replace_partitions(
        self,
        df: DataFrame,
        including: Iterable[str] = (),
        absorbed: Mapping[str, Any] | None = None,
    ) -> Edition:
        """Atomically overwrite the partitions present in `df`, leaving the others unchanged.

        Partitions named in `including` are overwritten even if that leaves them empty.
        """
        edition = self.edition()
        staged = self.stage(
            align_to_schema(df, merge_schemas(edition.schema, df.schema)),
            edition.partition_by,
        )
        for partition in including:
            self.files.make_folder(f"{staged.location}/{partition}")
        return self.switch_partitions(staged, absorbed)

    def record_absorbed(self, absorbed: Mapping[str, Any]) -> Edition:
        """Publish an edition with the same data files and updated processed-input metadata."""
        return self.publish(replace(self.edition(), absorbed=absorbed))

    def draft(self, schema: StructType, partition_by: Sequence[str] = ()) -> Edition:
        """Create an unpublished edition backed by an empty staging directory."""
        if not self.exists():
            # An unrelated table with the same name may use this directory, so check before writing to it.
            catalog.get_registered_edition(self.spark, self.name, self.root)
        location = self.files.make_new_folder(f"{self.data_folder}/write=w")
        return Edition(location, as_nullable(schema), tuple(partition_by))

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Edition:
        """Write `df` to a staging directory without repartitioning, so many tasks can write a skewed partition."""
        staged = self.draft(df.schema, partition_by)
        write_parquet(df, staged.location, partition_by)
        return staged

    def switch_partitions(
        self, staged: Edition, absorbed: Mapping[str, Any] | None = None
    ) -> Edition:
        """Publish the partitions of `staged`, replacing existing partitions with the same names."""
        edition = self.edition()
        absorbed = edition.absorbed if absorbed is None else absorbed
        if not edition.partition_by:
            return self.publish(replace(staged, absorbed=absorbed))
        relocated = {**edition.relocated, **self.partitions(staged)}
        return self.publish(
            replace(
                edition, schema=staged.schema, relocated=relocated, absorbed=absorbed
            )
        )

    def publish(self, edition: Edition) -> Edition:
        """Commit `edition` as the current one, first to storage and then to the catalog."""
        edition = replace(edition, number=self._editions.last_number() + 1)
        self._editions.write(
            edition.number, {**vars(edition), "schema": edition.schema.jsonValue()}
        )
        self.register(edition)
        return edition

    def register(self, edition: Edition | None = None) -> None:
        """Create or refresh the catalog entry and its partitions from storage."""
        edition = edition or self.edition()
        catalog.replace_table(
            self.spark,
            self.name,
            self.root,
            edition.number,
            edition.location,
            edition.schema,
            edition.partition_by,
            self.partitions(edition),
        )

    def ensure_registered(self) -> Edition:
        """Return the current edition, registering it first if the catalog entry is stale or missing."""
        edition = self.edition()
        if (
            catalog.get_registered_edition(self.spark, self.name, self.root)
            != edition.number
        ):
            self.register(edition)
        return edition

    def recover_partitions(self) -> None:
        """Register any partitions that a failed job moved into place but did not add to the catalog."""
        catalog.refresh_partitions(
            self.spark, self.name, self.partitions(self.ensure_registered())
        )

    def unused_folders(self, keep: int = 1) -> list[str]:
        """Return the directories not referenced by the latest `keep` editions, including incomplete writes."""
        retained_editions = [
            self.edition(number) for number in self.edition_numbers()[-keep:]
        ]
        active_write_dirs, active_partition_dirs = {}, set()
        for edition in retained_editions:
            rewrite_dirs = (
                path.removesuffix(f"/{partition}")
                for partition, path in edition.relocated.items()
            )
            active_write_dirs |= dict.fromkeys(
                [edition.location, *rewrite_dirs], edition
            )
            active_partition_dirs.update(self.partitions(edition).values())
        write_dirs = [
            f"{self.data_folder}/{name}"
            for name in self.files.names(self.data_folder)
            if "write=" in name
        ]
        unused_dirs = [path for path in write_dirs if path not in active_write_dirs]
        for location, edition in sorted(active_write_dirs.items()):
            partition_dirs = self.partitions(
                replace(edition, location=location, relocated={})
            )
            unused_dirs += [
                path
                for path in partition_dirs.values()
                if path not in active_partition_dirs
            ]
        return unused_dirs

    def expire(self, keep: int = 1) -> ExpiryResult:
        """Delete all but the latest `keep` editions, along with their checkpoints and any orphaned writes.

        Only metadata files and directories created by this process are deleted; the rest are reported. In-flight
        reads of an expired edition fail, so retain as many editions as may be published during the longest read.
        """
        if keep < 1:
            raise ValueError("the current edition cannot expire")
        expired = [
            *map(self._editions.path, self.edition_numbers()[:-keep]),
            *self.unused_folders(keep),
        ]
        skipped = [path for path in expired if not self.files.is_own(path)]
        freed = [
            self.files.remove_own(path) for path in expired if self.files.is_own(path)
        ]
        result = ExpiryResult(
            sum(file_count for file_count, _ in freed),
            sum(size for _, size in freed),
            skipped,
        )
        log.info(
            "%s: freed %d files and %d bytes",
            self.name,
            result.freed_files,
            result.freed_bytes,
        )
        return result

    def _extend_schema(self, incoming_schema: StructType) -> Edition:
        edition = self.ensure_registered()
        schema = merge_schemas(edition.schema, incoming_schema)
        return (
            edition
            if schema == edition.schema
            else self.publish(replace(edition, schema=schema))
        )
