"""Read Parquet files with differing schemas from the landing folder."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from meterlake.operators.conform import build_conform_exprs, union_all
from meterlake.session import run_concurrently, clone_session, create_small_df
from meterlake.sources.footers import with_schema_digest
from meterlake.storage.files import LISTING_DDL, base_name, literal_path

log = logging.getLogger(__name__)

TRIP_FILE_SUFFIX = ".parquet"

_CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}


@dataclass(frozen=True)
class Layout:
    """A source schema with its original column casing, and the sorted paths of the files that share it."""

    schema: StructType
    paths: Sequence[str]

    @property
    def spells_a_name_twice(self) -> bool:
        return len({name.lower() for name in self.schema.names}) < len(self.schema)


class CorruptFilesError(OSError):
    """Raised when Spark cannot read the footer of one or more files with a Parquet extension."""


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the name and size of every file in a folder, including empty files, without opening them.

    As with all Spark readers, names that start with '_' or '.' are ignored.
    """
    files_df = spark.read.format("binaryFile").load(literal_path(folder))
    # Empty files appear in inputFiles() but produce no rows.
    names_df = create_small_df(
        spark,
        [(base_name(unquote(uri)), 0) for uri in files_df.inputFiles()],
        "name string, n bigint",
    )
    size = F.max("length")
    return (
        files_df.select(_file_name().alias("file_name"), "length")
        .union(names_df)
        .groupBy("file_name")
        .agg(
            col("file_name").endswith(TRIP_FILE_SUFFIX).alias("is_parquet"),
            size.alias("size_bytes"),
            F.round(size / (1 << 20), 2).alias("size_mb"),
        )
    )


def list_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` of every trip file, skipping non-Parquet files such as notes, lookups and partial uploads."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"*{TRIP_FILE_SUFFIX}"
    )
    return reader.load(literal_path(folder)).select("path")


def stream_trip_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of `list_trip_files`. Emits paths because streaming the rows would require a single schema."""
    return (
        spark.readStream.format("binaryFile")
        .schema(LISTING_DDL)
        .option("pathGlobFilter", f"*{TRIP_FILE_SUFFIX}")
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files more than a week older than the latest file it has seen.
        .option("maxFileAge", "36500d")
        .load(literal_path(folder))
        .select("path")
    )


def exclude_files_by_name(files_df: DataFrame, names: Collection[str]) -> DataFrame:
    """Filter out rows whose `path` has a file name in `names`."""
    excluded_df = create_small_df(
        files_df.sparkSession, [(name,) for name in names], "name string"
    )
    return files_df.join(excluded_df, _file_name() == col("name"), "left_anti")


def find_layouts(files_df: DataFrame) -> list[Layout]:
    """Group the files in the `path` column by schema. Raises CorruptFilesError if any file is unreadable."""
    layouts, corrupt_paths = classify_files(files_df)
    if corrupt_paths:
        raise CorruptFilesError(
            f"these are no readable Parquet files: {', '.join(corrupt_paths)}"
        )
    return layouts


def classify_files(files_df: DataFrame) -> tuple[list[Layout], list[str]]:
    """Return the layouts of the readable files and the paths of the corrupt files.

    Executors read the footers with PyArrow to compute schema digests. Spark then opens one file per digest, plus
    any file that PyArrow could not read. Files with the same schema always form one layout and are read in one scan.
    """
    spark = files_df.sparkSession
    by_digest = defaultdict(list)
    # Deduplicate paths: a file stream lists a file twice when another name in its batch looks like a glob pattern.
    for path, digest in sorted(
        dict(with_schema_digest(files_df.select("path")).collect()).items()
    ):
        by_digest[digest].append(path)
    if failed_paths := by_digest.pop(None, []):
        log.warning(
            "PyArrow cannot open %d files, such as %s; Spark opens each instead",
            len(failed_paths),
            failed_paths[0],
        )

    groups = sorted([*by_digest.values(), *([path] for path in failed_paths)])
    by_schema = defaultdict(list)
    for paths, schema in zip(
        groups,
        run_concurrently(
            spark, lambda paths: _read_file_schema(spark, paths[0]), groups
        ),
    ):
        by_schema[schema] += paths
    corrupt_paths = by_schema.pop(None, [])
    return [
        Layout(schema, sorted(paths)) for schema, paths in by_schema.items()
    ], corrupt_paths


def read_layouts(
    spark: SparkSession, layouts: Sequence[Layout], target_schema: StructType
) -> DataFrame:
    """Read all files and conform them to `target_schema`, adding rescued data and source file metadata."""
    if any(layout.spells_a_name_twice for layout in layouts):
        spark = clone_session(spark, _CASE_SENSITIVE)

    def read_layout(layout: Layout) -> DataFrame:
        df = spark.read.schema(layout.schema).parquet(*map(literal_path, layout.paths))
        metadata = df.metadataColumn("_metadata")
        file_name = metadata["file_name"]
        file_path = metadata["file_path"]
        if any(quote(path, safe=":/") != path for path in layout.paths):
            file_name = _decode_uri(file_name)
            file_path = _decode_uri(file_path)
        return df.select(
            file_name.alias("source_file"),
            *map(expr, build_conform_exprs(layout.schema, target_schema)),
            file_path.alias("_source_file"),
            metadata["file_size"].alias("_file_size"),
            metadata["file_modification_time"].alias("_file_modified"),
        )

    return union_all(map(read_layout, layouts))


def _file_name() -> Column:
    return substring_index("path", "/", -1)


def _read_file_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of a Parquet file, or None if the file is corrupt."""
    try:
        return spark.read.parquet(literal_path(path)).schema
    except Py4JJavaError as error:
        if "CANNOT_READ_FILE_FOOTER" not in str(error):
            raise
        return None
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
    return clone_session(spark, _CASE_SENSITIVE).read.parquet(literal_path(path)).schema


def _decode_uri(uri: Column) -> Column:
    """Decode a file URI from Spark's metadata, where a space is encoded as '%20' but '+' is literal."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)
