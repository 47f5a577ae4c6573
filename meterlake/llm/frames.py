"""DataFrame helpers shared by the corpus operators.

Operators pass unused columns through. An input column with the same name as an output column is replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20

TextKernel = Callable[[pa.StringArray], Sequence]
"""A function that maps a batch of texts to one array or list per output column."""


def apply_text_kernel(
    df: DataFrame,
    text_column: str,
    ddl: str,
    kernel: TextKernel,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to `text_column` and add the output columns declared in `ddl`, without a shuffle.

    The kernel receives complete texts in batches of about `slice_bytes`, so its memory usage is independent of
    partition size. Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    result_schema = StructType.fromDDL(ddl)
    arrow_types = to_arrow_schema(result_schema).types
    sanitized_df = df.withColumn(
        text_column, make_valid_utf8(col(text_column).cast("string"))
    )
    # Alias the input columns because `mapInArrow` fails on names that need quoting.
    aliases = {
        name: f"_passing_{index}" for index, name in enumerate(sanitized_df.columns)
    }
    aliased_df = sanitized_df.toDF(*aliases.values())
    passthrough_columns = sanitized_df.drop(*result_schema.names).columns
    text_alias = aliases[text_column]
    passthrough_aliases = [aliases[name] for name in passthrough_columns]
    schema = StructType(
        [*aliased_df.select(passthrough_aliases).schema, *result_schema]
    )

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, text_alias, slice_bytes):
                results = map(
                    _as_array,
                    kernel(chunk[text_alias].cast(pa.string()).fill_null("")),
                    arrow_types,
                )
                yield pa.RecordBatch.from_arrays(
                    [*chunk.select(passthrough_aliases).columns, *results], schema.names
                )

    return aliased_df.mapInArrow(annotate_batches, schema).toDF(
        *passthrough_columns, *result_schema.names
    )


def slice_batch(
    batch: pa.RecordBatch, text_column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch by row into slices of at most `slice_bytes` of text, not counting each slice's last row."""
    sizes = pc.binary_length(batch[text_column]).fill_null(0).to_numpy()
    starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)[
        1
    ].tolist()
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)
    # Workers are reused across tasks, so release Arrow's unused pool memory for the next task's NumPy arrays.
    pa.default_memory_pool().release_unused()


def attach(df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]) -> DataFrame:
    """Add the non-key columns of `lookup_df` using a null-safe left join.

    `on` maps each join key in `lookup_df` to an expression over `df`.
    """
    key_aliases = {key: make_temp_column_name(key) for key in on}
    value_columns = [name for name in lookup_df.columns if name not in on]
    conditions = [value.eqNullSafe(col(key_aliases[key])) for key, value in on.items()]
    return (
        df.drop(*value_columns)
        .join(lookup_df.withColumnsRenamed(key_aliases), conditions, "left")
        .drop(*key_aliases.values())
    )


def make_temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def uniform(*values: Column) -> Column:
    """Hash `values` to a uniform number in the open interval (0, 1), deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `key`, without repartitioning. Keep all rows if within the limit."""
    sample_hash = uniform(col(key), lit("sample"))
    oversample_fraction = 2 * (max_rows + 10) / max(df.count(), 1)
    cutoff_row = (
        df.where(sample_hash < oversample_fraction)
        .select(sample_hash.alias("draw"))
        .orderBy("draw")
        .offset(max_rows)
        .first()
    )
    return df.where(
        sample_hash < (cutoff_row["draw"] if cutoff_row else oversample_fraction)
    )


def _as_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
