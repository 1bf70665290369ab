"""Helpers for DataFrames with caller-defined schemas, and for adding columns computed by Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lendtally.llm.arrays import iter_row_chunks, arrow_offsets

CHUNK_SIZE = 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**22


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def utf8_bytes(text_column: str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(quoted_col(text_column).cast("string").cast("binary"), lit(b""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null 16-byte key for joining results back to their document.

    The key includes a hash of the text, so ids may be of any type, null or non-unique.
    """
    composite_key = concat_ws(
        ":", xxhash64(quoted_col(text_column)), quoted_col(id_column).cast("string")
    )
    return coalesce(unhex(md5(composite_key)), lit(b""))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless already configured, as several copies of each stay in memory."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., dict],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute`` takes ``inputs`` as Arrow arrays and returns the columns by name.

    The first input must be a non-null binary, string or list column. ``compute`` receives chunks of whole rows with
    about ``chunk_size`` bytes or elements of that input, which bounds its memory regardless of Spark's batch size.
    Only the input columns are serialised to the Python worker.
    """
    set_default_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    names = output_schema.names
    result_type = to_arrow_type(output_schema)

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_row_chunks(arrow_offsets(batch.field(0)), chunk_size):
                computed = compute(*batch[chunk].flatten())
                yield pa.StructArray.from_arrays(
                    [computed[name] for name in names], names
                ).cast(result_type)

    # Mark the UDF as nondeterministic so the optimiser does not evaluate it again for a filter on its result.
    compute_udf = arrow_udf(compute_chunks, output_schema).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_column = unique_column_name(df, "computed")
    output_columns = {name: col(result_column)[name] for name in names}
    return (
        df.withColumn(result_column, compute_udf(input_struct))
        .withColumns(output_columns)
        .drop(result_column)
    )
