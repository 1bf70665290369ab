"""Parquet readers with explicit schemas. Each table is a ``<table>.parquet`` file or directory in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lendtally.book import Book
from lendtally.schema import DELIVERED_TABLES, Table
from lendtally.sources.files import HadoopDirectory

# Raw, unvalidated DataFrames keyed by target table.
Delivery = dict[Table, DataFrame]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its columns in schema order, even if it is partitioned."""
    return (
        spark.read.schema(table.ddl)
        .parquet(f"{data_dir}/{table.name}.parquet")
        .select(*table.columns)
    )


def read_book(spark: SparkSession, data_dir: str) -> Book:
    return Book(lambda table: read_table(spark, data_dir, table))


def read_raw_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.raw_ddl).parquet(
        f"{data_dir}/{table.raw_name}.parquet"
    )


def read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return {table: read_raw_table(spark, data_dir, table) for table in DELIVERED_TABLES}


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that picks up both existing and newly arriving files."""
    name = f"{table.name}.parquet"
    if HadoopDirectory(spark, data_dir).holds_file(name):
        # The file stream source accepts a directory or a glob pattern, but not a single file path.
        name = "{" + name + "}"
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{name}")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins and unions with it are optimised away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*columns).filter(lit(False))
