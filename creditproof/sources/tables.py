"""Parquet table I/O. Each table is a file or directory at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from creditproof.config import ColumnRoles
from creditproof.session import run_in_parallel
from creditproof.sources.schemas import SCHEMAS
from creditproof.sources.workspace import is_file


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    if not folder:
        raise ValueError(f"No folder is set for table {name}")
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw facility snapshots."""
    return read_table(spark, folder, "raw_portfolio")


def read_mapped_portfolio(
    spark: SparkSession, path: str, roles: ColumnRoles
) -> DataFrame:
    """Read a portfolio with the declared types, using ``roles`` to resolve custom column names.

    Declared columns missing from the files are omitted, so a misspelled role fails downstream
    instead of producing an all-null column. Extra columns are passed through unchanged.
    """
    declared_types = {
        field.name: field.dataType
        for field in StructType.fromDDL(SCHEMAS["raw_portfolio"])
    }
    column_types = {
        name: declared_types[role] for role, name in vars(roles).items()
    } | declared_types
    file_schema = spark.read.parquet(path).schema
    fields = [
        StructField(field.name, column_types.get(field.name, field.dataType))
        for field in file_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream, splitting a large backlog across micro-batches."""
    path = table_path(folder, name)
    if is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not the literal path of a single file.
        path = table_path(folder, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` to table ``name`` in overwrite mode and return a DataFrame backed by the written files."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write multiple tables in parallel; see :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_in_parallel(
        spark, [partial(write_table, df, folder, name) for name, df in tables.items()]
    )
    return dict(zip(tables, written_dfs))
