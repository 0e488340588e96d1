"""Parquet readers that apply the declared schemas, and options for writing compact files."""

import json
import re
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from claimtally.sources import files
from claimtally.sources.schemas import Table
from claimtally.steps import step
from claimtally.tuning import BROADCAST_ROWS, Setting

_MAX_CONCURRENT_FOOTER_READS = 16

# The Parquet v2 writer uses delta encoding for ids, timestamps and amounts.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has a different type."""


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory within an input directory."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def list_table_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each table name in an input directory to its fully qualified path."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"no input folder {folder}")
    folder = files.qualify_path(spark, folder)
    names = [
        name for name in files.list_names(spark, folder) if name.endswith(".parquet")
    ]
    return {name.removesuffix(".parquet"): f"{folder}/{name}" for name in names}


def read_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return spark.read.schema(table.schema).parquet(path)


def read_with_schema_check(
    spark: SparkSession,
    table: Table,
    path: str,
    may_lack: Collection[str] = (),
    only: Sequence[files.DataFile] | None = None,
) -> DataFrame:
    """Read a feed, or just the files in `only`, after validating each file against the declared schema.

    Without validation, Spark would silently read a missing column as nulls. Columns in `may_lack`
    are optional and are dropped from the result if no file contains them.
    """
    data_files = files.list_data_files(spark, path) if only is None else only
    patterns = [files.escape_glob(file.path) for file in data_files]
    if not patterns and only is None:
        raise FileNotFoundError(f"no files in {path}")
    if not patterns:
        return empty_table(spark, table)
    options = {} if files.is_file(spark, path) else {"basePath": path}

    def read_dtypes(pattern: str) -> dict[str, str]:
        return dict(spark.read.options(**options).parquet(pattern).dtypes)

    with step(f"verify {table.name}"), ThreadPoolExecutor(
        _MAX_CONCURRENT_FOOTER_READS
    ) as pool:
        schemas = list(pool.map(read_dtypes, patterns))
        omitted_columns = set(may_lack).difference(*schemas)
        for file, actual_types in zip(data_files, schemas):
            mismatches = [
                f"{field.name} should be {field.type.simpleString()} but is "
                + actual_types.get(field.name, "missing")
                for field in table.fields
                if field.name not in omitted_columns
                and actual_types.get(field.name) != field.type.simpleString()
            ]
            if mismatches:
                raise SchemaMismatch(f"{file.path}: {'; '.join(mismatches)}")
    return (
        spark.read.options(**options)
        .schema(table.schema)
        .parquet(*patterns)
        .drop(*omitted_columns)
    )


def stored_bytes(rows: DataFrame) -> int:
    """Return the size of a DataFrame's source files from the file listing, without scanning any data."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def prevent_broadcast_if_large(
    rows: DataFrame, threshold: Setting = BROADCAST_ROWS
) -> DataFrame:
    """Hint a sort-merge join for large inputs, which can look broadcastable at one byte per value on disk."""
    is_large = stored_bytes(rows) > threshold.of(rows.sparkSession) * len(rows.columns)
    return rows.hint("merge") if is_large else rows


def stream_table(
    spark: SparkSession,
    table: Table,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream from a landing directory or a single file."""
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # By default, the file source ignores files more than a week older than the latest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so express a single file as a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.parquet(path)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.type).alias(field.name) for field in table.fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_local_table(
    spark: SparkSession, table: Table, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a DataFrame from a few rows of job metadata without requiring Python on the executors."""
    rows_json = json.dumps(
        [dict(zip(table.columns, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(table.schema)))
    )
