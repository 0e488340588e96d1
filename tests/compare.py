"""Helpers for running queries and comparing their results against the reference SQL."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from claimtally.definitions import definition
from claimtally.sources.schemas import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(table.name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, definition(query_name)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_sorted_values(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated columns or expressions as tuples, sorted with nulls first."""
    rows = map(tuple, df.selectExpr(*columns.split()).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def index_by_key(df: DataFrame, key: str) -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def assert_matches_reference(actual: pa.Table, data_dir: str, query_name: str) -> None:
    assert_same_rows(actual, run_sql(data_dir, definition(query_name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles must match to ten significant digits."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns are {schemas[0]}, not {schemas[1]}"
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}; missing: {list(expected_rows - actual_rows)[:3]}"


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(
            f"{value + 0.0:.10g}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


@contextmanager
def side_by_side(work: Mapping[str, Callable]) -> Iterator[dict[str, Future]]:
    """Run the callables concurrently, since query planning dominates Spark's runtime on small tables."""
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {name: pool.submit(function) for name, function in work.items()}
    finally:
        pool.shutdown(cancel_futures=True)
