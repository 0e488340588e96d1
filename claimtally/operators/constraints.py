"""Database-style constraints for file-based tables: defaults, unique keys, NOT NULL and foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.times import timestamp_ntz_lit
from claimtally.sources.schemas import RUN_TIME, Table


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of their target table."""


@dataclass(frozen=True)
class Check:
    """A column constraint, expressed as an aggregate that counts the violating rows."""

    name: str
    column: str
    n_rows: Column


def unique_key_check(*columns: str) -> Check:
    """Build a check that counts duplicate rows, excluding the first occurrence of each key."""
    n_duplicates = F.count("*") - F.count_distinct(F.struct(*columns))
    return Check("duplicate_key", ", ".join(columns), n_duplicates)


def not_null(column: str) -> Check:
    return Check("not_null", column, F.count_if(F.col(column).isNull()))


def max_length(column: str, limit: int) -> Check:
    return Check("max_length", column, F.count_if(F.length(column) > limit))


def identity_checks(table: Table) -> list[Check]:
    """Build checks that the table's key is unique and its required columns are not null."""
    return [
        unique_key_check(*table.key),
        *(not_null(field.name) for field in table.fields if field.required),
    ]


def length_checks(table: Table) -> list[Check]:
    """Build the table's maximum length checks. Trailing spaces are insignificant in names, so they are ignored."""
    return [
        Check(
            "max_length",
            field.name,
            F.count_if(F.length(F.rtrim(field.name)) > field.max_length),
        )
        for field in table.fields
        if field.max_length
    ]


def count_violations(
    df: DataFrame, table_name: str, checks: Sequence[Check]
) -> DataFrame:
    """Count violations in a single pass, returning one row per check, including those that pass."""
    results = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            check.n_rows.alias("n_rows"),
        )
        for check in checks
    ]
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def enforce_constraints(
    table: Table, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Return `df` unchanged if it passes all checks, otherwise raise `ConstraintViolation`."""
    violations = count_violations(df, table.name, checks).filter("n_rows > 0").collect()
    if violations:
        details = "; ".join(
            f"{row.check_name} on {row.column_name} ({row.n_rows})"
            for row in violations
        )
        raise ConstraintViolation(f"rows for {table.name} break {details}")
    return df


def with_defaults(table: Table, df: DataFrame, run_ts: datetime) -> DataFrame:
    """Conform `df` to the table schema. Missing columns get their default or null; explicit nulls are preserved."""
    columns = []
    for field in table.fields:
        if field.name in df.columns:
            value = F.col(field.name)
        elif field.required and field.default is None:
            raise ConstraintViolation(
                f"{table.name}.{field.name} is required and has no default"
            )
        else:
            value = (
                timestamp_ntz_lit(run_ts)
                if field.default is RUN_TIME
                else F.lit(field.default)
            )
        columns.append(value.cast(field.type).alias(field.name))
    return df.select(*columns)


def count_orphans(
    column: str, parent_name: str, parent: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """For each child table, count the foreign keys in `column` that are missing from the parent.

    All tables are unioned and aggregated by key, so no join is needed and partial aggregation
    collapses hot keys before the shuffle.
    """
    tagged_dfs = [
        df.filter(F.col(column).isNotNull()).select(
            column, F.lit(table_index).alias("table")
        )
        for table_index, df in enumerate([parent, *children.values()])
    ]
    count_exprs = [
        F.count_if(F.col("table") == table_index).alias(name)
        for table_index, name in enumerate(["in_parent", *children])
    ]
    counts_by_key = (
        reduce(DataFrame.union, tagged_dfs).groupBy(column).agg(*count_exprs)
    )

    is_orphan = F.col("in_parent") == 0
    results = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(parent_name).alias("parent_table"),
            F.zeroifnull(F.sum(name)).alias("n_checked"),
            F.zeroifnull(F.sum(F.when(is_orphan, F.col(name)))).alias("n_orphans"),
            F.count_if(is_orphan & (F.col(name) > 0)).alias("n_missing_values"),
        )
        for name in children
    ]
    return counts_by_key.agg(F.array(*results).alias("findings")).select(
        F.inline("findings")
    )
