"""Running totals tables, updated incrementally by each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.plans.inputs import read_for_batch
from claimtally.sources.schemas import Table
from claimtally.sources.state import Transaction


def add_to_totals(txn: Transaction, table: Table, increments: DataFrame) -> None:
    """Sum `increments` by key and add the result to the stored totals.

    `increments` must have the table's columns. Keys are matched null-safely, except for the `lookup` column.
    """
    measures = [name for name in table.columns if name not in table.key]
    batch_totals = increments.groupBy(*table.key).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    join_condition = [
        F.col(f"added.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in table.key
    ]
    stored_totals = read_for_batch(txn, table, increments, table.lookup)
    joined = batch_totals.alias("added").join(
        stored_totals.alias("stored"), join_condition, "left"
    )
    sums = [
        (F.zeroifnull(f"added.{name}") + F.zeroifnull(f"stored.{name}")).alias(name)
        for name in measures
    ]
    txn.upsert(table, joined.select(*(f"added.{name}" for name in table.key), *sums))
