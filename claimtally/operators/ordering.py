"""Row numbering and running aggregates that never sort a whole table or a skewed group in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimtally.operators.skew import GroupSizes, group_sizes
from claimtally.sources.scratch import materialize
from claimtally.tuning import SHUFFLE_PARTITIONS

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class IdSequence:
    """An id sequence starting at `after` + 1 for rows that satisfy `where`. Other rows get null."""

    column: str
    after: int = 0
    where: Column | None = None


def with_consecutive_ids(
    df: DataFrame, order: Sequence[Column | str], *sequences: IdSequence
) -> DataFrame:
    """Assign consecutive ids in the given order, which must have no ties.

    Each range partition is numbered independently, then offset by the row counts of the preceding
    partitions. The partitions are checkpointed so that every consumer of the result sees the same ids.
    """
    partitioned = df.repartitionByRange(*order)
    stats_exprs = []
    for sequence in sequences:
        needs_id = F.lit(True) if sequence.where is None else sequence.where
        partitioned = (
            partitioned.sortWithinPartitions(needs_id, *order)
            .withColumn(sequence.column, F.monotonically_increasing_id())
            .withColumn(sequence.column, F.when(needs_id, F.col(sequence.column)))
        )
        stats_exprs.append(F.struct(F.min(sequence.column), F.count(sequence.column)))
    partitioned = materialize(
        partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    partition_stats = dict(
        partitioned.groupBy(_SLICE_COLUMN).agg(F.struct(*stats_exprs)).collect()
    )

    for index, sequence in enumerate(sequences):
        offsets = [0] * (max(partition_stats, default=0) + 1)
        next_id = sequence.after + 1
        for partition_id in sorted(partition_stats):
            min_id, count = partition_stats[partition_id][index]
            offsets[partition_id] = next_id - (min_id or 0)
            next_id += count
        offset = F.lit(offsets)[F.col(_SLICE_COLUMN)]
        partitioned = partitioned.withColumn(
            sequence.column, F.col(sequence.column) + offset
        )
    return partitioned.drop(_SLICE_COLUMN)


@dataclass(frozen=True)
class Running:
    """A running aggregate within a group, with a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = True

    def before(self) -> "Running":
        """Return the same aggregate with the current row excluded from the window frame."""
        return replace(self, includes_own_row=False)

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.includes_own_row else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column | str) -> Running:
    return Running(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_count(condition: Column) -> Running:
    return running_sum(F.when(condition, 1).otherwise(0))


def running_max(value: Column | str) -> Running:
    return Running(value, F.max, F.greatest)


def running_min(value: Column | str) -> Running:
    return Running(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window operations over ordered groups that may be too large for a single task.

    Non-skewed groups use a regular window. Skewed groups are range-partitioned into slices. Each slice
    uses its own window, and the result is merged with the aggregate of the preceding slices.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sizes: Sequence[GroupSizes] = (),
        set_hot_aside: bool = False,
    ) -> "OrderedGroups":
        """Group rows by `keys` in the given order, which must have no ties.

        Pass precomputed `sizes` of the source tables, by these keys or coarser ones, to avoid counting rows.
        Range partitioning reads the skewed groups twice. `set_hot_aside` materializes them first, which
        helps when each read would otherwise be a full table scan.
        """
        size_stats = sizes or [group_sizes(df, *keys)]
        skew_conditions = [
            stats.is_in(stats.shards) for stats in size_stats if stats.shards
        ]
        if not skew_conditions:
            return cls(keys, order, df, None)
        is_skewed = reduce(or_, skew_conditions)
        skewed_rows = (
            materialize(df.filter(is_skewed)) if set_hot_aside else df.filter(is_skewed)
        )
        sliced = skewed_rows.repartitionByRange(*keys, *order)
        sliced = materialize(sliced.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
        return cls(keys, order, df.filter(~is_skewed), sliced)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE_COLUMN))

    def with_running(self, **aggregates: Running) -> "OrderedGroups":
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary = self.ordinary.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        combined = {
            name: agg.combine(F.col("_carried")[name], agg.over(slice_window)).cast(
                ordinary.schema[name].dataType
            )
            for name, agg in aggregates.items()
        }
        # Only a slice's first group can start earlier, so at most one row per shuffle partition is broadcast.
        sliced = (
            self.sliced.repartitionById(
                SHUFFLE_PARTITIONS.of(self.sliced.sparkSession), _SLICE_COLUMN
            )
            .withColumn("_place", F.struct(*self.keys, _SLICE_COLUMN))
            .join(F.broadcast(self._earlier_slices(aggregates)), "_place", "left")
            .withColumns(combined)
            .drop("_place", "_carried")
        )
        return replace(self, ordinary=ordinary, sliced=sliced)

    def with_totals(self, **aggregates: Column) -> "OrderedGroups":
        """Add aggregates over each whole group. Totals for the few skewed groups use a broadcast join."""
        window = Window.partitionBy(*self.keys)
        ordinary = self.ordinary.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        sliced = self.sliced.withColumn("_group", F.struct(*self.keys))
        totals = sliced.groupBy("_group").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        sliced = sliced.join(F.broadcast(totals), "_group").drop("_group")
        return replace(self, ordinary=ordinary, sliced=sliced)

    def with_previous(self, name: str, *columns: str) -> "OrderedGroups":
        """Add the previous row's `columns` as a struct, like `lag`. The sort order must be ascending."""
        return self.with_running(
            **{name: running_max(F.struct(*self.order, *columns)).before()}
        )

    def _earlier_slices(self, aggregates: dict[str, Running]) -> DataFrame:
        slice_totals = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        preceding_totals = [
            replace(agg, value=name).before().over(window).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            self.sliced.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*slice_totals)
            .withColumns(
                {
                    "_carried": F.struct(*preceding_totals),
                    "_continues": F.row_number().over(window) > 1,
                }
            )
            .filter("_continues")
            .select(F.struct(*self.keys, _SLICE_COLUMN).alias("_place"), "_carried")
        )


def first_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Spark shuffles only each task's first row per group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )
