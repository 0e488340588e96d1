"""Mitigate join skew with hot key detection, salting and broadcasting."""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.labels import is_true
from claimtally.tuning import BROADCAST_ROWS, HOT_KEY_ROWS, SHUFFLE_PARTITIONS, Setting

# Shards are hashed to partitions, so several per partition are needed to balance the load.
_SHARDS_PER_PARTITION = 4
_MIN_GROUPS_LISTED = 1_000

# Expected number of sampled rows for a group at the minimum size threshold.
_MIN_SAMPLE_HITS = 50

# Approximate number of row comparisons that cost a task as much as reading one shuffled row.
_COMPARISONS_PER_ROW = 20


def fits_broadcast(df: DataFrame, limit: Setting = BROADCAST_ROWS) -> bool:
    """Return whether `df` is within the broadcast row limit, stopping the scan once it is exceeded."""
    return df.offset(limit.of(df.sparkSession)).isEmpty()


def broadcast_if_small(
    lookup: DataFrame,
    bounded_by: DataFrame | None = None,
    limit: Setting = BROADCAST_ROWS,
) -> DataFrame:
    """Add a broadcast hint if the lookup is within the row limit; otherwise leave it to be shuffled.

    `bounded_by` is a table that is cheaper to count and whose size bounds that of the lookup.
    """
    is_small = fits_broadcast(lookup if bounded_by is None else bounded_by, limit)
    return F.broadcast(lookup) if is_small else lookup


@dataclass(frozen=True)
class GroupSizes:
    """Approximate row counts for a table's largest groups, reusable for any subset of the table.

    `is_complete` indicates whether all groups above the requested size threshold are included.
    """

    keys: Sequence[str]
    largest: Mapping[int | None, int]
    hot_rows: int
    max_shards: int
    is_complete: bool = True

    @property
    def shards(self) -> dict[int | None, int]:
        """Number of shards for each hot key."""
        return {
            group: min(math.ceil(count / self.hot_rows), self.max_shards)
            for group, count in self.largest.items()
            if count > self.hot_rows
        }

    def is_in(self, groups: Collection[int | None]) -> Column:
        """Check whether a row belongs to one of `groups`, treating a null key as a regular group."""
        group = _hash_group_key(self.keys)
        values = [value for value in groups if value is not None]
        is_member = is_true(group.isin(values)) if values else F.lit(False)
        return is_member | group.isNull() if None in groups else is_member

    def shard_count(self, shards: Mapping[int | None, int]) -> Column:
        """Return each row's shard count (default 1), rounded up to a power of two to limit CASE branches."""
        groups_by_count = defaultdict(list)
        for group, count in shards.items():
            groups_by_count[1 << (count - 1).bit_length()].append(group)
        branches = [
            F.when(self.is_in(groups), count)
            for count, groups in groups_by_count.items()
        ]
        return F.coalesce(*branches, F.lit(1))

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        *,
        spread_by: str,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join `df` to a lookup with few rows per key. Supports inner, left, semi and anti joins.

        Rows with a hot key are salted by `spread_by`, and their lookup rows are replicated to every shard.
        """
        join_keys = list(self.keys)
        if self.shards:
            n_shards = self.shard_count(self.shards)
            df = add_salt(df, "_shard", n_shards, spread_by)
            lookup = copy(lookup, "_shard", n_shards)
            join_keys.append("_shard")
        return join_using(df, lookup, join_keys, how, condition).drop("_shard")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    condition: Column | None = None,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join the lookup if it is within the row limit, otherwise fall back to a salted join."""
    if fits_broadcast(lookup if bounded_by is None else bounded_by):
        return join_using(df, F.broadcast(lookup), [key], how, condition)
    return group_sizes(df, key).join(
        df, lookup, how, spread_by=spread_by, condition=condition
    )


def group_sizes(df: DataFrame, *keys: str) -> GroupSizes:
    """Estimate row counts for a table's hot keys, reading only its key columns."""
    return group_sizes_of_each([df], keys, HOT_KEY_ROWS.of(df.sparkSession))[0]


def group_sizes_of_each(
    tables: Sequence[DataFrame], keys: Sequence[str], min_rows: int
) -> list[GroupSizes]:
    """Estimate per-table sizes of groups with more than `min_rows` combined rows, in one Spark job.

    The sizes only guide partitioning, so a sampled estimate with minimal shuffle is sufficient.
    The group limit exceeds the number of shuffle partitions, so any group omitted by the limit has
    fewer rows and fewer join pairs than an average partition.
    """
    spark = tables[0].sparkSession
    max_shards = _SHARDS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark)
    scale_factor = max(min_rows // _MIN_SAMPLE_HITS, 1)
    tagged = [
        df.select(_hash_group_key(keys).alias("group"), F.lit(index).alias("table"))
        for index, df in enumerate(tables)
    ]
    table_counts = [
        F.count_if(F.col("table") == index) * scale_factor
        for index in range(len(tables))
    ]
    large_groups = (
        reduce(DataFrame.union, tagged)
        .sample(1 / scale_factor, seed=0)
        .rollup("group")
        .agg(
            F.grouping("group").alias("is_total"),
            (F.count("*") * scale_factor).alias("size"),
            F.array(*table_counts).alias("per_table"),
        )
        .filter(F.col("size") > min_rows)
    )
    max_groups = max(max_shards, _MIN_GROUPS_LISTED)
    top_groups = large_groups.orderBy(F.desc("size"), "group").take(max_groups)
    is_complete = len(top_groups) < max_groups
    if not is_complete and len(tables) > 1:
        n_pairs = F.aggregate("per_table", F.lit(1.0), lambda acc, count: acc * count)
        top_groups += large_groups.orderBy(n_pairs.desc(), "group").take(max_groups)
    totals = next(
        (row.per_table for row in top_groups if row.is_total), [0] * len(tables)
    )
    return [
        GroupSizes(
            keys,
            largest={
                row.group: row.per_table[index]
                for row in top_groups
                if not row.is_total
            },
            hot_rows=max(HOT_KEY_ROWS.of(spark), total // max_shards),
            max_shards=max_shards,
            is_complete=is_complete,
        )
        for index, total in enumerate(totals)
    ]


@dataclass(frozen=True)
class Grid:
    """Two-dimensional salting that balances skewed keys in a many-to-many join across a grid of tasks.

    Each side is salted along one axis and replicated along the other. Include `axes` in the join keys.
    """

    axes: Mapping[str, Column]

    @classmethod
    def of(cls, left: GroupSizes, right: GroupSizes) -> "Grid":
        """Build a grid from sizes estimated in the same call. Square cells minimize row replication."""
        shards = {"_left": {}, "_right": {}}
        for group in right.largest.keys() - {None}:
            n_left = left.largest[group] + 1
            n_right = right.largest[group] + 1
            join_cost = n_left + n_right + n_left * n_right / _COMPARISONS_PER_ROW
            n_cells = min(math.ceil(join_cost / right.hot_rows), right.max_shards)
            n_left_shards = min(
                math.ceil(math.sqrt(n_cells * n_left / n_right)), n_cells
            )
            if n_left_shards > 1:
                shards["_left"][group] = n_left_shards
            if n_cells > n_left_shards:
                shards["_right"][group] = math.ceil(n_cells / n_left_shards)
        return cls(
            {
                axis: right.shard_count(counts)
                for axis, counts in shards.items()
                if counts
            }
        )

    def left(self, df: DataFrame, spread_by: str) -> DataFrame:
        return self._placed(df, {"_left": spread_by})

    def right(self, df: DataFrame, spread_by: str) -> DataFrame:
        return self._placed(df, {"_right": spread_by})

    def everywhere(self, df: DataFrame) -> DataFrame:
        return self._placed(df, {})

    def _placed(self, df: DataFrame, salt_keys: Mapping[str, str]) -> DataFrame:
        for axis, n_shards in self.axes.items():
            df = (
                add_salt(df, axis, n_shards, salt_keys[axis])
                if axis in salt_keys
                else copy(df, axis, n_shards)
            )
        return df


def add_salt(
    df: DataFrame, shard_column: str, count: Column, salt_key: str
) -> DataFrame:
    """Hash each row into one of `count` shards (a power of two), deterministically across task retries."""
    return df.withColumn(
        shard_column, F.xxhash64(salt_key).bitwiseAND(count - 1).cast("int")
    )


def copy(df: DataFrame, shard_column: str, count: Column) -> DataFrame:
    """Replicate each row across all `count` shards."""
    return df.withColumn(shard_column, F.explode(F.sequence(F.lit(0), count - 1)))


def join_using(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join on shared key columns and an optional condition, keeping one copy of each join key."""
    if condition is None:
        return df.join(lookup, keys, how)
    key_aliases = {name: f"_lookup_{name}" for name in keys}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    ]
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())


def _hash_group_key(keys: Sequence[str]) -> Column:
    """Hash key columns of any type, or return null if all are null. Collisions only affect skew handling."""
    has_non_null_key = reduce(or_, (F.col(name).isNotNull() for name in keys))
    return F.when(has_non_null_key, F.xxhash64(*keys))
