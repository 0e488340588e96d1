"""Count events by time range and upper bound without a range join between queries and events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.ordering import OrderedGroups, running_count, running_min
from claimtally.sources.scratch import materialize


def search_ranges(
    queries: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each query, count the events in its group with since <= time <= until and level <= bound.

    When sorted by level, the events within a bound form a prefix. Each prefix decomposes into at most
    log n aligned blocks, one per set bit of its length (as in a Fenwick tree). Within a block, a running
    count resolves the time range. The cost for n rows is O(n log n), regardless of how many pairs match.

    Args:
        queries: Rows with `keys`, `since`, `until`, `bound` and a unique `search` struct.
        events: Rows with `keys`, `time`, `level` and a unique `event` struct that sorts by time first.
        keys: Grouping columns, compared with null-safe equality. All other columns must be non-null.

    Returns:
        `search`, `n_events` and the earliest `event` for each query with at least one match.
    """
    is_query = F.col("search").isNotNull()
    combined = events.unionByName(
        queries.withColumnRenamed("bound", "level"), allowMissingColumns=True
    )
    by_level = OrderedGroups.of(
        materialize(combined), keys, ["level", "search", "since", "event"]
    )
    ranked = by_level.with_running(n_below=running_count(~is_query)).rows
    ranked = materialize(ranked.withColumn("row_id", F.monotonically_increasing_id()))
    n_bits = (ranked.agg(F.max("n_below")).first()[0] or 1).bit_length()

    # An event is in a prefix if its position has a 0 at the highest bit that differs from the prefix length.
    position = F.when(is_query, F.col("n_below")).otherwise(F.col("n_below") - 1)
    endpoint_signs = F.when(is_query, F.lit([-1, 1])).otherwise(F.lit([0]))
    block_rows = (
        ranked.withColumn("bit", F.explode(F.lit(list(range(n_bits)))))
        .filter(F.getbit(position, "bit") == is_query.cast("tinyint"))
        .withColumn("sign", F.explode(endpoint_signs))
        .select(
            *keys,
            "bit",
            F.call_function("shiftright", position, F.col("bit") + 1).alias("block"),
            F.coalesce(
                "time", F.when(F.col("sign") > 0, F.col("since")), "until"
            ).alias("time"),
            "sign",
            "row_id",
            "event",
        )
    )

    # In descending time order, count events at or after `since` and subtract those after `until`.
    by_time_desc = OrderedGroups.of(
        block_rows, [*keys, "bit", "block"], [F.desc("time"), "sign", "row_id"]
    )
    matches = (
        by_time_desc.with_running(
            n_later=running_count(F.col("sign") == 0), next=running_min("event")
        )
        .rows.filter(F.col("sign") != 0)
        .groupBy("row_id")
        .agg(
            F.sum(F.col("sign") * F.col("n_later")).alias("n_events"),
            F.min("next").alias("event"),
        )
        .filter(F.col("n_events") > 0)
    )
    return (
        ranked.filter(is_query)
        .select("row_id", "search")
        .join(matches, "row_id")
        .drop("row_id")
    )
