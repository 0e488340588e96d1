"""Compare generic operators with brute-force results, using keys that trigger skew handling in `strained_spark`."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimtally.operators import narrowing
from claimtally.operators.components import connected_components
from claimtally.operators.intervals import join_points_to_intervals
from claimtally.operators.narrowing import BatchKeys
from claimtally.operators.ordering import (
    IdSequence,
    OrderedGroups,
    running_max,
    running_sum,
    with_consecutive_ids,
)
from claimtally.operators.range_search import search_ranges
from claimtally.operators.skew import fits_broadcast, group_sizes, join_lookup
from claimtally.tuning import BROADCAST_KEYS, BROADCAST_ROWS
from tests.compare import index_by_key


def make_df(spark, rows):
    table = pa.Table.from_pylist(rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_skewed_rows(count):
    rng = random.Random(3)
    keys = [1] * 30 + [None] * 20 + list(range(2, 42))
    return [
        {"id": n, "key": rng.choice(keys), "value": rng.choice([None, *range(9)])}
        for n in range(count)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    df = make_df(strained_spark, make_skewed_rows(600))
    lookup_df = make_df(
        strained_spark,
        [{"key": key, "label": f"key {key}"} for key in (1, 2, 3, 99, None)],
    )
    salted_df = join_lookup(df, lookup_df, "key", how, spread_by="id")
    assert Counter(salted_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_hot_key_is_distributed_across_all_partitions(strained_spark):
    df = strained_spark.range(3000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    lookup_df = strained_spark.range(3000).toDF("key")
    joined_df = group_sizes(df, "key").join(df, lookup_df, spread_by="id")
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == 0}) == len(
        {row.task for row in rows}
    )


def test_broadcast_is_allowed_only_up_to_row_limit(spark):
    limit = BROADCAST_ROWS.of(spark)
    assert fits_broadcast(spark.range(limit))
    assert not fits_broadcast(spark.range(limit + 1))


@pytest.mark.parametrize(("listed_rows", "key_limit"), [(100, 100), (0, 100), (0, 0)])
def test_filters_table_by_batch_keys_only_when_batch_is_much_smaller(
    spark, monkeypatch, listed_rows, key_limit
):
    monkeypatch.setattr(narrowing, "_LISTED_ROWS", listed_rows)
    session = spark.newSession()
    session.conf.set(BROADCAST_KEYS.name, key_limit)
    df = session.range(1000).withColumn("key", F.col("id") % 100)
    small_batch, large_batch = (
        BatchKeys(session.range(count).toDF("key"), "key") for count in (3, 60)
    )
    assert Counter(
        row.key for row in small_batch.narrowed([df], "id")[0].collect()
    ) == {0: 10, 1: 10, 2: 10}
    assert large_batch.narrowed([df], "id")[0] is df


@pytest.mark.parametrize("count", [0, 1, 500])
def test_ids_are_consecutive_in_sort_order(strained_spark, count):
    df = (
        strained_spark.range(count).select(F.xxhash64("id").alias("key")).repartition(5)
    )
    sequences = [
        IdSequence("every", after=2**40),
        IdSequence("even", after=-3, where=F.col("key") % 2 == 0),
    ]
    numbered_rows = sorted(with_consecutive_ids(df, ["key"], *sequences).collect())
    assert [row.every for row in numbered_rows] == list(
        range(2**40 + 1, 2**40 + 1 + count)
    )
    even_key_ids = [row.even for row in numbered_rows if row.key % 2 == 0]
    assert even_key_ids == list(range(-2, len(even_key_ids) - 2))
    assert all(row.even is None for row in numbered_rows if row.key % 2)


def test_running_aggregates_carry_across_slices_of_skewed_groups(strained_spark):
    rows = make_skewed_rows(600)
    groups = OrderedGroups.of(make_df(strained_spark, rows), ["key"], ["id"])
    assert groups.sliced.where("key = 1").select("_slice").distinct().count() > 1
    aggregated_groups = groups.with_running(
        total=running_sum("value"), highest=running_max("value").before()
    )
    result = index_by_key(aggregated_groups.with_previous("before", "value").rows, "id")

    seen_by_key = defaultdict(list)
    for row in rows:
        actual, preceding_rows = result[row["id"]], seen_by_key[row["key"]]
        values = [prev["value"] for prev in preceding_rows if prev["value"] is not None]
        assert actual.highest == max(values, default=None)
        assert (actual.before and actual.before.id) == (
            preceding_rows[-1]["id"] if preceding_rows else None
        )
        values += [] if row["value"] is None else [row["value"]]
        assert actual.total == max(accumulate(values), default=None)
        preceding_rows.append(row)


def test_range_search_matches_brute_force(strained_spark):
    rng = random.Random(4)
    events = [
        {
            "key": row["key"],
            "time": rng.randrange(30),
            "id": row["id"],
            "level": rng.randrange(-9, 9),
        }
        for row in make_skewed_rows(400)
    ]
    searches = [
        {
            "key": row["key"],
            "id": row["id"],
            "since": start,
            "until": start + length,
            "bound": bound,
        }
        for row in make_skewed_rows(300)
        for start, length, bound in [
            (rng.randrange(-3, 33), rng.randrange(-1, 9), rng.randrange(-11, 11))
        ]
    ]
    result_df = search_ranges(
        make_df(strained_spark, searches)
        .withColumn("search", F.struct("id"))
        .drop("id"),
        make_df(strained_spark, events)
        .withColumn("event", F.struct("time", "id"))
        .drop("id"),
        ["key"],
    )

    expected = {}
    for search in searches:
        matches = [
            (event["time"], event["id"])
            for event in events
            if event["key"] == search["key"]
            and search["since"] <= event["time"] <= search["until"]
            and event["level"] <= search["bound"]
        ]
        if matches:
            expected[search["id"]] = (len(matches), min(matches))
    assert {
        row.search.id: (row.n_events, tuple(row.event)) for row in result_df.collect()
    } == expected


def test_interval_join_matches_brute_force(strained_spark):
    rng = random.Random(8)
    durations = [timedelta(microseconds=10**power - 2) for power in range(13)]
    timestamps = [
        datetime(2024, 3, 10, 2) + rng.choice(durations) * rng.randrange(-3, 4)
        for _ in range(60)
    ]
    points = [
        {"id": n, "key": rng.choice([1, 1, 2]), "time": rng.choice(timestamps)}
        for n in range(200)
    ]
    intervals = [
        {
            "span_id": n,
            "key": rng.choice([1, 2]),
            "since": start,
            "until": start + rng.choice(durations),
        }
        for n, start in enumerate(timestamps * 2)
    ]
    input_dfs = make_df(strained_spark, points), make_df(strained_spark, intervals)
    joined_df = join_points_to_intervals(
        *input_dfs, "key", "time", longest=max(durations), spread_by="id"
    )
    assert sorted((row.id, row.span_id) for row in joined_df.collect()) == [
        (point["id"], interval["span_id"])
        for point in points
        for interval in intervals
        if point["key"] == interval["key"]
        and interval["since"] <= point["time"] <= interval["until"]
    ]


def test_connected_components_on_long_chain_star_and_single_edge(strained_spark):
    chain = random.Random(6).sample(range(100, 220), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((40, leaf) for leaf in range(1, 80) if leaf != 40),
        (-2, -1),
    ]
    edges_df = make_df(
        strained_spark, [{"high": max(edge), "low": min(edge)} for edge in edges]
    )
    expected = (
        dict.fromkeys(chain, 100) | dict.fromkeys(range(1, 80), 1) | {-2: -2, -1: -2}
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )
