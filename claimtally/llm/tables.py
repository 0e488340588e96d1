"""Spark utilities shared by the operators: document keys, intermediate tables and hot-key handling."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtally.operators.skew import GroupSizes, group_sizes_of_each
from claimtally.sources import files
from claimtally.sources.scratch import get_checkpoint_dir
from claimtally.tuning import SHUFFLE_PARTITIONS, Setting, unless_configured

DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Broadcast threshold, counted as document keys plus their associated small items.
MAX_BROADCAST_DOCS = Setting("spark.claimtally.llm.broadcastDocs", 500_000)

# A key is hot if it has more rows than this and would fill a quarter of a shuffle partition. The threshold
# is low because one row may hold a whole document.
HOT_KEY_ROWS = Setting("spark.claimtally.llm.hotKeyRows", 200)

# At this many documents per block, the Bloom filter's false positive rate is already 40%.
_DOCS_PER_BLOOM_BLOCK = 32

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def doc_key(*extra_columns: str) -> Column:
    """Build a non-null key that sorts by ID and distinguishes documents even with null or duplicate IDs."""
    content_hash = F.xxhash64(F.xxhash64("text"), *extra_columns)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("text_hash")
    )


def select_keyed_text(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.select(doc_key().alias("doc"), "text", *columns)


def wrap_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select the key as `doc` and nest all columns in `row` to avoid collisions with intermediate columns."""
    return docs.select(key.alias("doc"), F.struct("*").alias("row"))


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct, adding or replacing the given columns."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass `value` to `func` as a bound variable, so Spark does not re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), func)[0]


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a table in the shared directory, kept for the lifetime of the application."""
    spark = df.sparkSession
    return _write_and_reload(
        df, files.create_app_temp_folder(spark, get_checkpoint_dir(spark))
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        yield lambda df: _write_and_reload(df, folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    # Upstream shuffle files are no longer needed once the table is written.
    with unless_configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_hot_groups(df: DataFrame, *keys: str) -> GroupSizes:
    """Find skewed groups that must be split across tasks. There are at most four per shuffle partition."""
    spark = df.sparkSession
    n_rows = df.count()
    n_shards = 4 * SHUFFLE_PARTITIONS.of(spark)
    threshold = max(HOT_KEY_ROWS.of(spark), n_rows // n_shards)
    if n_rows <= threshold:
        return GroupSizes(keys, {}, threshold, n_shards)
    return replace(group_sizes_of_each([df], keys, threshold)[0], hot_rows=threshold)


def with_totals(df: DataFrame, groups: GroupSizes, **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row. Group keys must be non-null.

    Non-skewed groups use a window. Hot groups are aggregated separately and the small result is broadcast,
    so their rows are not shuffled.
    """
    window = Window.partitionBy(*groups.keys)
    window_aggregates = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    if not groups.shards:
        return df.withColumns(window_aggregates)
    is_hot = groups.is_in(groups.shards)
    hot_rows = df.filter(is_hot)
    totals = hot_rows.groupBy(*groups.keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    hot_rows = hot_rows.join(F.broadcast(totals), [*groups.keys])
    return df.filter(~is_hot).withColumns(window_aggregates).unionByName(hot_rows)


def join_doc_attributes(
    df: DataFrame, attributes: DataFrame, how: str = "inner", n_items: Column | int = 0
) -> DataFrame:
    """Inner or left join a materialized table with one row per `doc`, each holding `n_items` small items.

    If the combined row and item count is small enough, the table is broadcast to avoid shuffling text.
    """
    size = attributes.agg(F.sum(F.lit(1) + n_items)).first()[0] or 0
    if size <= MAX_BROADCAST_DOCS.of(df.sparkSession):
        return df.join(F.broadcast(attributes), "doc", how)
    return bloom_filter_join(df, attributes, how)


def bloom_filter_join(
    df: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or left join a materialized table with one row of any size per `doc`.

    A Bloom filter keeps definite non-matches out of the shuffle, unless the table would saturate the filter.
    """
    if attributes.count() >= _DOCS_PER_BLOOM_BLOCK * MAX_BROADCAST_DOCS.of(
        df.sparkSession
    ):
        return df.join(attributes.hint("merge"), "doc", how)
    candidates, unmatched = split_by_bloom_filter(df, attributes)
    joined = candidates.join(attributes.hint("merge"), "doc", how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def split_by_bloom_filter(
    df: DataFrame, attributes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `doc` may be in `attributes` and rows whose `doc` definitely is not.

    Uses a blocked Bloom filter. Each document sets two bits in one of MAX_BROADCAST_DOCS 64-bit blocks, so
    the filter size is bounded.
    """
    key_hash = F.xxhash64("doc")

    def build_bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    mask = build_bit_mask(0).bitwiseOR(build_bit_mask(6))
    block = F.pmod(F.shiftright(key_hash, 12), MAX_BROADCAST_DOCS.of(df.sparkSession))
    bloom_filter = F.broadcast(
        attributes.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("marks"))
    )
    might_contain = (block == F.col("block")) & (
        F.col("marks").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def repeat_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Resample each `doc` in `copy_counts` from `given` rows to `copies` rows, possibly zero.

    Other documents are unchanged. Rows are replicated within their partition in a single pass. Duplicate
    rows are shuffled together only when `copies` is not a multiple of `given`, so that one of them can
    supply the remainder.
    """
    keyed_rows = wrap_rows(docs, key)
    copy_counts = materialize(copy_counts.select("doc", "given", "copies"))

    def replicate(df: DataFrame, count_expr: str) -> DataFrame:
        placeholders = F.array_repeat(F.lit(0), F.expr(count_expr).cast("int"))
        return unwrap_rows(df.select("row", F.explode(placeholders)))

    replicated = replicate(
        join_doc_attributes(keyed_rows, copy_counts, "left"),
        "coalesce(copies div given, 1)",
    )
    with_remainder = copy_counts.filter("copies % given > 0")
    if with_remainder.isEmpty():
        return replicated
    return replicated.union(
        replicate(
            join_doc_attributes(keyed_rows, with_remainder).dropDuplicates(["doc"]),
            "copies % given",
        )
    )
