"""Size thresholds for choosing execution strategies. They do not affect query results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting with a default."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# A lookup table with more rows than this is shuffled instead of broadcast.
BROADCAST_ROWS = Setting("spark.claimtally.broadcastRows", 100_000)

# The broadcast threshold for tables that contain only IDs.
BROADCAST_KEYS = Setting("spark.claimtally.broadcastKeys", 2_000_000)

# A key is hot if it has more rows than this and would fill a large share of a shuffle partition.
# Its rows are spread across multiple tasks to reduce skew.
HOT_KEY_ROWS = Setting("spark.claimtally.hotKeyRows", 50_000)

# A matter is dense if its promise and payment counts both exceed this. Dense matters use sort-based
# matching, because comparing every promise with every payment would be too slow.
DENSE_GROUP_ROWS = Setting("spark.claimtally.crowdedRows", 1_000)


@contextmanager
def unless_configured(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
