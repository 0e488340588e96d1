"""Prefilter a large table to the keys of a small batch before any shuffle."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.skew import group_sizes
from claimtally.sources.parquet import stored_bytes
from claimtally.tuning import BROADCAST_KEYS

# Prefilter a table only if it stores more than this many bytes (about twenty rows) per batch row.
_BYTES_PER_BATCH_ROW = 320

# For batches up to this many rows, push the keys down as an IN predicate so the scan can skip files and pages.
_LISTED_ROWS = 5_000

# Cache row counts so that a batch used to filter several tables is counted only once.
_batch_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


class BatchKeys:
    """The key values (ids or dates) in one column of a batch. Null keys never match.

    `parent_keys` are the keys, if any, that were used to look up the batch itself. A table too small to
    prefilter by those keys is left unfiltered, without counting the batch.
    """

    def __init__(
        self, batch: DataFrame, key: str, parent_keys: "BatchKeys | None" = None
    ):
        self.key = key
        self._found_by = parent_keys
        self._batch = batch
        self._values = batch.select(key)
        self._broadcast_limit = BROADCAST_KEYS.of(batch.sparkSession)

    def is_dwarfed_by(self, *parts: DataFrame) -> bool:
        """Check whether a table's files are large enough, relative to the batch, to justify prefiltering."""
        if self._found_by and not self._found_by.is_dwarfed_by(*parts):
            return False
        n_bytes = sum(map(stored_bytes, parts))
        return n_bytes > 0 and n_bytes > self._n_rows * _BYTES_PER_BATCH_ROW

    def narrowed(
        self, parts: Sequence[DataFrame], spread_by: str
    ) -> Sequence[DataFrame]:
        """Filter every part of a table to these keys if worthwhile; otherwise return all parts unchanged."""
        return (
            [self._matching(part, spread_by) for part in parts]
            if self.is_dwarfed_by(*parts)
            else parts
        )

    def _matching(self, df: DataFrame, spread_by: str) -> DataFrame:
        if self._listed is not None:
            values = sorted(set(self._listed) - {None})
            literals = ", ".join(map(_to_sql_literal, values))
            return df.filter(f"{self.key} IN ({literals})" if values else "false")
        if self._n_rows <= self._broadcast_limit:
            return df.join(F.broadcast(self._values.distinct()), self.key, "left_semi")
        sizes = group_sizes(df, self.key)
        return sizes.join(df, self._values.distinct(), "left_semi", spread_by=spread_by)

    @cached_property
    def _listed(self) -> list | None:
        limit = min(_LISTED_ROWS, self._broadcast_limit)
        values = [value for (value,) in self._values.take(limit + 1)]
        return values if len(values) <= limit else None

    @property
    def _n_rows(self) -> int:
        if self._batch not in _batch_sizes:
            _batch_sizes[self._batch] = (
                self._values.count() if self._listed is None else len(self._listed)
            )
        return _batch_sizes[self._batch]


def _to_sql_literal(value: int | date) -> str:
    """Format a value as a SQL literal.

    Passing thousands of values to Spark in one SQL string is much faster than using Column objects.
    """
    return f"DATE '{value}'" if isinstance(value, date) else f"{value:d}L"
