"""Point-in-interval range join for time intervals that vary widely in length."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.times import timestamp_ntz_lit
from claimtally.operators.skew import Grid, group_sizes_of_each
from claimtally.sources.scratch import materialize
from claimtally.tuning import DENSE_GROUP_ROWS

_TICK = timedelta(milliseconds=1)

# Cell width grows by a factor of 2**4 from one grid level to the next.
_BITS_PER_GRID = 4


def join_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    join_key: str,
    time_col: str,
    longest: timedelta,
    *,
    spread_by: str
) -> DataFrame:
    """Join each point to every interval with the same key where `since` <= `time_col` <= `until`.

    A single cell width would either explode long intervals into many cells or put too many short ones
    in one cell. Instead, each interval is assigned to the grid level whose cell width roughly matches
    its length, and each point is replicated to every level. Cells that remain skewed, based on their
    point and interval counts, are split across multiple tasks.
    """
    max_level = (longest // _TICK).bit_length() // _BITS_PER_GRID
    length = _to_ticks("until") - _to_ticks("since") + 1
    grid_level = F.least(
        F.round(F.log2(length) / _BITS_PER_GRID).cast("int"), F.lit(max_level)
    )
    intervals = (
        materialize(
            intervals.filter("since <= until").withColumn(
                "_span", F.monotonically_increasing_id()
            )
        )
        .withColumn("_grid", grid_level)
        .withColumn(
            "_cell", F.explode(F.sequence(_grid_cell("since"), _grid_cell("until")))
        )
    )
    points = points.withColumn(
        "_grid", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    )
    points = points.withColumn("_cell", _grid_cell(time_col))
    cell_keys = [join_key, "_grid", "_cell"]
    salt_grid = Grid.of(
        *group_sizes_of_each(
            [intervals, points], cell_keys, DENSE_GROUP_ROWS.of(points.sparkSession)
        )
    )
    return (
        salt_grid.right(points, spread_by)
        .join(
            salt_grid.left(intervals, "_span").hint("merge"),
            [*cell_keys, *salt_grid.axes],
        )
        .filter(F.col(time_col).between(F.col("since"), F.col("until")))
        .drop("_grid", "_cell", "_span", "since", "until", *salt_grid.axes)
    )


def _to_ticks(time_col: str) -> Column:
    return F.call_function(
        "div", F.col(time_col) - timestamp_ntz_lit(datetime.min), F.lit(_TICK)
    )


def _grid_cell(time_col: str) -> Column:
    return F.call_function(
        "shiftright", _to_ticks(time_col), F.col("_grid") * _BITS_PER_GRID
    )
