"""Convert conditions to flags and labels. Null conditions are treated as false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(F.lit(otherwise))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row per label whose condition is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*labels)))
