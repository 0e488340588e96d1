"""Text normalization expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_method(name: Column | str) -> Column:
    """A payment method as it is compared: case and trailing spaces don't count, all else does."""
    return F.lower(F.rtrim(name))


def message_pattern(message: Column | str) -> Column:
    """Return the first line of a message with numbers replaced by '#', so similar messages can be grouped."""
    return F.regexp_replace(F.substring_index(message, "\n", 1), "[0-9]+", "#")
