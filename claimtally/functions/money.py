"""Exact decimal arithmetic. Avoid floats here: rounding errors would misclassify boundary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(5, 4)
MULTIPLIER = DecimalType(5, 2)

CENT = Decimal("0.01")
AMOUNT_UPPER_BOUND = Decimal(10**17)


def zero_if_null(amount: Column | str) -> Column:
    """Replace null with zero and cast to `MONEY_TOTAL`."""
    return F.coalesce(amount, F.lit(Decimal(0))).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return zero_if_null(F.sum(amount))


def share_rounded_up(amount: Column, share: Decimal) -> Column:
    """Return `amount * share`, rounded up to a whole cent."""
    return F.ceil(amount * F.lit(share), 2).cast(MONEY)


def cap_amount(amount: Column, cap: Column) -> Column:
    """Limit `amount` to `cap`. A null amount stays null, whereas `least` would return the cap."""
    return F.when(amount > cap, cap).otherwise(amount)


def round_or_fail(value: Column, target_type: DecimalType, label: str) -> Column:
    """Cast to `target_type`, rounding half away from zero. Raise on overflow regardless of ANSI mode."""
    rounded = value.try_cast(target_type)
    message = F.concat(
        F.lit(f"{label} does not fit {target_type.simpleString()}: "),
        value.cast("string"),
    )
    return F.when(value.isNotNull(), F.coalesce(rounded, F.raise_error(message)))
