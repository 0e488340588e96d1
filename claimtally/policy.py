"""Business rule parameters for payment ownership and commission."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

# The run timestamp is a parameter so that runs are reproducible. Schedulers and the CLI pass the
# actual time; calls that omit it are evaluated as of this default.
DEFAULT_RUN_TS = datetime(2025, 1, 1, 7, 30)

# Delay from the start of a cycle date to its commission run, at 07:30 the next day.
CYCLE_RUN_DELAY = timedelta(days=1, hours=7, minutes=30)


@dataclass(frozen=True)
class OwnershipPolicy:
    """Thresholds that determine when a promise can claim a payment and when that claim takes priority.

    Attributes:
        grace_days: days a matter stays eligible after its arrangement ends.
        window_days: days after a promise during which a payment can match it.
        min_paid_share: minimum fraction of the promised amount that a payment must cover.
        increase_ratio: minimum multiple of the matter's payment baseline required for an increase.
        increase_margin: minimum amount above that baseline, also required for an increase.
        balance_cap_days: credit age in days after which the commissionable amount is capped at the balance.
    """

    grace_days: int = 14
    window_days: int = 30
    min_paid_share: Decimal = Decimal("0.8")
    increase_ratio: Decimal = Decimal("1.2")
    increase_margin: Decimal = Decimal("200")
    balance_cap_days: int = 30

    @property
    def window(self) -> timedelta:
        return timedelta(days=self.window_days)


@dataclass(frozen=True)
class CommissionPolicy:
    """Parameters for calculating an agent's commission from a client's base rate.

    Attributes:
        activation_multiplier: bonus multiplier for a matter's first payment.
        debit_order_multiplier: bonus multiplier for a payment promised by debit order.
        max_commission: commission cap per payment.
        stacking: how the two bonuses combine, either "multiply" or "add".
    """

    activation_multiplier: Decimal = Decimal("1.5")
    debit_order_multiplier: Decimal = Decimal("1.5")
    max_commission: Decimal = Decimal("2000")
    stacking: str = "multiply"


STANDARD_OWNERSHIP = OwnershipPolicy()
STANDARD_COMMISSION = CommissionPolicy()
