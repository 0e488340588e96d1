"""Schemas of the tables the jobs read and write, with keys, required columns, max lengths and defaults."""

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from claimtally.functions.money import MONEY, MULTIPLIER, RATE

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Sentinel default that resolves to the timestamp of the run writing the row.
RUN_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition. `default` applies when a writer omits the column, not to explicit nulls."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    default: Any = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        key: the primary key columns, if any.
        partition_by: the date column the table is partitioned by on disk.
        is_ledger: whether the jobs write to this table incrementally. A ledger is seeded from the
            input directory, or starts empty if it has no input rows. Any other table is read from
            the input directory only until a job writes its own version.
        is_numbered: whether the key is a sequential id generated by the jobs.
        lookup: the lookup key used by small batches. Files are sorted by this column.
        quarantine: the name of the table that holds this table's rejected rows after a load.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    is_ledger: bool = False
    is_numbered: bool = False
    lookup: str | None = None
    quarantine: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def extended(self, *fields: Field, **overrides: Any) -> "Table":
        """Return a copy with extra columns, optional attribute overrides and no quarantine table."""
        return replace(self, fields=self.fields + fields, quarantine=None, **overrides)


MAX_CATEGORY_LENGTH = 50
MAX_METHOD_LENGTH = 100
MAX_RULE_LENGTH = 100
MAX_REASON_LENGTH = 255
MAX_MESSAGE_LENGTH = 4000
MAX_PROCEDURE_LENGTH = 128

PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", BIGINT, required=True),
        Field("matter_id", BIGINT),
        Field("client_id", BIGINT),
        Field("payment_ts", TIMESTAMP),
        Field("amount", MONEY),
        Field("owner_user_id", BIGINT),
        Field("commissionable_amount", MONEY),
        Field("loaded_ts", TIMESTAMP, required=True),
    ),
    key=("payment_id",),
    lookup="matter_id",
    quarantine="quarantined_payments",
)

# The feed may deliver a promise more than once; rows with the same ptp_id are exact duplicates.
PROMISES = Table(
    "promises",
    (
        Field("ptp_id", BIGINT, required=True),
        Field("matter_id", BIGINT),
        Field("ptp_ts", TIMESTAMP),
        Field("payment_method", STRING),
        Field("first_payment", MONEY),
        Field("monthly_amount", MONEY),
        Field("is_settlement", BOOLEAN),
        Field("user_id", BIGINT),
        Field("loaded_ts", TIMESTAMP, required=True),
    ),
    lookup="matter_id",
    quarantine="quarantined_promises",
)

MATTERS = Table(
    "matters",
    (Field("matter_id", BIGINT, required=True), Field("current_balance", MONEY)),
    key=("matter_id",),
)

ARRANGEMENTS = Table(
    "arrangements",
    (
        Field("matter_id", BIGINT, required=True),
        Field("is_active", BOOLEAN),
        Field("end_ts", TIMESTAMP),
    ),
)

RATES = Table(
    "rates",
    (
        Field("client_id", BIGINT, required=True),
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("rate", RATE),
    ),
)

METHOD_CATEGORIES = Table(
    "method_categories",
    (
        Field("category_id", BIGINT, required=True),
        Field("category_name", STRING, required=True, max_length=MAX_CATEGORY_LENGTH),
        Field("is_debit_order", BOOLEAN, required=True, default=False),
        Field("priority", INT, required=True),
        Field("immediate_credit", BOOLEAN, required=True, default=False),
    ),
    key=("category_id",),
)

METHOD_MAPPINGS = Table(
    "method_mappings",
    (
        Field("payment_method", STRING, required=True, max_length=MAX_METHOD_LENGTH),
        Field("category_id", BIGINT, required=True),
        Field("is_active", BOOLEAN, required=True, default=True),
        Field("modified_ts", TIMESTAMP, required=True, default=RUN_TIME),
    ),
    key=("payment_method",),
)

SCORING_RULES = Table(
    "scoring_rules",
    (
        Field("rule_id", BIGINT, required=True),
        Field("rule_name", STRING, required=True, max_length=MAX_RULE_LENGTH),
        Field("category_id", BIGINT, required=True),
        Field("min_amount", MONEY),
        Field("max_amount", MONEY),
        Field("is_settlement", BOOLEAN, required=True, default=False),
        Field("rule_score", INT, required=True),
        Field("start_ts", TIMESTAMP, required=True, default=RUN_TIME),
        Field("end_ts", TIMESTAMP),
        Field("is_active", BOOLEAN, required=True, default=True),
    ),
    key=("rule_id",),
)

COMMISSION_RULES = Table(
    "commission_rules",
    (
        Field("rule_set_id", BIGINT, required=True),
        Field("activation_multiplier", MULTIPLIER, required=True),
        Field("debit_order_multiplier", MULTIPLIER, required=True),
        Field("max_commission", MONEY, required=True),
        Field("stacking", STRING, required=True),
    ),
    key=("rule_set_id",),
)

OWNERSHIP = Table(
    "ownership",
    (
        Field("ownership_id", BIGINT, required=True),
        Field("payment_id", BIGINT, required=True),
        Field("matter_id", BIGINT, required=True),
        Field("ptp_id", BIGINT, required=True),
        Field("user_id", BIGINT, required=True),
        Field("rule_id", BIGINT, required=True),
        Field("ownership_ts", TIMESTAMP, required=True, default=RUN_TIME),
        Field("payment_amount", MONEY, required=True),
        Field("payment_method", STRING, required=True, max_length=MAX_METHOD_LENGTH),
        Field("is_settlement", BOOLEAN, required=True, default=False),
        Field("rule_score", INT, required=True),
        Field("process_version", INT, required=True, default=1),
        Field("is_active", BOOLEAN, required=True, default=True),
    ),
    key=("ownership_id",),
    is_ledger=True,
    is_numbered=True,
    lookup="payment_id",
)

OWNERSHIP_HISTORY = Table(
    "ownership_history",
    (
        Field("history_id", BIGINT, required=True),
        Field("ownership_id", BIGINT, required=True),
        Field("action_type", STRING, required=True),
        Field("previous_user_id", BIGINT),
        Field("new_user_id", BIGINT, required=True),
        Field("previous_rule_score", INT),
        Field("new_rule_score", INT, required=True),
        Field("reason", STRING, required=True, max_length=MAX_REASON_LENGTH),
        Field("modified_by", BIGINT, required=True),
        Field("modified_ts", TIMESTAMP, required=True, default=RUN_TIME),
    ),
    key=("history_id",),
    is_ledger=True,
    is_numbered=True,
)

# Ownership history as written by the jobs, with audit columns for the batch and the version it produced.
TRACED_HISTORY = OWNERSHIP_HISTORY.extended(
    Field("batch_ts", TIMESTAMP),
    Field("payment_id", BIGINT),
    Field("process_version", INT),
)

ERROR_LOG = Table(
    "error_log",
    (
        Field("error_log_id", BIGINT, required=True),
        Field("error_ts", TIMESTAMP, required=True, default=RUN_TIME),
        Field("ptp_id", BIGINT),
        Field("matter_id", BIGINT),
        Field("payment_method", STRING),
        Field("error_message", STRING, max_length=MAX_MESSAGE_LENGTH),
        Field("error_procedure", STRING, max_length=MAX_PROCEDURE_LENGTH),
        Field("error_condition", STRING),
        Field("sql_state", STRING),
    ),
    key=("error_log_id",),
    is_ledger=True,
    is_numbered=True,
)

# The error log as written by the jobs, with audit columns for the batch and the step that failed.
TRACED_ERROR_LOG = ERROR_LOG.extended(
    Field("batch_ts", TIMESTAMP), Field("error_stage", STRING)
)

# Payment columns set by ownership runs. They override the values in the payment feed, so a nightly
# run does not have to rewrite the largest table.
PAYMENT_STAMPS = Table(
    "payment_stamps",
    (
        Field("payment_id", BIGINT, required=True),
        Field("owner_user_id", BIGINT, required=True),
        Field("commissionable_amount", MONEY),
    ),
    key=("payment_id",),
    is_ledger=True,
    lookup="payment_id",
)

# A load splits a feed into accepted and quarantined tables. Reading PAYMENTS or PROMISES unions both.
ACCEPTED_PAYMENTS = PAYMENTS.extended(
    Field("status", STRING, required=True),
    Field("payment_date", DATE),
    partition_by="payment_date",
)
QUARANTINED_PAYMENTS = ACCEPTED_PAYMENTS.extended(
    name=PAYMENTS.quarantine, partition_by=None, is_ledger=True
)

ACCEPTED_PROMISES = PROMISES.extended(
    Field("n_copies", BIGINT, required=True),
    Field("status", STRING, required=True),
    key=("ptp_id",),
)
QUARANTINED_PROMISES = ACCEPTED_PROMISES.extended(
    name=PROMISES.quarantine, is_ledger=True
)

# The earliest loaded payment timestamp per matter, so that calculating one day's commission does not
# require scanning earlier days.
FIRST_PAYMENTS = Table(
    "first_payments",
    (Field("matter_id", BIGINT), Field("first_payment_ts", TIMESTAMP)),
    key=("matter_id",),
    is_ledger=True,
    lookup="matter_id",
)

# Promises from failed batches, retained until they are retried.
FAILED_PROMISES = PROMISES.extended(
    name="failed_promises", key=("ptp_id",), is_ledger=True
)

# Promises already merged by an ownership run, so that streams and retries do not reprocess them.
MERGED_PROMISES = Table(
    "merged_promises",
    (Field("ptp_id", BIGINT),),
    key=("ptp_id",),
    is_ledger=True,
    lookup="ptp_id",
)

COMMISSION_RESULTS = Table(
    "commission_results",
    (
        Field("payment_id", BIGINT, required=True),
        Field("user_id", BIGINT, required=True),
        Field("client_id", BIGINT),
        Field("payment_ts", TIMESTAMP, required=True),
        Field("payment_amount", MONEY),
        Field("commissionable_amount", MONEY),
        Field("base_rate", RATE),
        Field("is_first_payment", BOOLEAN, required=True),
        Field("is_debit_order", BOOLEAN, required=True),
        Field("activation_multiplier", MULTIPLIER),
        Field("debit_order_multiplier", MULTIPLIER),
        Field("final_rate", RATE),
        Field("commission", MONEY),
        Field("calculated_ts", TIMESTAMP, required=True, default=RUN_TIME),
        Field("cycle_date", DATE, required=True),
    ),
    key=("payment_id",),
    partition_by="cycle_date",
)

# Audit trail of commission calculations. Unlike the results table, it is append-only.
COMMISSION_CALCULATIONS = COMMISSION_RESULTS.extended(
    Field("round_no", INT, required=True),
    name="commission_calculations",
    key=("payment_id", "round_no"),
    is_ledger=True,
)

INPUT_TABLES = (
    PAYMENTS,
    PROMISES,
    MATTERS,
    ARRANGEMENTS,
    RATES,
    METHOD_CATEGORIES,
    METHOD_MAPPINGS,
    SCORING_RULES,
    COMMISSION_RULES,
    OWNERSHIP,
    OWNERSHIP_HISTORY,
    ERROR_LOG,
)
