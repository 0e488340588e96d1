"""Data quality checks for issues in the stored tables that would distort ownership or commission."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.labels import explode_matching_labels
from claimtally.functions.text import message_pattern
from claimtally.operators.constraints import (
    count_orphans,
    count_violations,
    unique_key_check,
    length_checks,
    max_length,
    not_null,
)
from claimtally.operators.ownership import get_latest_ownership
from claimtally.operators.skew import group_sizes
from claimtally.plans.inputs import stamped_payments
from claimtally.sources.schemas import (
    ARRANGEMENTS,
    ERROR_LOG,
    MATTERS,
    MAX_MESSAGE_LENGTH,
    MAX_METHOD_LENGTH,
    METHOD_CATEGORIES,
    METHOD_MAPPINGS,
    OWNERSHIP,
    OWNERSHIP_HISTORY,
    PAYMENTS,
    PROMISES,
    RATES,
    SCORING_RULES,
)
from claimtally.sources.state import open_tables

# Jobs log payment methods untruncated, but a database copy of the error log is limited to this length.
_LOGGED_METHOD_LENGTH = 50

# (key column, parent table, child tables)
_FOREIGN_KEYS = (
    ("matter_id", MATTERS, (PROMISES, PAYMENTS, ARRANGEMENTS)),
    ("client_id", RATES, (PAYMENTS,)),
    ("payment_id", PAYMENTS, (OWNERSHIP,)),
    ("ptp_id", PROMISES, (OWNERSHIP, ERROR_LOG)),
    ("rule_id", SCORING_RULES, (OWNERSHIP,)),
    ("ownership_id", OWNERSHIP, (OWNERSHIP_HISTORY,)),
    ("category_id", METHOD_CATEGORIES, (METHOD_MAPPINGS, SCORING_RULES)),
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique key, not-null and max length violations in a single pass over each table."""
    checks = {
        PROMISES: [
            unique_key_check("ptp_id"),
            *map(not_null, ["matter_id", "ptp_ts", "user_id"]),
            max_length("payment_method", MAX_METHOD_LENGTH),
        ],
        PAYMENTS: [
            unique_key_check("payment_id"),
            *map(not_null, ["matter_id", "client_id", "payment_ts", "amount"]),
        ],
        MATTERS: [unique_key_check("matter_id")],
        ARRANGEMENTS: [not_null("is_active")],
        RATES: [not_null("rate")],
        OWNERSHIP: [
            unique_key_check("ownership_id"),
            unique_key_check("payment_id"),
            *length_checks(OWNERSHIP),
        ],
        OWNERSHIP_HISTORY: [
            unique_key_check("history_id"),
            *length_checks(OWNERSHIP_HISTORY),
        ],
        ERROR_LOG: [
            unique_key_check("error_log_id"),
            max_length("payment_method", _LOGGED_METHOD_LENGTH),
            max_length("error_message", MAX_MESSAGE_LENGTH),
        ],
    }
    tables = open_tables(spark, data_dir)
    counts = [
        count_violations(tables.read(table), table.name, checks[table])
        for table in checks
    ]
    return reduce(DataFrame.unionByName, counts)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows that reference a missing matter, payment, promise, rule, rate or category."""
    tables = open_tables(spark, data_dir)
    counts = [
        count_orphans(
            column,
            parent.name,
            tables.read(parent),
            {child.name: tables.read(child) for child in children},
        )
        for column, parent, children in _FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, counts)


def reconcile_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mismatch between a payment's owner stamp and its ownership records."""
    tables = open_tables(spark, data_dir)
    latest_ownership = get_latest_ownership(
        tables.read(OWNERSHIP), "ownership_id", "user_id", "payment_amount", "matter_id"
    ).withColumnRenamed("matter_id", "credited_matter_id")
    payments = stamped_payments(tables).withColumn("is_known", F.lit(True))

    is_matched = F.col("is_known") & F.col("ownership_id").isNotNull()
    issues = {
        "unknown_payment": F.isnull("is_known"),
        "several_rows": F.col("n_ownership_rows") > 1,
        "stamp_without_ownership": F.col("owner_user_id").isNotNull()
        & F.isnull("ownership_id"),
        "not_stamped": is_matched & F.isnull("owner_user_id"),
        "owner_differs": F.col("owner_user_id") != F.col("user_id"),
        "amount_differs": is_matched & ~F.equal_null("amount", "payment_amount"),
        "matter_differs": is_matched & ~F.equal_null("matter_id", "credited_matter_id"),
    }
    return payments.join(latest_ownership, "payment_id", "full").select(
        "payment_id",
        explode_matching_labels(issues).alias("issue"),
        "ownership_id",
        "user_id",
        "owner_user_id",
    )


def double_posted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments (same matter, client, time and amount) that could earn commission twice.

    The payment loaded first is the original. `stamped_twice` flags duplicates that do earn twice.
    """
    keys = ["matter_id", "payment_ts", "amount", "client"]
    payments = (
        stamped_payments(open_tables(spark, data_dir)).dropna(
            subset=["matter_id", "payment_ts", "amount"]
        )
        # Wrap client_id in a struct to make the join null-safe.
        .withColumn("client", F.struct("client_id"))
    )
    duplicate_groups = (
        payments.groupBy(*keys)
        .agg(
            F.min(F.struct("loaded_ts", "payment_id"))["payment_id"].alias(
                "original_payment_id"
            ),
            F.count("*").alias("n_postings"),
            F.count("owner_user_id").alias("n_stamped"),
        )
        .filter(F.col("n_postings") > 1)
    )
    return (
        group_sizes(payments, *keys)
        .join(payments, duplicate_groups, spread_by="payment_id")
        .filter(F.col("payment_id") != F.col("original_payment_id"))
        .select(
            "payment_id",
            "original_payment_id",
            "matter_id",
            "amount",
            "owner_user_id",
            "n_postings",
            (F.col("owner_user_id").isNotNull() & (F.col("n_stamped") > 1)).alias(
                "stamped_twice"
            ),
        )
    )


def error_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged errors by job and by the pattern of the message's first line."""
    return (
        open_tables(spark, data_dir)
        .read(ERROR_LOG)
        .groupBy(
            "error_procedure", message_pattern("error_message").alias("message_pattern")
        )
        .agg(
            F.count("*").alias("n_errors"),
            F.count_if(F.isnull("ptp_id")).alias("n_run_level"),
            F.count_distinct("ptp_id").alias("n_promises"),
            F.count_distinct(F.to_date("error_ts")).alias("n_days"),
            F.min("error_ts").alias("first_ts"),
            F.max("error_ts").alias("last_ts"),
        )
    )
