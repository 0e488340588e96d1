"""Validate raw feed records and label each as accepted or with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.functions.labels import first_matching_label
from claimtally.sources.schemas import MAX_METHOD_LENGTH, PROMISES

ACCEPTED = "accepted"


def screen_promises(promises: DataFrame) -> DataFrame:
    """Deduplicate promises, adding `n_copies` and `status` (the first failed check, or `ACCEPTED`)."""
    method_length = F.length(F.rtrim("payment_method"))
    rejection_conditions = {
        "no_matter": F.isnull("matter_id"),
        "no_time": F.isnull("ptp_ts"),
        "no_agent": F.isnull("user_id"),
        "no_amount": F.isnull("first_payment") & F.isnull("monthly_amount"),
        "no_method": F.isnull("payment_method") | (method_length == 0),
        "method_too_long": method_length > MAX_METHOD_LENGTH,
        "no_settlement_flag": F.isnull("is_settlement"),
    }
    return (
        promises.groupBy(PROMISES.columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumn(
            "status", first_matching_label(rejection_conditions, otherwise=ACCEPTED)
        )
    )


def screen_payments(payments: DataFrame) -> DataFrame:
    """Add `payment_date` and `status` (the first failed null check, or `ACCEPTED`)."""
    rejection_conditions = {
        "no_time": F.isnull("payment_ts"),
        "no_amount": F.isnull("amount"),
        "no_matter": F.isnull("matter_id"),
        "no_client": F.isnull("client_id"),
    }
    return payments.withColumns(
        {
            "payment_date": F.to_date("payment_ts"),
            "status": first_matching_label(rejection_conditions, otherwise=ACCEPTED),
        }
    )
