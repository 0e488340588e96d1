"""Validate a rulebook and count the promises affected by each issue."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.functions.labels import explode_matching_labels, is_true
from claimtally.functions.money import AMOUNT_UPPER_BOUND
from claimtally.functions.text import normalize_method
from claimtally.operators.rulebook import PaymentMethods
from claimtally.sources.schemas import (
    METHOD_CATEGORIES,
    METHOD_MAPPINGS,
    SCORING_RULES,
    Table,
)
from claimtally.sources.scratch import materialize

BLOCKING_ISSUES = ("name_too_long", "same_name")


def find_rulebook_issues(
    rulebook: Mapping[Table, DataFrame], promises: DataFrame
) -> DataFrame:
    """Return one row per `issue` for each category, mapping or rule, including inactive ones."""
    categories, mappings, rules = map(
        rulebook.get, (METHOD_CATEGORIES, METHOD_MAPPINGS, SCORING_RULES)
    )
    method_key = normalize_method("payment_method")
    n_promises = F.sum("n_promises").alias("n_promises")
    usage = materialize(
        promises.groupBy(method_key.alias("method_key"), "is_settlement").agg(
            F.count_distinct("ptp_id").alias("n_promises")
        )
    )
    category_usage = usage.join(
        PaymentMethods(mappings, categories).by_name, "method_key"
    )
    known_categories = categories.select("category_id", F.lit(True).alias("is_known"))
    reference_checks = {"unknown_category": F.isnull("is_known")}

    def with_usage(df: DataFrame, usage_df: DataFrame, *keys: str) -> DataFrame:
        counts = usage_df.groupBy(*keys).agg(n_promises)
        return df.join(known_categories, "category_id", "left").join(
            counts, [*keys], "left"
        )

    method_key_count = F.count("*").over(Window.partitionBy(method_key))
    mappings = mappings.withColumns(
        {"method_key": method_key, "n_namesakes": method_key_count}
    )
    mapping_checks = reference_checks | {"same_name": F.col("n_namesakes") > 1}
    rule_checks = reference_checks | {
        "empty_band": F.col("low") > F.col("high"),
        "overlap": F.col("overlaps"),
    }
    rules = with_usage(
        _with_overlap_flag(rules), category_usage, "category_id", "is_settlement"
    )
    return (
        _build_issue_rows(
            METHOD_CATEGORIES, with_usage(categories, category_usage, "category_id"), {}
        )
        .union(
            _build_issue_rows(
                METHOD_MAPPINGS,
                with_usage(mappings, usage, "method_key"),
                mapping_checks,
            )
        )
        .union(_build_issue_rows(SCORING_RULES, rules, rule_checks))
    )


def _with_overlap_flag(rules: DataFrame) -> DataFrame:
    """Flag amount bands that overlap any earlier band or the next one, ordered by lower bound."""
    low = F.col("low")
    high = F.col("high")
    applies = F.col("applies")
    band_window = Window.partitionBy("category_id", "is_settlement", applies).orderBy(
        low, "rule_id"
    )
    overlaps_earlier = (
        F.max(high).over(band_window.rowsBetween(Window.unboundedPreceding, -1)) >= low
    )
    return (
        rules.withColumn("low", F.coalesce("min_amount", F.lit(-AMOUNT_UPPER_BOUND)))
        .withColumn("high", F.coalesce("max_amount", F.lit(AMOUNT_UPPER_BOUND)))
        .withColumn("applies", F.col("is_active") & (low <= high))
        .withColumn(
            "overlaps",
            applies
            & is_true(overlaps_earlier | (high >= F.lead(low).over(band_window))),
        )
    )


def _build_issue_rows(
    table: Table, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    (name_field,) = (field for field in table.fields if field.max_length)
    issue = explode_matching_labels(
        {
            "name_too_long": F.length(F.rtrim(name_field.name)) > name_field.max_length,
            **checks,
        }
    )
    return df.withColumn("issue", issue).select(
        F.lit(table.name).alias("table_name"),
        F.col(*table.key).cast("string").alias("row_key"),
        "issue",
        F.col("issue").isin(*BLOCKING_ISSUES).alias("is_blocking"),
        F.zeroifnull("n_promises").alias("n_promises"),
    )
