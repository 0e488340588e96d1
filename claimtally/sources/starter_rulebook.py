"""Seed rulebook for new installations: South African payment methods, with amounts in rand."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimtally.sources.schemas import (
    METHOD_CATEGORIES,
    METHOD_MAPPINGS,
    SCORING_RULES,
    Table,
)

# Payment methods by category, ordered from the most to the least preferred category.
_METHODS = {
    "DebiCheck": ["DebiCheck Realtime Delayed", "DebiCheck Batched"],
    "NAEDO/Bank Debit Order": [
        "Bank Integrated Debit Order",
        "Debit Order",
        "Manual Debit Order",
        "Persal",
    ],
    "Electronic Payment": [
        "EFT",
        "MasterPass",
        "EasyPay",
        "Pay@",
        "Zapper",
        "OZOW",
        "Instant Link",
        "Direct Deposit",
    ],
    "Card Payment": ["Debit Card", "Credit Card", "Card", "Recurring card Payment"],
    "Other": ["RMS", "Eduloan", "Ziyabuya"],
}
_DEBIT_ORDERS = {"DebiCheck", "NAEDO/Bank Debit Order"}
_IMMEDIATE_CREDIT = {"Electronic Payment"}

# Scoring rules as (rule_name, category_id, min_amount, max_amount, is_settlement, rule_score).
_RULES = [
    ("DebiCheck Settlement", 1, None, None, True, 100),
    ("NAEDO Settlement", 2, None, None, True, 95),
    ("Electronic Settlement", 3, None, None, True, 90),
    ("Card Settlement", 4, None, None, True, 85),
    ("DebiCheck Above R150", 1, Decimal("150"), None, False, 80),
    ("NAEDO Above R150", 2, Decimal("150"), None, False, 75),
    ("Electronic Above R150", 3, Decimal("150"), None, False, 70),
    ("Card Above R150", 4, Decimal("150"), None, False, 65),
    ("DebiCheck Below R150", 1, Decimal("0"), Decimal("149.99"), False, 60),
    ("NAEDO Below R150", 2, Decimal("0"), Decimal("149.99"), False, 55),
    ("Electronic Below R150", 3, Decimal("0"), Decimal("149.99"), False, 50),
    ("Card Below R150", 4, Decimal("0"), Decimal("149.99"), False, 45),
    ("Other Methods", 5, None, None, False, 40),
]


def build_starter_rulebook(spark: SparkSession) -> dict[Table, DataFrame]:
    """Build the three rulebook tables, omitting the columns that are filled with defaults on install."""
    ranked_categories = list(enumerate(_METHODS, start=1))
    categories = [
        (rank, name, name in _DEBIT_ORDERS, rank, name in _IMMEDIATE_CREDIT)
        for rank, name in ranked_categories
    ]
    mappings = [
        (method, rank) for rank, name in ranked_categories for method in _METHODS[name]
    ]
    rules = [(rule_id, *rule) for rule_id, rule in enumerate(_RULES, start=1)]
    return {
        METHOD_CATEGORIES: spark.createDataFrame(categories, METHOD_CATEGORIES.schema),
        METHOD_MAPPINGS: spark.createDataFrame(mappings, METHOD_MAPPINGS.schema[:2]),
        SCORING_RULES: spark.createDataFrame(rules, SCORING_RULES.schema[:7]),
    }
