"""Jobs that validate and install the rulebook and extend its payment method mappings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.labels import is_true
from claimtally.functions.text import normalize_method
from claimtally.jobs.runs import job_run
from claimtally.operators.constraints import (
    enforce_constraints,
    identity_checks,
    length_checks,
    with_defaults,
)
from claimtally.operators.vetting import find_rulebook_issues
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.parquet import empty_table, read_with_schema_check, table_path
from claimtally.sources.schemas import (
    MAX_METHOD_LENGTH,
    METHOD_CATEGORIES,
    METHOD_MAPPINGS,
    OWNERSHIP,
    PROMISES,
    SCORING_RULES,
    TRACED_ERROR_LOG,
    TRACED_HISTORY,
    Table,
)
from claimtally.sources.scratch import materialize
from claimtally.sources.starter_rulebook import build_starter_rulebook
from claimtally.sources.state import StateFolder, Transaction
from claimtally.steps import step


def install_rulebook(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    starter: bool = False,
) -> DataFrame:
    """Validate and store the rulebook, and create any missing state tables.

    Reads the rulebook from `data_dir`, or uses the built-in one if `starter` is set. Duplicate keys, missing
    values and names over the length limit are rejected. Reinstalling overwrites only the rulebook tables.
    Returns each installed payment method with its category's rules.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "install_rulebook", run_ts) as update:
        rulebook = (
            build_starter_rulebook(spark)
            if starter
            else _read_input_rulebook(spark, data_dir)
        )
        _write_rulebook(update, _apply_rulebook_defaults(rulebook, run_ts))

    can_score = F.col("category_name").isNotNull() & is_true("is_active")
    return (
        update.read(METHOD_MAPPINGS)
        .select("payment_method", "category_id")
        .join(update.read(METHOD_CATEGORIES), "category_id", "left")
        .join(update.read(SCORING_RULES), "category_id", "left")
        .select(
            "payment_method",
            "rule_id",
            *METHOD_CATEGORIES.columns,
            "min_amount",
            "max_amount",
            "is_settlement",
            "rule_score",
            can_score.alias("can_score"),
        )
    )


def vet_rulebook(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Return validation issues for the rulebook in `data_dir`, and install it if none are blocking.

    Names over the length limit and duplicate mapping names are blocking. Unknown categories, empty amount
    bands and overlapping rules are warnings. `n_promises` counts the promises that the flagged row applies to.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "vet_rulebook", run_ts) as update:
        rulebook = _apply_rulebook_defaults(
            _read_input_rulebook(spark, data_dir), run_ts
        )
        issues = materialize(find_rulebook_issues(rulebook, update.read(PROMISES)))
        if issues.filter("is_blocking").isEmpty():
            _write_rulebook(update, rulebook)
    return issues


@step("install")
def _write_rulebook(update: Transaction, rulebook: dict[Table, DataFrame]) -> None:
    for table, df in rulebook.items():
        update.replace(
            table,
            enforce_constraints(
                table, df, identity_checks(table) + length_checks(table)
            ),
        )
    for table in (OWNERSHIP, TRACED_HISTORY, TRACED_ERROR_LOG):
        if not update.stores(table):
            update.append(table, empty_table(update.spark, table))


def _apply_rulebook_defaults(
    rulebook: dict[Table, DataFrame], run_ts: datetime
) -> dict[Table, DataFrame]:
    return {table: with_defaults(table, df, run_ts) for table, df in rulebook.items()}


def _read_input_rulebook(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    return {
        table: read_with_schema_check(
            spark,
            table,
            table_path(data_dir, table),
            may_lack=[
                field.name for field in table.fields if field.default is not None
            ],
        )
        for table in (METHOD_CATEGORIES, METHOD_MAPPINGS, SCORING_RULES)
    }


def register_unmapped_methods(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Assign unmapped payment methods found in promises to the least preferred category.

    Returns the full updated mapping table, with `is_new` flagging the rows added by this run.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "register_unmapped_methods", run_ts) as update:
        existing = update.read(METHOD_MAPPINGS)
        fallback_category = update.read(METHOD_CATEGORIES).agg(
            F.max_by("category_id", F.struct("priority", "category_id"))
        )
        normalized_method = normalize_method("payment_method").alias("payment_method")
        new_rows = (
            update.read(PROMISES)
            .select(normalized_method)
            .distinct()
            .filter(F.length("payment_method").between(1, MAX_METHOD_LENGTH))
            .join(existing.select(normalized_method), "payment_method", "left_anti")
            .withColumn("category_id", fallback_category.scalar())
            .filter(F.col("category_id").isNotNull())
        )
        new_rows = materialize(with_defaults(METHOD_MAPPINGS, new_rows, run_ts))
        merged = existing.unionByName(
            enforce_constraints(
                METHOD_MAPPINGS, new_rows, length_checks(METHOD_MAPPINGS)
            )
        )
        update.replace(
            METHOD_MAPPINGS,
            enforce_constraints(
                METHOD_MAPPINGS, merged, identity_checks(METHOD_MAPPINGS)
            ),
        )

    existing_methods = existing.select("payment_method", F.lit(False).alias("is_new"))
    mappings = update.read(METHOD_MAPPINGS).join(
        existing_methods, "payment_method", "left"
    )
    return mappings.fillna(True, ["is_new"])
