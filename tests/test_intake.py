"""Tests for feed ingestion and rulebook installation."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimtally.jobs.intake.feeds import (
    load_payments,
    load_promises,
    log_failed_batches,
)
from claimtally.jobs.intake.rulebook import (
    install_rulebook,
    register_unmapped_methods,
    vet_rulebook,
)
from claimtally.jobs.ownership.assignment import assign_ownership, retry_failed_promises
from claimtally.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    length_checks,
)
from claimtally.plans.commission.factors import first_payment_flag
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.parquet import SchemaMismatch
from claimtally.sources.schemas import (
    ERROR_LOG,
    FAILED_PROMISES,
    METHOD_CATEGORIES,
    METHOD_MAPPINGS,
    OWNERSHIP,
    PAYMENTS,
    PROMISES,
    SCORING_RULES,
    TRACED_ERROR_LOG,
)
from claimtally.sources.state import open_tables
from tests.compare import index_by_key, collect_sorted_values
from tests.tables import (
    RULEBOOK,
    arrangement,
    as_arrow,
    category,
    append_file,
    error,
    mapping,
    payment,
    promise,
    rule,
    write_tables,
)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda table: table.drop_columns("amount"),
            "amount should be decimal.* but is missing",
        ),
        (lambda table: table.set_column(4, "amount", pa.array([1.5])), "but is double"),
    ],
)
def test_rejects_feed_with_missing_or_mistyped_column(
    spark, tmp_path, damage, complaint
):
    pq.write_table(
        damage(as_arrow(PAYMENTS, [payment(1, 1)])), tmp_path / "payments.parquet"
    )
    with pytest.raises(SchemaMismatch, match=complaint):
        load_payments(spark, str(tmp_path))


def test_appends_late_payments_to_date_partition_without_duplicates(
    spark, tmp_path, state_dir
):
    append_file(tmp_path, PAYMENTS, [payment(1, 1), payment(2, None)])
    load_payments(spark, str(tmp_path), state_dir)
    append_file(tmp_path, PAYMENTS, [payment(3, 1, loaded_ts="2024-04-01")])

    totals = index_by_key(load_payments(spark, str(tmp_path), state_dir), "status")
    assert totals["accepted"][:5] == (date(2024, 3, 5), "accepted", 2, Decimal(200), 1)
    assert totals["no_matter"].n_payments == 1
    assert len(list(Path(state_dir).glob("payments/*/payment_date=2024-03-05"))) == 2
    assert set(index_by_key(first_payment_flag(spark, state_dir), "payment_id")) == {
        1,
        2,
        3,
    }


@pytest.mark.parametrize(
    ("load", "table", "row", "column"),
    [
        (load_payments, PAYMENTS, payment, "amount"),
        (load_promises, PROMISES, promise, "monthly_amount"),
    ],
)
def test_valid_file_does_not_mask_missing_column_in_another_file(
    spark, tmp_path, state_dir, load, table, row, column
):
    append_file(tmp_path, table, [row(1, 1)])
    invalid_file = append_file(tmp_path, table, [])
    pq.write_table(as_arrow(table, [row(2, 1)]).drop_columns(column), invalid_file)
    with pytest.raises(
        SchemaMismatch,
        match=f"{invalid_file.name}: {column} should be .* but is missing",
    ):
        load(spark, str(tmp_path), state_dir)
    assert (
        open_tables(spark, state_dir).read(TRACED_ERROR_LOG).first().error_stage
        == f"verify {table.name}"
    )

    pq.write_table(as_arrow(table, [row(2, 1)]), invalid_file)
    load(spark, str(tmp_path), state_dir)
    assert open_tables(spark, state_dir).read(table).count() == 2


def test_corrected_payment_is_permanently_removed_from_quarantine(
    spark, tmp_path, state_dir
):
    append_file(tmp_path, PAYMENTS, [payment(1, 1, amount=None), payment(2, None)])
    load_payments(spark, str(tmp_path), state_dir)
    for amount in (100, None):
        append_file(tmp_path, PAYMENTS, [payment(1, 1, amount=amount)])
        totals_df = load_payments(spark, str(tmp_path), state_dir)
        assert collect_sorted_values(totals_df, "status n_payments") == [
            ("accepted", 1),
            ("no_matter", 1),
        ]


def test_load_promises_is_idempotent(spark, tmp_path, state_dir):
    append_file(
        tmp_path,
        PROMISES,
        [promise(1, 1), promise(1, 1), promise(2, 1, payment_method="  ")],
    )
    for _ in range(2):
        loaded_rows = sorted(load_promises(spark, str(tmp_path), state_dir).collect())
        assert [(row.n_copies, row.status) for row in loaded_rows] == [
            (2, "accepted"),
            (1, "no_method"),
        ]


def test_strict_intake_quarantines_failed_batch_and_loads_valid_batches(
    spark, tmp_path, state_dir
):
    promises = [
        promise(1, 1),
        promise(2, 1, user_id=None),
        promise(3, 1, loaded_ts="2024-03-03 02:00"),
    ]
    data_dir = write_tables(tmp_path, promises=promises, error_log=[error(10)])
    logged_errors = sorted(log_failed_batches(spark, data_dir, state_dir).collect())
    assert [(row.error_log_id, row.ptp_id) for row in logged_errors] == [
        (11, None),
        (12, 1),
        (13, 2),
    ]
    assert log_failed_batches(spark, data_dir, state_dir).isEmpty()

    tables = open_tables(spark, state_dir)
    assert set(index_by_key(tables.read(FAILED_PROMISES), "ptp_id")) == {1, 2}
    assert set(index_by_key(tables.read(PROMISES), "ptp_id")) == {3}
    assert tables.read(ERROR_LOG).count() == 4

    retry_failed_promises(spark, data_dir, state_dir)
    assert set(
        index_by_key(open_tables(spark, state_dir).read(PROMISES), "ptp_id")
    ) == {1, 2, 3}


@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        (
            {"scoring_rules": [rule(1, 1, 10), rule(1, 3, 20)]},
            "duplicate_key on rule_id",
        ),
        ({"scoring_rules": [rule(1, 1, 10, is_active=None)]}, "not_null on is_active"),
        ({"method_mappings": [mapping("Card", None)]}, "not_null on category_id"),
        (
            {"method_categories": [category(1, "x" * 51, 1)]},
            "max_length on category_name",
        ),
        (
            {"scoring_rules": [rule(1, 1, 10, rule_name="x" * 101)]},
            "max_length on rule_name",
        ),
    ],
)
def test_rejects_invalid_rulebook_without_partial_writes(
    spark, tmp_path, state_dir, faulty, complaint
):
    with pytest.raises(ConstraintViolation, match=complaint):
        install_rulebook(spark, write_tables(tmp_path, **faulty), state_dir)
    assert not open_tables(spark, state_dir).stores(METHOD_CATEGORIES)


def test_rulebook_validation_allows_warnings_and_rejects_blocking_issues(
    spark, tmp_path, state_dir
):
    tables = {
        "method_categories": [category(1, "é" * 50 + "  ", 1)],
        "method_mappings": [mapping("Transfer", 1), mapping("Points", 9)],
        "scoring_rules": [
            rule(1, 1, 10, max_amount=100),
            rule(2, 1, 10, min_amount=100, max_amount=200),
            rule(3, 1, 10, min_amount="200.01"),
            rule(4, 1, 10, min_amount=500, max_amount=400),
            rule(5, 1, 10, is_active=False),
            rule(6, 9, 10),
        ],
        "promises": [
            *[promise(1, 1)] * 2,
            promise(2, 1, payment_method="TRANSFER ", is_settlement=True),
        ],
    }
    assert collect_sorted_values(
        vet_rulebook(spark, write_tables(tmp_path / "first", **tables), state_dir)
    ) == [
        ("method_mappings", "Points", "unknown_category", False, 0),
        ("scoring_rules", "1", "overlap", False, 1),
        ("scoring_rules", "2", "overlap", False, 1),
        ("scoring_rules", "4", "empty_band", False, 1),
        ("scoring_rules", "6", "unknown_category", False, 0),
    ]

    tables["method_categories"] = [category(1, "é" * 51, 1)]
    tables["method_mappings"] = [mapping("Transfer", 1), mapping("transfer ", 1)]
    issues_df = vet_rulebook(
        spark, write_tables(tmp_path / "second", **tables), state_dir
    )
    assert collect_sorted_values(
        issues_df.filter("is_blocking"), "row_key issue n_promises"
    ) == [
        ("1", "name_too_long", 2),
        ("Transfer", "same_name", 2),
        ("transfer ", "same_name", 2),
    ]
    installed_df = open_tables(spark, state_dir).read(METHOD_MAPPINGS)
    assert collect_sorted_values(installed_df, "payment_method") == [
        ("Points",),
        ("Transfer",),
    ]


def test_length_check_rejects_method_name_over_max_length(spark):
    mappings_df = spark.createDataFrame(
        as_arrow(METHOD_MAPPINGS, [mapping("é" * 100, 1), mapping("x" * 101, 1)])
    )
    with pytest.raises(
        ConstraintViolation, match=r"max_length on payment_method \(1\)"
    ):
        enforce_constraints(
            METHOD_MAPPINGS, mappings_df, length_checks(METHOD_MAPPINGS)
        )


def test_omitted_rulebook_columns_use_defaults(spark, tmp_path, state_dir):
    for table in (METHOD_CATEGORIES, SCORING_RULES):
        append_file(tmp_path, table, RULEBOOK[table.name])
    pq.write_table(
        pa.table({"payment_method": ["Card"], "category_id": [4]}),
        tmp_path / "method_mappings.parquet",
    )
    install_rulebook(spark, str(tmp_path), state_dir)

    tables = open_tables(spark, state_dir)
    assert tuple(tables.read(METHOD_MAPPINGS).first()) == (
        "Card",
        4,
        True,
        DEFAULT_RUN_TS,
    )
    assert tables.stores(OWNERSHIP) and tables.read(OWNERSHIP).isEmpty()


def test_starter_rulebook_assigns_ownership_and_reinstall_preserves_it(
    spark, tmp_path, state_dir
):
    data_dir = write_tables(
        tmp_path,
        promises=[
            promise(1, 1, payment_method="EFT"),
            promise(2, 1, payment_method="Persal", user_id=2),
        ],
        payments=[payment(1, 1)],
        arrangements=[arrangement(1)],
    )
    installed_rows = install_rulebook(
        spark, data_dir, state_dir, starter=True
    ).collect()
    assert len({row.payment_method for row in installed_rows}) == 21
    assert len({row.rule_id for row in installed_rows}) == 13

    (owner,) = assign_ownership(spark, data_dir, state_dir).collect()
    assert (owner.user_id, owner.rule_id, owner.rule_score) == (2, 10, 55)
    install_rulebook(spark, data_dir, state_dir)
    assert open_tables(spark, state_dir).read(OWNERSHIP).collect() == [owner]


def test_unmapped_methods_are_registered_once(spark, tmp_path, state_dir):
    raw_methods = ["CHEQUE ", "Cheque", "card", "", None, "x" * 101]
    promises = [
        promise(ptp_id, 1, payment_method=method)
        for ptp_id, method in enumerate(raw_methods)
    ]
    data_dir = write_tables(tmp_path, promises=promises)
    (new_mapping,) = (
        register_unmapped_methods(spark, data_dir, state_dir).filter("is_new").collect()
    )
    assert tuple(new_mapping) == ("cheque", 5, True, DEFAULT_RUN_TS, True)
    assert (
        register_unmapped_methods(spark, data_dir, state_dir).filter("is_new").isEmpty()
    )
