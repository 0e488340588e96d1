"""Helpers for building small input directories of synthetic test data.

With default values, a promise and a payment on the same matter form a claim under rule 11.
"""

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from claimtally.sources.schemas import INPUT_TABLES, Table

_STRING_PARSERS = {
    DecimalType: Decimal,
    TimestampNTZType: datetime.fromisoformat,
    DateType: date.fromisoformat,
}


def promise(ptp_id, matter_id, **changes):
    return {
        "ptp_id": ptp_id,
        "matter_id": matter_id,
        "ptp_ts": "2024-03-01 10:00",
        "payment_method": "Transfer",
        "first_payment": 100,
        "monthly_amount": None,
        "is_settlement": False,
        "user_id": 1,
        "loaded_ts": "2024-03-02 02:00",
    } | changes


def payment(payment_id, matter_id, **changes):
    return {
        "payment_id": payment_id,
        "matter_id": matter_id,
        "client_id": 1,
        "payment_ts": "2024-03-05 12:00",
        "amount": 100,
        "owner_user_id": None,
        "commissionable_amount": None,
        "loaded_ts": "2024-03-06 01:00",
    } | changes


def matter(matter_id, current_balance=10_000):
    return {"matter_id": matter_id, "current_balance": current_balance}


def arrangement(matter_id, is_active=True, end_ts=None):
    return {"matter_id": matter_id, "is_active": is_active, "end_ts": end_ts}


def ownership_row(ownership_id, payment_id, **changes):
    return {
        "ownership_id": ownership_id,
        "payment_id": payment_id,
        "matter_id": payment_id,
        "ptp_id": 0,
        "user_id": 1,
        "rule_id": 11,
        "ownership_ts": "2024-03-05 12:00",
        "payment_amount": 100,
        "payment_method": "Transfer",
        "is_settlement": False,
        "rule_score": 50,
        "process_version": 1,
        "is_active": True,
    } | changes


def history_row(history_id, ownership_id, **changes):
    return {
        "history_id": history_id,
        "ownership_id": ownership_id,
        "action_type": "INSERT",
        "previous_user_id": None,
        "new_user_id": 1,
        "previous_rule_score": None,
        "new_rule_score": 50,
        "reason": "Entered by hand",
        "modified_by": 1,
        "modified_ts": "2024-03-06 02:00",
    } | changes


def error(error_log_id, **changes):
    return {"error_log_id": error_log_id, "error_ts": "2024-03-02 02:00"} | changes


def rate(client_id, value="0.1", from_date="2024-01-01", to_date="2024-12-31"):
    return {
        "client_id": client_id,
        "from_date": from_date,
        "to_date": to_date,
        "rate": value,
    }


def category(category_id, name, priority, is_debit_order=False, immediate_credit=False):
    return {
        "category_id": category_id,
        "category_name": name,
        "is_debit_order": is_debit_order,
        "priority": priority,
        "immediate_credit": immediate_credit,
    }


def mapping(payment_method, category_id, is_active=True):
    return {
        "payment_method": payment_method,
        "category_id": category_id,
        "is_active": is_active,
        "modified_ts": "2023-01-01",
    }


def rule(rule_id, category_id, score, **changes):
    return {
        "rule_id": rule_id,
        "rule_name": f"Rule {rule_id}",
        "category_id": category_id,
        "min_amount": None,
        "max_amount": None,
        "is_settlement": False,
        "rule_score": score,
        "start_ts": "2023-01-01",
        "end_ts": None,
        "is_active": True,
    } | changes


def rule_set(
    rule_set_id, activation_multiplier, debit_order_multiplier, max_commission, stacking
):
    return {
        "rule_set_id": rule_set_id,
        "activation_multiplier": activation_multiplier,
        "debit_order_multiplier": debit_order_multiplier,
        "max_commission": max_commission,
        "stacking": stacking,
    }


RULEBOOK = {
    "method_categories": [
        category(1, "Mandate", 1, is_debit_order=True),
        category(3, "Electronic", 3, immediate_credit=True),
        category(4, "Card", 4),
        category(5, "Other", 5),
    ],
    "method_mappings": [
        mapping("Mandate", 1),
        mapping("Transfer", 3),
        mapping("Café Link", 3, is_active=False),
        mapping("Card", 4),
        mapping("Voucher", 5),
        mapping("Points", 99),
    ],
    "scoring_rules": [
        rule(3, 3, 90, is_settlement=True),
        rule(5, 1, 80, min_amount=150),
        rule(7, 3, 70, min_amount=150),
        rule(8, 4, 65, min_amount=150),
        rule(11, 3, 50, min_amount=0, max_amount="149.99"),
        rule(12, 4, 50, min_amount=0, max_amount="149.99"),
        rule(13, 5, 40, end_ts="2023-06-01"),
        rule(14, 5, 99, is_active=False),
    ],
}


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables. Omitted tables default to their RULEBOOK rows, if any, or are left empty."""
    for table in INPUT_TABLES:
        append_file(folder, table, (RULEBOOK | rows_by_table).get(table.name, []))
    return str(folder)


def append_file(folder: Path | str, table: Table, rows: list[dict]) -> Path:
    """Write the rows to a new Parquet file in the table's directory."""
    path = Path(folder) / f"{table.name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), path)
    return path


def as_arrow(table: Table, rows: list[dict]) -> pa.Table:
    def cast_value(field, value):
        parse = _STRING_PARSERS.get(type(field.type))
        return value if value is None or parse is None else parse(str(value))

    records = [
        {field.name: cast_value(field, row.get(field.name)) for field in table.fields}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))
