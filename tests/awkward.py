"""Synthetic tables that cover the edge cases the schemas allow.

Values are sampled from short lists so that ties, duplicates and boundary values are common. Most tables
are skewed, with a third of their rows on one key, and every nullable column contains nulls.
"""

import random
from datetime import datetime, timedelta

from tests import tables as make

_AMOUNTS = [
    "-100",
    "0",
    "79.99",
    "80",
    "80.15",
    "80.16",
    "100",
    "149.99",
    "150",
    "350",
    "699.99",
    "700",
]
_RARE_AMOUNTS = ["2400", "40000", "9999999999999999.99"]
_PROMISED = ["-50", "0", "100", "100.20", "187.50", "500", "875"]

# Valid method names mixed with deliberately misspelled and malformed ones.
_METHODS = [
    *[
        "Transfer",
        "transfer  ",
        "TRANSFER",
        "Mandate",
        "mandate ",
        "Card",
        "Voucher",
        "CAFÉ LINK",
    ]
    * 3,
    *[
        "Both",
        "Points",
        " Card",
        "Card\t",
        "Card\u00a0",
        "Cafe\u0301 Link",
        "Tranfser",
        "",
        "  ",
        "x" * 101,
    ],
]

# Boundary dates: gaps at or near 30 days, a DST transition, the run timestamp and the year end.
_DAYS = [
    *[
        "1969-12-31",
        "2024-02-09",
        "2024-03-10",
        "2024-03-11",
        "2024-04-09",
        "2024-09-30",
        "2024-10-01",
    ],
    *[
        "2024-11-01",
        "2024-12-01",
        "2024-12-02",
        "2024-12-18",
        "2024-12-31",
        "2025-01-01",
        "2025-01-17",
    ],
]
_TIMES_OF_DAY = ["00:00", "02:30", "07:30", "07:30:00.000001"]

_MESSAGES = [
    "Row 12 of 345",
    "Row 6 of 7\nat line 8",
    "\n",
    "Row \u0661\r\n",
    "y" * 4001,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick(values, null_rate=0.0):
        return None if rng.random() < null_rate else rng.choice(values)

    def skewed_key(count, null_rate=0.0):
        return 1 if rng.random() < 1 / 3 else pick(range(1, count + 1), null_rate)

    def random_ts(null_rate=0.0):
        return pick([f"{pick(_DAYS)} {pick(_TIMES_OF_DAY)}"], null_rate)

    def sample_ids(count):
        return rng.sample(range(-5, count + 20), count)

    # Matter 1 is a hot key in both tables, matter 2 only in payments and matter 3 only in promises.
    payments = [
        make.payment(
            payment_id,
            2 if rng.random() < 0.15 else skewed_key(40, 0.1),
            client_id=skewed_key(6, 0.05),
            payment_ts=random_ts(0.03),
            amount=pick(_AMOUNTS * 8 + _RARE_AMOUNTS, 0.03),
            owner_user_id=skewed_key(14, 0.4),
            commissionable_amount=pick(_AMOUNTS + _RARE_AMOUNTS, 0.1),
            loaded_ts=random_ts(),
        )
        for payment_id in sample_ids(500)
    ]
    tied_payment = make.payment(
        0, 2, client_id=None, owner_user_id=1, payment_ts="1969-12-31"
    )
    payments += [
        tied_payment | {"payment_id": 1000 + i, "loaded_ts": random_ts()}
        for i in range(40)
    ]

    batch_timestamps = [datetime(2024, 12, day, 2) for day in range(1, 10)]
    promises = [
        make.promise(
            ptp_id,
            3 if rng.random() < 0.2 else skewed_key(40, 0.05),
            ptp_ts=random_ts(0.03),
            payment_method=pick(_METHODS, 0.03),
            first_payment=pick(_PROMISED, 0.2),
            monthly_amount=pick(_PROMISED, 0.5),
            is_settlement=pick([False] * 9 + [True], 0.04),
            user_id=skewed_key(5, 0.3 if batch_ts in batch_timestamps[:2] else 0),
            loaded_ts=batch_ts,
        )
        for ptp_id in sample_ids(300)
        for batch_ts in [pick(batch_timestamps)]
    ]
    promises += rng.choices(promises, k=30) + promises[:1] * 30
    rng.shuffle(promises)

    ownership = [
        make.ownership_row(
            ownership_id,
            skewed_key(530),
            matter_id=skewed_key(40),
            ptp_id=pick(range(330)),
            user_id=skewed_key(5),
            rule_id=pick([3, 3, 5, 7, 7, 11, 11, 404]),
            ownership_ts=random_ts(),
            payment_amount=pick(_AMOUNTS),
            payment_method=pick(_METHODS),
            is_settlement=pick([False, False, True]),
            rule_score=pick([40, 50, 70, 90, 95]),
            process_version=pick([1, 1, 2, 3]),
            is_active=pick([True, True, False]),
        )
        for ownership_id in [1, *(base_id + 10 for base_id in sample_ids(450))]
    ]
    history = [
        make.history_row(
            history_id,
            skewed_key(200),
            action_type=pick(["INSERT", "UPDATE", "insert"]),
            previous_user_id=pick(user_group, 0.2),
            new_user_id=pick(user_group),
            previous_rule_score=pick([50, 70], 0.1),
            new_rule_score=pick([50, 70]),
            modified_ts=random_ts(),
        )
        for history_id in sample_ids(450)
        for user_group in [
            pick([[1, 1, 2], [2, 3], [3, 9], [4, 5], [6, 7, 8, 10, 11, 12]])
        ]
    ]
    error_start_ts = datetime(2024, 3, 9, 20)
    errors = [
        make.error(
            error_log_id,
            error_ts=error_start_ts
            + timedelta(minutes=15 * pick(range(90)), microseconds=pick([0, 1])),
            ptp_id=skewed_key(330, 0.3),
            payment_method=pick(_METHODS, 0.3),
            error_message=pick(_MESSAGES, 0.1),
            error_procedure=pick(["nightly", "nightly", "Nightly", ""], 0.2),
        )
        for error_log_id in sample_ids(150)
    ]
    rates = [
        make.rate(
            skewed_key(5),
            pick(["0", "0.0525", "0.1", "0.2875"], 0.1),
            pick(_DAYS, 0.1),
            pick(_DAYS, 0.1),
        )
        for _ in range(36)
    ]
    return {
        "payments": payments,
        "promises": promises,
        "matters": [
            make.matter(matter_id, pick(_AMOUNTS, 0.1)) for matter_id in range(1, 37)
        ],
        "arrangements": [
            *(
                make.arrangement(
                    skewed_key(40), pick([True, False], 0.2), random_ts(0.2)
                )
                for _ in range(110)
            ),
            *(make.arrangement(matter_id) for matter_id in (2, 3)),
        ],
        "ownership": ownership,
        "ownership_history": history,
        "error_log": errors,
        "rates": [*rates, *rates[:5], make.rate(2, "0.07", "2024-12-02", "9999-12-31")],
        "method_mappings": [
            *make.RULEBOOK["method_mappings"],
            make.mapping("Both", 1),
            make.mapping("both ", 4),
        ],
        "scoring_rules": [
            *make.RULEBOOK["scoring_rules"],
            make.rule(
                20,
                3,
                70,
                min_amount=100,
                max_amount=350,
                start_ts="2024-10-01",
                end_ts="2024-12-02",
            ),
            make.rule(21, 77, 10),
        ],
        "commission_rules": [
            make.rule_set(1, "1.25", "1.40", 50, "multiply"),
            make.rule_set(2, "999.99", "0", 10**6, "Add"),
            make.rule_set(3, "1.60", "1.35", "36.75", "add"),
        ],
    }
