"""Synthetic events covering the edge cases the schema allows.

Values have low cardinality, so keys and timestamps often collide. Every column except the ingestion
time has nulls. The data is skewed: one user, one session and one product each hold a third of the rows.
"""

import random
from datetime import timedelta

from shoptrail.schemas import EVENT_COLUMNS
from tests.support import parse_utc, make_event, make_raw_event

DAYS = "09-29 09-30 10-01 10-05 10-20 10-21 10-31 11-01 11-02 11-07 11-08 11-30 12-01".split()
MINUTES = [0, 30, 60, 91, 359, 360, 719, 720, 1409, 1439]
EVENT_TYPES = (
    ["view"] * 5
    + ["cart", "purchase"] * 3
    + ["remove_from_cart", "PURCHASE", " cart", ""]
)
CATEGORY_CODES = [
    "a",
    "a.b",
    "a.b.c.d.e",
    "a..c",
    ".b",
    "a.",
    "",
    "null",
    "B.b",
    "～.x",
    "\U0001f6d2.x",
]
BRANDS = ["acme", "Acme", " acme", "", "café", "café", 'x, "y"', "long" * 400]
PRICES = ["0.00", "0.01", "-5.00", "5.00", "19.99", "131072.01", "99999999.99"]
EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63)]

# Synthetic raw values that are deliberately malformed.
MALFORMED_VALUES = {
    "event_time": [
        "",
        "2019-02-30 10:00:00",
        "01/11/2019 06:56",
        "1569314055",
        "2019-11-03",
    ],
    "product_id": ["", " ", "id-7", "4.2E+09", "9223372036854775808"],
    "category_id": ["undefined", "1.0"],
    "price": ["NaN", "$1.00", "1,50", "100000000", "99999999.995"],
    "user_id": ["١٢", "0x1F"],
}


def silver_rows(count: int = 1500, seed: int = 7) -> list[dict]:
    rng = random.Random(seed)

    def sample_skewed(hot_value: object, other_values: list) -> object:
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    events = []
    for _ in range(count):
        session = rng.randrange(90)
        day = DAYS[(session + rng.choice([0, 0, 0, 1])) % len(DAYS)]
        event_time = parse_utc(f"2019-{day}") + timedelta(
            minutes=rng.choice(MINUTES), microseconds=rng.choice([0, 0, 0, 1, 999_999])
        )
        user_ids = [*range(1, 57), *EXTREME_IDS]
        row = make_event(
            event_time.isoformat(),
            rng.choice(EVENT_TYPES),
            product_id=sample_skewed(1, [*range(2, 14), *EXTREME_IDS]),
            category_id=rng.choice([10, 11, 3141000000000008985]),
            category_code=rng.choice(CATEGORY_CODES),
            brand=rng.choice(BRANDS),
            price=rng.choice(PRICES),
            user_id=user_ids[(session + (rng.random() < 0.03)) % len(user_ids)],
            user_session=f"s{session}" if session else "",
            ingestion_date=event_time
            + timedelta(hours=rng.choice([-30, 0, 6, 72, 73, 800])),
        )
        row.update(sample_skewed({"user_id": 1, "user_session": "hot"}, [{}]))
        nullable_columns = [name for name in row if name != "ingestion_date"]
        row.update({name: None for name in nullable_columns if rng.random() < 0.04})
        events.append(row)

    duplicates = [
        {
            **row,
            "ingestion_date": row["ingestion_date"]
            + timedelta(days=rng.choice([0, 1, 40])),
        }
        for row in rng.sample(events, count // 10)
    ]
    null_price_purchase = make_event(
        "2019-10-10 10:00:00",
        "purchase",
        price=None,
        user_id=99,
        product_id=99,
        user_session=None,
    )
    return [*events, *duplicates, null_price_purchase]


def bronze_rows() -> list[dict]:
    """Generate raw rows, including malformed rows and events that overlap with ``silver_rows``."""
    rng = random.Random(11)
    raw_rows = []
    for row in silver_rows()[:150] + silver_rows(300, seed=8):
        raw_fields = {
            name: None if row[name] is None else str(row[name])
            for name in EVENT_COLUMNS
        }
        if rng.random() < 0.2:
            column = rng.choice(list(MALFORMED_VALUES))
            raw_fields[column] = rng.choice(MALFORMED_VALUES[column])
        raw_rows.append(
            make_raw_event(
                **raw_fields, ingestion_date=row["ingestion_date"] + timedelta(days=2)
            )
        )
    header_read_as_data = make_raw_event(**{name: name for name in EVENT_COLUMNS})
    return [*raw_rows, header_read_as_data]
