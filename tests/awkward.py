"""A small synthetic shop dataset in which nearly every value is an edge case."""

import random
from datetime import date, timedelta

from shopmart.schemas import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, Entity

LOAD_DAYS = [
    date(2024, 1, 20) + timedelta(days) for days in (0, 1, 9, 16, 23, 40, 44, 51, 52)
]

MALFORMED_IDS = [
    None,
    None,
    "",
    " ",
    "unknown",
    "#12",
    "-3",
    "+4",
    "9" * 25,
    "-" + "9" * 25,
    "\u00a05",
]
ID_FORMATS = ["{}"] * 8 + ["00{}", "{}.0", " {} ", "\t{}", "{}-b", "{}e3", "{}\n"]
MALFORMED_DATES = [
    None,
    "",
    "tbd",
    "03/02/2024",
    "2024-02-30",
    "2024-2-3",
    "0000-01-01",
    " 2024-02-03",
]
EXTREME_DATES = ["0001-01-01", "1582-10-10", "1970-01-01", "2099-12-31", "9999-12-31"]
TEXTS = [
    None,
    "",
    "  ",
    " padded ",
    "\ttab\t",
    "a, b",
    'the "Loft"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "gap\n\nbetween",
    "dos\r\nbreak",
    "return\r",
    "#hash",
    "null",
    "Zoë 🎈 " * 8,
    "long " * 900,
]
AMOUNTS = [
    None,
    None,
    "0",
    "0.01",
    "-4.00",
    "5.00",
    "5.00",
    "19.99",
    "250.05",
    "1234567.89",
]
HUGE_AMOUNTS = ["9999999999999999.99", "-9999999999999999.99"]


def generate_dirty_rows(seed: int = 7) -> dict[Entity, list[dict]]:
    """Generate raw rows with hot keys, duplicate keys, exact duplicates and malformed values."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_key(max_id: int, hot_key_rate: float = 0.0) -> str | None:
        if rng.random() < 0.08:
            return pick(MALFORMED_IDS)
        return pick(ID_FORMATS).format(
            1 if rng.random() < hot_key_rate else rng.randint(1, max_id)
        )

    def make_date_string(load_date: date) -> str | None:
        if rng.random() < 0.15:
            return pick(MALFORMED_DATES + EXTREME_DATES)
        return str(load_date - timedelta(pick([0, 0, 0, 1, 7, -2]))) + pick(
            ["", "", "T10:00", "x"]
        )

    def make_amount() -> str | None:
        return pick(HUGE_AMOUNTS if rng.random() < 0.01 else AMOUNTS)

    def make_code(*values: str) -> str | None:
        value = pick(values)
        return pick(
            [value] * 8 + [value.lower(), f" {value.title()} ", f"{value}\t", " ", None]
        )

    def make_order(load_date: date) -> list:
        status = make_code("COMPLETED", "SHIPPED", "DELIVERED", "PAID", "PENDING")
        ids = [make_key(600, 0.3), make_key(45, 0.3), make_key(70, 0.3)]
        quantity = pick([None, -2, 0, 1, 1, 3])
        return [
            *ids,
            quantity,
            make_amount(),
            make_amount(),
            make_date_string(load_date),
            status,
            pick(TEXTS),
        ]

    def make_customer(load_date: date) -> list:
        number = rng.randint(1, 25)
        email = pick(
            [None, "", "none", f"é{number}@shop.example", f" É{number}@SHOP.example "]
        )
        phone = pick(
            [None, "", "n/a", "٣", f"+0 {rng.randint(1, 9)}", f"(0){rng.randint(1, 9)}"]
        )
        names = [pick(TEXTS), pick(TEXTS)]
        address = [pick(TEXTS[:3]), pick([None, "Oakbridge"])]
        return [
            make_key(40, 0.3),
            *names,
            email,
            phone,
            *address,
            make_code("XA", "XB"),
            make_date_string(load_date),
        ]

    def make_product(_load_date: date) -> list:
        categories = [make_code("PETS", "MUSIC"), make_code("A", "B", "C")]
        stock = pick([None, -5, 0, 40, 2**62])
        return [
            make_key(65, 0.3),
            pick(TEXTS),
            *categories,
            make_amount(),
            make_amount(),
            stock,
            pick(TEXTS),
        ]

    def make_payment(load_date: date) -> list:
        method = make_code("WALLET", "PAY_LATER")
        status = make_code("COMPLETED", "COMPLETED", "FAILED")
        return [
            make_key(900, 0.1),
            make_key(650, 0.3),
            method,
            make_amount(),
            make_date_string(load_date),
            status,
        ]

    table_specs = {ORDERS: (make_order, 900), CUSTOMERS: (make_customer, 140)}
    table_specs |= {PRODUCTS: (make_product, 260), PAYMENTS: (make_payment, 900)}
    tables = {}
    for entity, (make_row, row_count) in table_specs.items():
        rows = []
        for row_seq in range(1, row_count + 1):
            load_date = pick(LOAD_DAYS)
            file_name = f"{entity.name}_{load_date}{pick(['', '_10', '_9'])}.csv"
            lineage = {
                "_execution_date": load_date,
                "_source_file": file_name,
                "_row_seq": row_seq,
            }
            rows.append(
                dict(zip(entity.delivered.names, make_row(load_date), strict=True))
                | lineage
            )
        tables[entity] = rows + rng.sample(rows, row_count // 10)
    return tables
