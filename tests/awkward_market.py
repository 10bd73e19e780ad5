"""Generate a small synthetic marketplace dataset with the edge cases the schemas allow.

Every child table is skewed, with one hot key holding a third of its rows. The data includes
orphaned foreign keys, unknown statuses, very large ids, tied timestamps, timestamps on every
boundary the jobs use, duplicate lines, resent batches and orders, and malformed feed values.
"""

import random
from datetime import timedelta

from swapmeet.model import (
    CONDITIONS,
    LISTING_STATUSES,
    PAYMENT_STATUSES,
    PURCHASE_STATUSES,
    TABLES,
)
from tests.support import (
    parse_timestamp,
    line,
    payment,
    product,
    purchase,
    review,
    user,
)

EDGE_TIMESTAMPS = [
    parse_timestamp(text)
    for text in (
        "2023-11-05 00:30:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-01-31 23:50:00",
        "2024-02-29 12:00:00",
        "2024-03-09 23:45:00",
        "2024-03-10 00:30:00",
        "2024-06-30 23:59:59.999999",
        "2024-07-01",
        "2024-09-15 08:00:00",
        "2024-11-30 23:30:00",
        "2024-12-31 23:40:00",
    )
]
MICROSECOND = timedelta(microseconds=1)
BOUNDARY_INTERVALS = [
    timedelta(minutes=m)
    for m in (0, 10, 30, 24 * 60, 72 * 60, 27 * 24 * 60, 28 * 24 * 60)
]
DELAYS = [
    *BOUNDARY_INTERVALS,
    *[interval + MICROSECOND for interval in BOUNDARY_INTERVALS],
    -MICROSECOND,
    timedelta(seconds=1.5),
]

AMOUNTS = [
    "0",
    "-5.00",
    "0.01",
    "9.99",
    "10",
    "10",
    "10",
    "10.01",
    "200",
    "200.01",
    "99999999.99",
]
CATEGORIES = ["coins", "coins", "art", "toys"]
WEIGHTED_STATUSES = [
    *PURCHASE_STATUSES,
    "delivered",
    "delivered",
    "delivered",
    "Paid",
    "paid ",
]
METHODS = ["card", "card", "card", " Card", "ПЕРЕВОД", "перевод", "", "\tx"]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    'a "b", c\\',
    "two\nlines",
    "Всё отлично 🙂",
    "never again",
    "fine",
]

VALID_NUMBERS = [
    "4.85",
    "4.5",
    " 3 ",
    "8.",
    ".5",
    "-2.005",
    "+0.004",
    "0004.44999",
    "DEFAULT",
]
INVALID_NUMBERS = [
    "",
    "1e1",
    "1,5",
    "\t4",
    "4\n",
    "٤",
    ".",
    "-",
    "1.2.3",
    "NaN",
    "default",
    " DEFAULT",
]
LARGE_NUMBERS = [
    "9.95",
    "32767.5",
    "-32768.4",
    "99999999.994",
    "99999999.995",
    "9" * 50,
]
VALID_TIMESTAMPS = [
    "2024-03-10 00:30:00",
    " 2024-02-29 ",
    "2024-05-01T01:02:03.5",
    "0001-01-01",
]
INVALID_TIMESTAMPS = [
    "",
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "2024-01-01 10:00",
    "2024-01-01 10:00:00.1234567",
    "2024-01-01 10:00:00Z",
    "2024-01-01\n",
]


def generate_edge_case_data(seed):
    """Return the rows of every table, feed, change log and dump, keyed by name."""
    rng = random.Random(seed)
    tables = _generate_stored_tables(rng)
    incoming = {**_generate_feeds(rng, tables), **_generate_change_logs(rng, tables)}
    tables["purchases"] += [
        {**row, "purchase_id": 10**6 + i, "created_at": row["created_at"] + delay}
        for i, (row, delay) in enumerate(zip(tables["purchases"], DELAYS))
    ]
    for rows in incoming.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    for rows in (*tables.values(), *incoming.values()):
        rng.shuffle(rows)
    return {**tables, **incoming, **_generate_dumps(rng, tables)}


def _ids(count):
    return [*range(0, 3 * (count - 2), 3), 2**32 + 1, 2**53 + 1]


def _pick_parent_row(rng, rows):
    """Return the first row a third of the time to create key skew, otherwise a random row."""
    return rows[0] if rng.random() < 1 / 3 else rng.choice(rows)


def _key(rng, row, key_column):
    """Return the row's key, or occasionally an orphaned key that matches no row."""
    return -7 if rng.random() < 0.03 else row[key_column]


def _add_random_delay(rng, timestamp):
    return timestamp + rng.choice(DELAYS)


def _add_random_delay_or_none(rng, timestamp):
    return None if rng.random() < 0.15 else _add_random_delay(rng, timestamp)


def _generate_stored_tables(rng):
    def pick_timestamp():
        return _add_random_delay(rng, rng.choice(EDGE_TIMESTAMPS))

    def pick_user_id():
        return _key(rng, _pick_parent_row(rng, users[:45]), "user_id")

    users = [
        user(
            key,
            name=rng.choice(["Ada", "Ada", " Ben ", "Çelik"]),
            email=rng.choice(
                [
                    f"u{key}@example.com",
                    f" É{key % 4}@X.test",
                    f"é{key % 4}@x.test",
                    " ",
                ]
            ),
            phone=rng.choice(
                [str(key)[-9:], str(key)[-9:], f"00-{key % 31}", "000", "n/a"]
            ),
            rating=rng.choice(["4.8", "4.7", "5.0", "0", "-1.5", "9.9"]),
            created_at=rng.choice(EDGE_TIMESTAMPS),
        )
        for key in _ids(60)
    ]
    products = [
        product(
            key,
            pick_user_id(),
            category=rng.choice([*CATEGORIES * 4, "Coins", "ALL"]),
            title=rng.choice(["Old coin", "Oil painting", "Tin toy", ""]),
            description=rng.choice(TEXTS),
            price=rng.choice(AMOUNTS),
            condition=rng.choice(["good", "good", "new", "mint"]),
            status=rng.choice([*LISTING_STATUSES, "active", "active", "Active"]),
            created_at=pick_timestamp(),
            updated_at=_add_random_delay_or_none(rng, pick_timestamp()),
            valid_from=rng.choice(EDGE_TIMESTAMPS[:9]) if key else EDGE_TIMESTAMPS[1],
            valid_to=_add_random_delay_or_none(rng, pick_timestamp()),
            is_current=rng.random() < 0.7,
        )
        for key in _ids(90)
    ]
    cycle_ids = [row["user_id"] for row in users[53:]]
    buyer_seller_pairs = [(pick_user_id(), pick_user_id()) for _ in range(500)] + [
        *zip(cycle_ids, cycle_ids[1:] + cycle_ids[:1])
    ]
    purchases = []
    for key, (buyer_id, seller_id) in zip(
        _ids(len(buyer_seller_pairs)), buyer_seller_pairs
    ):
        created_at = pick_timestamp()
        paid_at = _add_random_delay_or_none(rng, created_at)
        purchases.append(
            purchase(
                key,
                _key(rng, _pick_parent_row(rng, products[:80]), "product_id"),
                buyer_id,
                seller_id,
                amount=rng.choice(AMOUNTS),
                status=rng.choice(WEIGHTED_STATUSES),
                created_at=created_at,
                paid_at=paid_at,
                delivered_at=_add_random_delay_or_none(rng, paid_at or created_at),
            )
        )
    payments, reviews = [], []
    for key in _ids(600):
        purchase_row = _pick_parent_row(rng, purchases)
        payments.append(
            payment(
                key,
                _key(rng, purchase_row, "purchase_id"),
                amount=rng.choice(
                    [
                        purchase_row["amount"],
                        purchase_row["amount"],
                        rng.choice(AMOUNTS),
                    ]
                ),
                method=rng.choice(METHODS),
                status=rng.choice([*PAYMENT_STATUSES, "completed", "failed", "Failed"]),
                created_at=_add_random_delay(rng, purchase_row["created_at"]),
            )
        )
    for key in _ids(300):
        purchase_row = _pick_parent_row(rng, purchases)
        user_ids = [
            purchase_row["buyer_id"],
            purchase_row["seller_id"],
            purchase_row["buyer_id"],
            pick_user_id(),
        ]
        reviews.append(
            review(
                key,
                _key(rng, purchase_row, "purchase_id"),
                *rng.sample(user_ids, 2),
                rating=rng.choice([5, 5, 5, 4, 3, 2, 1, 0, -1, 32767]),
                comment=rng.choice(TEXTS),
                created_at=_add_random_delay(rng, purchase_row["created_at"]),
            )
        )
    table_names = ("users", "products", "purchases", "payments", "reviews")
    return dict(zip(table_names, (users, products, purchases, payments, reviews)))


def _generate_feeds(rng, tables):
    def pick_mostly_valid(valid, invalid):
        return rng.choice([*invalid, None] if rng.random() < 0.05 else valid)

    def pick_number():
        return pick_mostly_valid(VALID_NUMBERS, INVALID_NUMBERS + LARGE_NUMBERS)

    def pick_initial_timestamp():
        return pick_mostly_valid([*VALID_TIMESTAMPS, "DEFAULT"], INVALID_TIMESTAMPS)

    def pick_later_timestamp():
        return pick_mostly_valid(
            [None, "2025-01-10", "9999-12-31"],
            [*INVALID_TIMESTAMPS, *VALID_TIMESTAMPS * 3, "DEFAULT"],
        )

    def pick_text(max_length):
        valid_texts = ["", "DEFAULT", "🙂" * max_length, "x" * (max_length - 1) + "   "]
        return pick_mostly_valid(
            valid_texts,
            ["x" * (max_length + 1), " " + "x" * max_length, "x" * max_length + "\t"],
        )

    def pick_enum_value(allowed):
        return pick_mostly_valid(
            allowed, [allowed[0].upper(), allowed[0] + " " * 40, "x" * 31, ""]
        )

    def pick_foreign_key(table_name, key_column):
        pending_ids = [2**53 + 1 + offset for offset in (1, 2, 30, 999)]
        return pick_mostly_valid(
            [_pick_parent_row(rng, tables[table_name])[key_column]], [-7, *pending_ids]
        )

    def pick_contact(index, template):
        return pick_mostly_valid(
            [template.format(rng.choice([index, index, index - rng.randrange(9)]))], []
        )

    def generate_feed(make_values):
        batch_ids = [
            7 if rng.random() < 0.1 else n // 2 + rng.randrange(3) for n in range(400)
        ]
        original_rows = [
            line(5 * n, batch_id, **make_values(n))
            for n, batch_id in enumerate(batch_ids)
        ]
        resent_rows = [
            {**row, "line_id": 9000 - row["line_id"], "batch_id": 900 + row["batch_id"]}
            for row in original_rows[:20]
        ]
        return original_rows + resent_rows

    return {
        "user_feed": generate_feed(
            lambda n: {
                "email": pick_mostly_valid(
                    [pick_contact(n, "new{}@example.com")],
                    [tables["users"][0]["email"]],
                ),
                "name": pick_text(255),
                "phone": pick_contact(n + 100, rng.choice(["7{:09d}", "7{:09d}  "])),
                "rating": pick_number(),
                "created_at": pick_initial_timestamp(),
                "updated_at": pick_later_timestamp(),
            }
        ),
        "product_feed": generate_feed(
            lambda n: {
                "seller_id": pick_foreign_key("users", "user_id"),
                "category": pick_enum_value(CATEGORIES),
                "title": pick_text(255),
                "description": rng.choice([*TEXTS, "DEFAULT"]),
                "price": pick_number(),
                "condition": pick_enum_value(CONDITIONS),
                "status": pick_enum_value([*LISTING_STATUSES, "DEFAULT"]),
                "created_at": pick_initial_timestamp(),
                "updated_at": pick_later_timestamp(),
                "valid_from": pick_initial_timestamp(),
                "valid_to": pick_later_timestamp(),
                "is_current": pick_mostly_valid(
                    ["true", " FaLsE ", "DEFAULT"], ["t", "1", "yes", "true\n"]
                ),
            }
        ),
        "purchase_feed": generate_feed(
            lambda n: {
                "product_id": pick_foreign_key("products", "product_id"),
                "buyer_id": pick_foreign_key("users", "user_id"),
                "seller_id": pick_foreign_key("users", "user_id"),
                "amount": pick_number(),
                "status": pick_enum_value([*PURCHASE_STATUSES, "DEFAULT"]),
                "created_at": pick_initial_timestamp(),
                "paid_at": pick_later_timestamp(),
                "delivered_at": pick_later_timestamp(),
            }
        ),
        "payment_feed": generate_feed(
            lambda n: {
                "purchase_id": pick_foreign_key("purchases", "purchase_id"),
                "amount": pick_number(),
                "method": pick_text(20),
                "status": pick_enum_value([*PAYMENT_STATUSES, "DEFAULT"]),
                "created_at": pick_initial_timestamp(),
            }
        ),
        "review_feed": generate_feed(
            lambda n: {
                "purchase_id": pick_foreign_key("purchases", "purchase_id"),
                "reviewer_id": pick_foreign_key("users", "user_id"),
                "reviewed_id": pick_foreign_key("users", "user_id"),
                "rating": pick_number(),
                "comment": rng.choice(TEXTS),
                "created_at": pick_initial_timestamp(),
            }
        ),
    }


def _generate_change_logs(rng, tables):
    def generate_change_log(table_name, key_column, make_changed_at, make_values):
        rows = []
        for change_id in rng.sample(_ids(500), 500):
            row = _pick_parent_row(rng, tables[table_name][:150])
            changed_at = make_changed_at(row)
            rows.append(
                {
                    "change_id": change_id,
                    key_column: (
                        None if rng.random() < 0.02 else _key(rng, row, key_column)
                    ),
                    "changed_at": None if rng.random() < 0.03 else changed_at,
                    "received_at": _add_random_delay(rng, changed_at),
                    **make_values(),
                }
            )
        return rows

    return {
        "product_changes": generate_change_log(
            "products",
            "product_id",
            lambda row: rng.choice([row["valid_from"], *EDGE_TIMESTAMPS])
            + rng.choice([MICROSECOND * 0, *BOUNDARY_INTERVALS]),
            lambda: {
                "price": rng.choice([None, None, "0", "10", "10", "12.50"]),
                "condition": rng.choice([None] * 8 + ["good", "new", "Good"]),
                "status": rng.choice(
                    [None] * 6 + ["active", "active", "sold", "sold "]
                ),
            },
        ),
        "purchase_changes": generate_change_log(
            "purchases",
            "purchase_id",
            lambda row: _add_random_delay(rng, row["created_at"]),
            lambda: {"status": rng.choice([*WEIGHTED_STATUSES, None])},
        ),
    }


def _generate_dumps(rng, tables):
    """Resample stored rows, giving many colliding new keys and corrupting one column in some."""

    def pick_new_key():
        return 10**7 + rng.choice([0, rng.randrange(60), rng.randrange(60)])

    def make_dump_row(table_name, **overrides):
        table = TABLES[table_name]
        row = {**rng.choice(tables[table_name]), **overrides}
        if rng.random() < 0.8:
            row[table.key] = pick_new_key()
            for field in table.unique_fields:
                row[field.name] = rng.choice(
                    [row[field.name], *[str(rng.randrange(70))] * 9]
                )
            for field in table.foreign_keys:
                row[field.name] = rng.choice([pick_new_key(), *[row[field.name]] * 3])
        field = rng.choice(table.fields)
        if rng.random() < 0.25:
            padded = f"{row.get(field.name)}{' ' * 300}{rng.choice(['', 'x'])}"
            row[field.name] = padded if field.max_length else None
        return row

    def add_duplicates_and_line_ids(rows):
        rows += rng.choices(rows, k=len(rows) // 3)
        return [
            {**row, "line_id": n}
            for row, n in zip(rows, rng.sample(range(10**4), len(rows)))
        ]

    payment_review_rows = [
        make_dump_row("payments", is_review=False, rating=9) for _ in range(150)
    ]
    payment_review_rows += [
        make_dump_row("reviews", is_review=True, status="ignored") for _ in range(100)
    ]
    return {
        "user_dump": add_duplicates_and_line_ids(
            [make_dump_row("users") for _ in range(200)]
        ),
        "product_dump": add_duplicates_and_line_ids(
            [make_dump_row("products") for _ in range(150)]
        ),
        "purchase_dump": add_duplicates_and_line_ids(
            [make_dump_row("purchases") for _ in range(150)]
        ),
        "payment_review_dump": add_duplicates_and_line_ids(payment_review_rows),
    }
