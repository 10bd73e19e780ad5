"""DuckDB reference queries for validation and loading.

The constraints are deliberately redefined here rather than derived from the model, so that an
error in the model shows up as a mismatch in the results.
"""

from __future__ import annotations

from collections.abc import Iterator

from swapmeet.plans.sql import IS_SALE, mean, percent, total

# Table name -> (feed, primary key, non-key columns).
# Each column is (name, type or parent table, default, required).
_TABLES = {
    "users": (
        "user_feed",
        "user_id",
        [
            ("email", "VARCHAR(255)", None, True),
            ("name", "VARCHAR(255)", None, True),
            ("phone", "VARCHAR(10)", None, True),
            ("rating", "DECIMAL(2,1)", "0", True),
            ("created_at", "TIMESTAMP", "received_at", True),
            ("updated_at", "TIMESTAMP", None, False),
        ],
    ),
    "products": (
        "product_feed",
        "product_id",
        [
            ("seller_id", "users", None, True),
            ("category", "VARCHAR(30)", None, True),
            ("title", "VARCHAR(255)", None, True),
            ("description", "VARCHAR", None, False),
            ("price", "DECIMAL(10,2)", "0", True),
            ("condition", "VARCHAR(10)", None, True),
            ("status", "VARCHAR(10)", "'active'", True),
            ("created_at", "TIMESTAMP", "received_at", True),
            ("updated_at", "TIMESTAMP", None, False),
            ("valid_from", "TIMESTAMP", "received_at", True),
            ("valid_to", "TIMESTAMP", None, False),
            ("is_current", "BOOLEAN", "true", True),
        ],
    ),
    "purchases": (
        "purchase_feed",
        "purchase_id",
        [
            ("product_id", "products", None, True),
            ("buyer_id", "users", None, True),
            ("seller_id", "users", None, True),
            ("amount", "DECIMAL(10,2)", "0", True),
            ("status", "VARCHAR(10)", "'pending'", True),
            ("created_at", "TIMESTAMP", "received_at", True),
            ("paid_at", "TIMESTAMP", None, False),
            ("delivered_at", "TIMESTAMP", None, False),
        ],
    ),
    "payments": (
        "payment_feed",
        "payment_id",
        [
            ("purchase_id", "purchases", None, True),
            ("amount", "DECIMAL(10,2)", "0", True),
            ("method", "VARCHAR(20)", None, True),
            ("status", "VARCHAR(10)", "'pending'", True),
            ("created_at", "TIMESTAMP", "received_at", True),
        ],
    ),
    "reviews": (
        "review_feed",
        "review_id",
        [
            ("purchase_id", "purchases", None, True),
            ("reviewer_id", "users", None, True),
            ("reviewed_id", "users", None, True),
            ("rating", "SMALLINT", "0", True),
            ("comment", "VARCHAR", None, False),
            ("created_at", "TIMESTAMP", "received_at", True),
        ],
    ),
}

# Check constraints as (table, name, predicate that is true when a typed line violates it).
_DOMAIN_CHECKS = [
    (
        "products",
        "check_products_category",
        """category NOT IN ('coins', 'watches', 'antiques', 'vinyl_records', 'models', 'stamps',
            'art', 'books', 'toys', 'sports_memorabilia', 'other')""",
    ),
    (
        "products",
        "check_products_condition",
        "condition NOT IN ('new', 'like_new', 'good', 'fair', 'poor')",
    ),
    (
        "products",
        "check_products_status",
        "status NOT IN ('active', 'sold', 'archived')",
    ),
    (
        "purchases",
        "check_purchases_status",
        "status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')",
    ),
    (
        "payments",
        "check_payments_status",
        "status NOT IN ('pending', 'completed', 'failed', 'refunded')",
    ),
]
_TIME_ORDER_CHECKS = [
    ("users", "check_users_updated_at", "updated_at < created_at"),
    ("products", "check_products_updated_at", "updated_at < created_at"),
    ("products", "check_products_valid_to", "valid_to < valid_from"),
    ("purchases", "check_purchases_paid_at", "paid_at < created_at"),
    ("purchases", "check_purchases_delivered_at", "delivered_at < created_at"),
]
_SELF_DEALING_CHECKS = [
    ("purchases", "check_buyer_and_seller_id", "buyer_id = seller_id")
]
_CHECKS = _DOMAIN_CHECKS + _TIME_ORDER_CHECKS + _SELF_DEALING_CHECKS

_NUMERIC_TYPES = ("DECIMAL(2,1)", "DECIMAL(10,2)", "SMALLINT")
_PARSED_TYPES = (*_NUMERIC_TYPES, "TIMESTAMP", "BOOLEAN")
_COLUMNS = [
    (table, feed, *column)
    for table, (feed, _, columns) in _TABLES.items()
    for column in columns
]


def _get_varchar_limit(col_type: str) -> int | None:
    return int(col_type[8:-1]) if col_type.startswith("VARCHAR(") else None


def _format_check_sql(name: str, col_type: str) -> str:
    patterns = {
        "TIMESTAMP": r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?",
        "BOOLEAN": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
    }
    pattern = patterns.get(col_type, r"[+-]?(\d+\.?\d*|\.\d+)")
    return f"regexp_full_match({name}, ' *({pattern}) *')"


def _read(name: str, col_type: str) -> str:
    trimmed = f"trim({name}, ' ')"
    if col_type in _NUMERIC_TYPES:
        truncated = rf"try_cast(regexp_replace({trimmed}, '(\.\d{{3}})\d+', '\1') AS DECIMAL(30,3))"
        scale = {"DECIMAL(2,1)": 1, "DECIMAL(10,2)": 2, "SMALLINT": 0}[col_type]
        value = f"try_cast(round({truncated}, {scale}) AS {col_type})"
    elif col_type in _PARSED_TYPES:
        value = f"if({trimmed} LIKE '0000%', NULL, try_cast({trimmed} AS {col_type}))"
    else:
        return name
    return f"CASE WHEN {_format_check_sql(name, col_type)} THEN {value} END"


def _value_or_default_sql(name: str, col_type: str, default: str | None) -> str:
    if default is None:
        return _read(name, col_type)
    return f"CASE WHEN {name} = 'DEFAULT' THEN {default}::{col_type} ELSE {_read(name, col_type)} END"


def _typed_feed_sql(table: str) -> str:
    """Build SQL that deduplicates and casts a feed, flagging length, null and type violations."""
    feed, _, columns = _TABLES[table]
    select_exprs = []
    violations = {"length": ["false"], "not_null": [], "type": []}
    for name, col_type, default, required in columns:
        raw_value = f"f.{name}"
        value = _value_or_default_sql(raw_value, col_type, default)
        if limit := _get_varchar_limit(col_type):
            too_long = f"length(rtrim({raw_value}, ' ')) > {limit}"
            violations["length"].append(too_long)
            value = f"if({too_long}, {raw_value}, left({value}, {limit}))"
        if required:
            violations["not_null"].append(f"{raw_value} IS NULL")
        if col_type in _PARSED_TYPES:
            violations["type"].append(f"({raw_value} IS NOT NULL AND {value} IS NULL)")
        select_exprs.append(f"{value} AS {name}")
    select_exprs += [
        f"({' OR '.join(conditions)}) IS TRUE AS bad_{kind}"
        for kind, conditions in violations.items()
    ]
    return f"(SELECT line_id, batch_id, {', '.join(select_exprs)} FROM (SELECT DISTINCT * FROM {feed}) f)"


def _judged(table: str, parent_prefix: str = "") -> str:
    """Extend `_typed_feed_sql` with check and foreign key flags, plus `bad` if any flag is set."""
    check_conditions = [
        condition for check_table, _, condition in _CHECKS if check_table == table
    ]
    orphan_conditions = [f"""(t.{name} IS NOT NULL AND NOT EXISTS (
            FROM {parent_prefix}{parent} parent WHERE parent.{_TABLES[parent][1]} = t.{name}
        ))""" for name, parent, _, _ in _TABLES[table][2] if parent in _TABLES]
    return f"""(
        SELECT *, bad_check OR bad_foreign_key OR bad_length OR bad_not_null OR bad_type AS bad
        FROM (
            SELECT *, ({" OR ".join(["false", *check_conditions])}) IS TRUE AS bad_check,
                ({" OR ".join(["false", *orphan_conditions])}) AS bad_foreign_key
            FROM {_typed_feed_sql(table)} t
        )
    )"""


def _next_key_sql(table: str, window_func: str = "row_number()") -> str:
    max_key = f"(SELECT coalesce(max({_TABLES[table][1]}), 0) FROM {table})"
    return f"({max_key} + {window_func} OVER (ORDER BY batch_id, line_id))::BIGINT"


# Process user batches sequentially, accumulating the emails and phones of accepted batches.
_ACCEPTED_USER_BATCHES = """
    WITH RECURSIVE sound AS (
        SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS turn,
            list('email ' || email) || list('phone ' || phone) AS wanted
        FROM users_lines GROUP BY batch_id
        HAVING count(DISTINCT email) = count(*) AND count(DISTINCT phone) = count(*)
            AND NOT bool_or(
                bad OR email IN (SELECT email FROM users) OR phone IN (SELECT phone FROM users)
            )
    ), turns(turn, batch_id, accepted, taken) AS (
        SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[]
        UNION ALL
        SELECT s.turn, s.batch_id, NOT list_has_any(taken, wanted),
            if(list_has_any(taken, wanted), taken, taken || wanted)
        FROM turns t JOIN sound s ON s.turn = t.turn + 1
    )
    SELECT batch_id FROM turns WHERE accepted
"""


def _build_load_ctes(table: str, parent_prefix: str = "") -> str:
    """Build the CTEs `<table>_lines`, `new_<table>` (accepted) and `loaded_<table>` (result)."""
    _, key, columns = _TABLES[table]
    accepted_batches = (
        f"SELECT batch_id FROM {table}_lines GROUP BY batch_id HAVING NOT bool_or(bad)"
    )
    return f"""
    {table}_lines AS MATERIALIZED {_judged(table, parent_prefix)},
    new_{table} AS MATERIALIZED (
        SELECT line_id, {_next_key_sql(table)} AS {key}, {", ".join(name for name, *_ in columns)}
        FROM {table}_lines
        WHERE batch_id IN ({_ACCEPTED_USER_BATCHES if table == "users" else accepted_batches})
    ),
    loaded_{table} AS (FROM {table} UNION ALL BY NAME FROM new_{table})
    """


_ALL_LOAD_CTES = "WITH " + ", ".join(
    _build_load_ctes(table, "loaded_") for table in _TABLES
)

LOADED_USERS = f"WITH {_build_load_ctes('users')} FROM new_users"
LOADED_PRODUCTS = f"WITH {_build_load_ctes('products')} FROM new_products"
LOADED_PURCHASES = f"WITH {_build_load_ctes('purchases')} FROM new_purchases"
LOADED_PAYMENTS = f"WITH {_build_load_ctes('payments')} FROM new_payments"
LOADED_REVIEWS = f"WITH {_build_load_ctes('reviews')} FROM new_reviews"

BATCH_LEDGER = _ALL_LOAD_CTES + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, batch_id, count(*) AS line_count,
        count(n.{key}) > 0 AS accepted, min(n.{key}) AS first_key, max(n.{key}) AS last_key
    FROM {table}_lines LEFT JOIN new_{table} n USING (line_id) GROUP BY batch_id
    """ for table, (_, key, _) in _TABLES.items())

CATEGORY_SALES_AFTER_LOAD = f"""{_ALL_LOAD_CTES}
SELECT category, count(*) AS total_sales, {total("amount")} AS total_revenue,
    {mean("amount")} AS avg_sale_price, count(DISTINCT product_id) AS unique_products_sold,
    count(s.line_id) AS new_sales
FROM (FROM loaded_purchases WHERE {IS_SALE}) s JOIN loaded_products USING (product_id)
GROUP BY category
"""

_IS_DUPLICATE_CONTACT = " OR ".join(
    f"""{name} IN (SELECT {name} FROM users)
        OR ({name} IS NOT NULL AND line_id > min(line_id) OVER (PARTITION BY {name}))"""
    for name in ("email", "phone")
)

LINE_VALIDATION_RESULTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, line_id, problems,
        if(problems IS NULL, {_next_key_sql(table, "count_if(problems IS NULL)")}, NULL) AS new_key
    FROM (
        SELECT line_id, batch_id, nullif(concat_ws(',',
            if(bad_check, 'check', NULL), if(bad_foreign_key, 'foreign_key', NULL),
            if(bad_length, 'length', NULL), if(bad_not_null, 'not_null', NULL),
            if(bad_type, 'type', NULL),
            if({_IS_DUPLICATE_CONTACT if table == "users" else "false"}, 'unique', NULL)
        ), '') AS problems
        FROM {_judged(table)}
    )
    """ for table in _TABLES)

VALID_PURCHASE_LINES = f"""
SELECT line_id, product_id, buyer_id, seller_id, amount, status, created_at, paid_at, delivered_at
FROM {_judged("purchases")} WHERE NOT bad
"""

TYPED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, line_id, '{name}' AS column_name,
        CASE WHEN value IS NOT NULL THEN 'ok'
            WHEN {col_type in _NUMERIC_TYPES} AND well_formed THEN 'too_large' ELSE 'unreadable'
        END AS outcome,
        {"value" if col_type in _NUMERIC_TYPES else "NULL"}::DECIMAL(10,2) AS number_value,
        {"value" if col_type == "TIMESTAMP" else "NULL"}::TIMESTAMP AS time_value,
        {"value" if col_type == "BOOLEAN" else "NULL"}::BOOLEAN AS flag_value
    FROM (
        SELECT DISTINCT line_id, {_read(name, col_type)} AS value,
            {_format_check_sql(name, col_type)} AS well_formed
        FROM {feed} WHERE {name} {"!= 'DEFAULT'" if default else "IS NOT NULL"}
    )
    """
    for table, feed, name, col_type, default, _ in _COLUMNS
    if col_type in _PARSED_TYPES
)


def _defaulted_values_sql(table: str) -> str:
    feed, _, columns = _TABLES[table]
    value_exprs = {
        "number_value" if col_type in _NUMERIC_TYPES else name: _value_or_default_sql(
            f"f.{name}", col_type, default
        )
        for name, col_type, default, _ in columns
        if default
    }
    default_flags = [
        f"if(f.{name} = 'DEFAULT', 1, 0)" for name, _, default, _ in columns if default
    ]
    return f"""
    SELECT DISTINCT '{table}' AS table_name, line_id,
        ({value_exprs["number_value"]})::DECIMAL(10,2) AS number_value,
        ({value_exprs.get("status", "NULL")})::VARCHAR AS status,
        {value_exprs["created_at"]} AS created_at,
        ({value_exprs.get("valid_from", "NULL")})::TIMESTAMP AS valid_from,
        ({value_exprs.get("is_current", "NULL")})::BOOLEAN AS is_current,
        {" + ".join(default_flags)} AS defaults_used
    FROM {feed} f
    """


DEFAULTED_VALUES = " UNION ALL ".join(map(_defaulted_values_sql, _TABLES))

ASSIGNED_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, line_id, {_next_key_sql(table)} AS new_key
    FROM (SELECT DISTINCT batch_id, line_id FROM {feed})
    """ for table, (feed, _, _) in _TABLES.items())

LENGTH_VIOLATIONS = " UNION ".join(
    f"""
    SELECT '{table}' AS table_name, line_id, '{name}' AS column_name,
        length(rtrim({name}, ' '))::INTEGER AS char_count, {_get_varchar_limit(col_type)} AS max_length
    FROM {feed} WHERE char_count > max_length
    """
    for table, feed, name, col_type, _, _ in _COLUMNS
    if _get_varchar_limit(col_type)
)

NOT_NULL_VIOLATIONS = " UNION ".join(f"""
    SELECT '{table}' AS table_name, line_id, '{name}' AS column_name
    FROM {feed} WHERE {name} IS NULL
    """ for table, feed, name, _, _, required in _COLUMNS if required)

FOREIGN_KEY_VIOLATIONS = " UNION ".join(f"""
    SELECT '{table}' AS table_name, line_id, '{name}' AS column_name, f.{name} AS missing_key
    FROM {feed} f ANTI JOIN {parent} parent ON parent.{_TABLES[parent][1]} = f.{name}
    WHERE f.{name} IS NOT NULL
    """ for table, feed, name, parent, _, _ in _COLUMNS if parent in _TABLES)

UNIQUE_VIOLATIONS = f"WITH lines AS {_typed_feed_sql('users')} " + " UNION ALL ".join(
    f"""
    FROM (
        SELECT line_id, '{name}' AS column_name,
            EXISTS (FROM users u WHERE u.{name} = a.{name}) AS in_stored,
            EXISTS (
                FROM lines b
                WHERE b.{name} = a.{name} AND b.batch_id = a.batch_id AND b.line_id != a.line_id
            ) AS in_batch,
            EXISTS (
                FROM lines b WHERE b.{name} = a.{name} AND b.batch_id != a.batch_id
            ) AS in_other_batch
        FROM lines a
    )
    WHERE in_stored OR in_batch OR in_other_batch
    """ for name in ("email", "phone")
)


def _check_violations_sql(checks: list[tuple[str, str, str]]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, line_id, '{name}' AS rule
        FROM {_typed_feed_sql(table)} WHERE {condition}
        """ for table, name, condition in checks)


CHECK_VIOLATIONS = _check_violations_sql(_CHECKS)
DOMAIN_VIOLATIONS = _check_violations_sql(_DOMAIN_CHECKS)
TIME_ORDER_VIOLATIONS = _check_violations_sql(_TIME_ORDER_CHECKS)
SELF_DEALING_VIOLATIONS = _check_violations_sql(_SELF_DEALING_CHECKS)


def _to_spark_type(col_type: str) -> str:
    if col_type.startswith("VARCHAR"):
        return "string"
    return (
        "bigint"
        if col_type in _TABLES
        else col_type.lower().replace("timestamp", "timestamp_ntz")
    )


TABLE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position,
        '{_to_spark_type(col_type)}' AS data_type, {required} AS required,
        {_get_varchar_limit(col_type) or "NULL"}::INTEGER AS max_length,
        {repr(col_type) if col_type in _TABLES else "NULL"}::VARCHAR AS parent_table,
        count({name}) AS filled_values
    FROM {table}
    """
    for table, (_, key, columns) in _TABLES.items()
    for position, (name, col_type, _, required) in enumerate(
        [(key, "BIGINT", None, True), *columns], 1
    )
)

TABLE_SIZES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        min({key}) AS first_key, max({key}) AS last_key
    FROM {table}
    """ for table, (_, key, _) in _TABLES.items())


def _iter_stored_rules(table: str) -> Iterator[tuple[str, str, str]]:
    """Yield (kind, subject, violation predicate on the stored row `t`) for each constraint."""
    _, key, columns = _TABLES[table]
    for name, col_type, _, required in [(key, "BIGINT", None, True), *columns]:
        if required:
            yield "not_null", name, f"{name} IS NULL"
        if _get_varchar_limit(col_type):
            yield "length", name, f"length({name}) > {_get_varchar_limit(col_type)}"
        if name in (key, "email", "phone"):
            yield "unique", name, f"(SELECT count(*) FROM {table} WHERE {name} = t.{name}) > 1"
        if col_type in _TABLES:
            yield "foreign_key", name, f"{name} NOT IN (SELECT {_TABLES[col_type][1]} FROM {col_type})"
    yield from (
        ("check", name, condition)
        for check_table, name, condition in _CHECKS
        if check_table == table
    )


STORED_VIOLATION_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{kind}' AS kind, '{subject}' AS subject,
        count(*) AS violations, min({key}) AS first_row_key
    FROM {table} t WHERE {condition}
    """
    for table, (_, key, _) in _TABLES.items()
    for kind, subject, condition in _iter_stored_rules(table)
)

_INVALID_LINE_COUNT = (
    "count(*) FILTER (bad_check OR bad_length OR bad_not_null OR bad_type)"
)

DAILY_FEED_QUALITY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, day, count(*) AS lines, sum(copies - 1)::BIGINT AS repeats,
        {_INVALID_LINE_COUNT} AS bad_lines,
        count(*) FILTER (bad_check) AS bad_check,
        count(*) FILTER (bad_length) AS bad_length,
        count(*) FILTER (bad_not_null) AS bad_not_null,
        count(*) FILTER (bad_type) AS bad_type,
        {percent(_INVALID_LINE_COUNT, "count(*)", 5)} AS bad_percent
    FROM {_judged(table)}
    JOIN (SELECT line_id, received_at::DATE AS day, count(*) AS copies FROM {feed} GROUP BY ALL)
        USING (line_id)
    GROUP BY day
    """ for table, (feed, _, _) in _TABLES.items())

DUPLICATE_BATCHES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, batch_id,
        min(batch_id) OVER (PARTITION BY contents) AS first_batch_id, len(contents) AS line_count
    FROM (
        SELECT batch_id,
            list_sort(list(struct_pack({", ".join(name for name, *_ in columns)}))) AS contents
        FROM (SELECT DISTINCT * FROM {feed}) GROUP BY batch_id
    )
    QUALIFY batch_id > first_batch_id
    """ for table, (feed, _, columns) in _TABLES.items())


_DUMPS = {
    "users": "user_dump",
    "products": "product_dump",
    "purchases": "purchase_dump",
    "payments": "(FROM payment_review_dump WHERE NOT is_review)",
    "reviews": "(FROM payment_review_dump WHERE is_review)",
}

# Process lines with conflicting unique values sequentially, accumulating accepted values in a list.
_ACCEPTED_USER_LINES = """user_claims AS (
    SELECT line_id, ['k' || user_id, 'e' || email, 'p' || phone] AS wants FROM users_lines
    WHERE NOT invalid AND user_id NOT IN (SELECT user_id FROM users)
        AND email NOT IN (SELECT email FROM users) AND phone NOT IN (SELECT phone FROM users)
), turns AS (
    SELECT *, row_number() OVER (ORDER BY line_id) AS turn FROM user_claims WHERE line_id IN (
        SELECT line_id FROM (SELECT line_id, unnest(wants) AS want FROM user_claims)
        QUALIFY count(*) OVER (PARTITION BY want) > 1)
), walk(turn, line_id, refused, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT t.turn, t.line_id, list_has_any(taken, wants),
        if(list_has_any(taken, wants), taken, list_concat(taken, wants))
    FROM walk JOIN turns t ON t.turn = walk.turn + 1
), users_accepted AS (SELECT line_id FROM user_claims EXCEPT SELECT line_id FROM walk WHERE refused)
"""


def _build_dump_ctes(table: str) -> str:
    _, key, columns = _TABLES[table]
    column_list = ", ".join([key, *[name for name, *_ in columns]])
    limits = {
        name: _get_varchar_limit(col_type)
        for name, col_type, *_ in columns
        if _get_varchar_limit(col_type)
    }
    value_exprs = [
        (
            f"if(length(rtrim({name}, ' ')) <= {limits[name]}, left({name}, {limits[name]}), {name})"
            if name in limits
            else name
        )
        for name, *_ in columns
    ]
    violations = [
        f"{key} IS NULL",
        *[f"{name} IS NULL" for name, *_, required in columns if required],
    ]
    violations += [f"length({name}) > {limit}" for name, limit in limits.items()]
    violations += [
        condition for check_table, _, condition in _CHECKS if check_table == table
    ]
    orphan_conditions = [
        f"{name} NOT IN (SELECT {_TABLES[parent][1]} FROM {parent}_held)"
        for name, parent, *_ in columns
        if parent in _TABLES
    ]
    values_match = " AND ".join(
        f"l.{name} IS NOT DISTINCT FROM h.{name}" for name, *_ in columns
    )
    is_earlier = "coalesce(h.line_id < l.line_id, true)"
    accepted_cte = f"""{table}_accepted AS (
            SELECT min(line_id) FROM {table}_lines
            WHERE NOT invalid AND NOT orphan AND {key} NOT IN (SELECT {key} FROM {table})
            GROUP BY {key})"""
    has_unique_conflict = "false"
    if table == "users":
        accepted_cte = _ACCEPTED_USER_LINES
        has_unique_conflict = " OR ".join(
            f"EXISTS (FROM users_held h WHERE h.{name} = l.{name} AND {is_earlier})"
            for name in ("email", "phone")
        )
    return f"""{table}_lines AS (
        SELECT *, coalesce({" OR ".join(violations)}, false) AS invalid,
            {" OR ".join(orphan_conditions) or "false"} AS orphan
        FROM (SELECT line_id, {key}, {", ".join(value_exprs)} FROM {_DUMPS[table]}) cut(line_id, {column_list})
    ), {accepted_cte}, {table}_held AS (
        SELECT line_id, {column_list} FROM {table}_lines WHERE line_id IN (FROM {table}_accepted)
        UNION ALL SELECT NULL, {column_list} FROM {table}
    ), {table}_outcomes AS (
        SELECT '{table}' AS table_name, l.line_id, l.{key} AS row_key,
            CASE WHEN invalid THEN 'invalid'
                WHEN h.{key} IS NOT NULL THEN if({values_match}, 'present', 'key_conflict')
                WHEN {has_unique_conflict} THEN 'taken' WHEN orphan THEN 'orphan' ELSE 'appended' END AS outcome,
            if(invalid, NULL, h.line_id) AS held_line_id
        FROM {table}_lines l LEFT JOIN {table}_held h ON h.{key} = l.{key} AND {is_earlier}
    )"""


DUMP_OUTCOMES = f"""
WITH RECURSIVE {", ".join(map(_build_dump_ctes, _TABLES))}
{" UNION ALL ".join(f"FROM {table}_outcomes" for table in _TABLES)}
"""
