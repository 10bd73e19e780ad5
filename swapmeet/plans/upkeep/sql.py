"""DuckDB SQL equivalents of the table maintenance jobs."""

from swapmeet.plans.network.sql import DUPLICATE_ACCOUNTS
from swapmeet.plans.reports.sql import MONTHLY_METRICS, MONTHLY_SALES
from swapmeet.plans.sql import IS_SALE, SALES, mean, month, percent, total

EDITS_CTE = """edits AS (
    SELECT DISTINCT e.* FROM product_changes e JOIN products l USING (product_id)
    WHERE e.changed_at >= l.valid_from
        AND coalesce(e.condition IN ('new', 'like_new', 'good', 'fair', 'poor'), true)
        AND coalesce(e.status IN ('active', 'sold', 'archived'), true)
)"""

_EVENTS_CTE = """events AS (
    SELECT DISTINCT e.* FROM purchase_changes e JOIN purchases d USING (purchase_id)
    WHERE e.changed_at >= d.created_at
        AND e.status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
)"""


def _latest_non_null_sql(name: str) -> str:
    return (
        f"last(e.{name} ORDER BY changed_at, change_id) FILTER (e.{name} IS NOT NULL)"
    )


MERGED_LISTINGS = f"""
WITH {EDITS_CTE}
SELECT product_id,
    coalesce({_latest_non_null_sql("price")}, l.price) AS price,
    coalesce({_latest_non_null_sql("condition")}, l.condition) AS condition,
    coalesce({_latest_non_null_sql("status")}, l.status) AS status,
    if(count(change_id) = 0, l.updated_at, greatest(max(changed_at), created_at, l.updated_at))
        AS updated_at,
    count(change_id) AS edits_applied
FROM products l LEFT JOIN edits e USING (product_id)
GROUP BY product_id, l.price, l.condition, l.status, created_at, l.updated_at
"""

PURCHASES_AFTER_EVENTS = f"""(
    WITH {_EVENTS_CTE}
    SELECT purchase_id, buyer_id, seller_id, amount, created_at,
        coalesce({_latest_non_null_sql("status")}, d.status) AS status,
        coalesce(d.paid_at, min(changed_at) FILTER (e.status = 'paid')) AS paid_at,
        coalesce(d.delivered_at, min(changed_at) FILTER (e.status = 'delivered')) AS delivered_at,
        count(change_id) AS events_applied
    FROM purchases d LEFT JOIN events e USING (purchase_id)
    GROUP BY 1, 2, 3, 4, 5, d.status, d.paid_at, d.delivered_at
)"""

MERGED_PURCHASES = f"""
SELECT purchase_id, status, paid_at, delivered_at, events_applied FROM {PURCHASES_AFTER_EVENTS}
"""

REFRESHED_MONTHLY_SALES = f"""
SELECT fresh.*, (fresh.revenue - coalesce(stale.revenue, 0))::DECIMAL(20,2) AS revenue_change
FROM (SELECT {MONTHLY_METRICS} FROM {PURCHASES_AFTER_EVENTS} WHERE {IS_SALE} GROUP BY 1) fresh
LEFT JOIN ({MONTHLY_SALES}) stale USING (month)
"""

REFRESHED_USER_RATINGS = f"""
WITH scores AS (
    SELECT reviewed_id, rating AS score FROM reviews
    WHERE rating BETWEEN 1 AND 5 AND reviewer_id != reviewed_id
    QUALIFY row_number() OVER (
        PARTITION BY purchase_id, reviewer_id, reviewed_id ORDER BY created_at DESC, review_id DESC
    ) = 1
)
SELECT user_id, rating AS old_rating, coalesce({mean("score", 2, 1)}, rating) AS new_rating,
    count(score) AS reviews_counted
FROM users LEFT JOIN scores ON reviewed_id = user_id GROUP BY user_id, rating
"""

CLOSED_LISTINGS = f"""
SELECT product_id, if(closed, 'sold', status) AS status,
    if(closed, greatest(first_sale_at, created_at, updated_at), updated_at) AS updated_at,
    first_sale_at, closed
FROM (
    SELECT l.*, first_sale_at, status = 'active' AND first_sale_at IS NOT NULL AS closed
    FROM products l LEFT JOIN (
        SELECT product_id, min(created_at) AS first_sale_at FROM {SALES} GROUP BY product_id
    ) USING (product_id)
)
"""

LISTING_HISTORY = f"""
WITH {EDITS_CTE}, steps AS (
    SELECT product_id, valid_from, NULL AS change_id, price, condition, status FROM products
    UNION ALL SELECT product_id, changed_at, change_id, price, condition, status FROM edits
), states AS (
    SELECT product_id, valid_from,
        last_value(price IGNORE NULLS) OVER in_order AS price,
        last_value(condition IGNORE NULLS) OVER in_order AS condition,
        last_value(status IGNORE NULLS) OVER in_order AS status
    FROM steps
    WINDOW in_order AS (PARTITION BY product_id ORDER BY valid_from, change_id NULLS FIRST)
    QUALIFY lead(valid_from) OVER in_order IS DISTINCT FROM valid_from
), versions AS (
    FROM states
    QUALIFY lag(concat_ws('|', price, condition, status))
        OVER (PARTITION BY product_id ORDER BY valid_from)
        IS DISTINCT FROM concat_ws('|', price, condition, status)
)
SELECT product_id, (row_number() OVER in_order)::INTEGER AS version, price, condition, status,
    valid_from, lead(valid_from) OVER in_order AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current
FROM versions WINDOW in_order AS (PARTITION BY product_id ORDER BY valid_from)
"""

PRICE_AT_PURCHASE = f"""
WITH {EDITS_CTE}
SELECT *, {percent("list_price - amount", "list_price")} AS discount_percent
FROM (
    SELECT purchase_id, d.product_id, amount, coalesce(e.price, l.price) AS list_price, change_id
    FROM purchases d
    JOIN products l USING (product_id)
    LEFT JOIN (FROM edits WHERE price IS NOT NULL) e
        ON e.product_id = d.product_id AND changed_at <= d.created_at
    QUALIFY
        row_number() OVER (PARTITION BY purchase_id ORDER BY changed_at DESC, change_id DESC) = 1
)
"""

MONTH_END_INVENTORY = f"""
WITH {EDITS_CTE}, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(time)), max(time), INTERVAL 1 MONTH))
        AS first_day
    FROM (SELECT valid_from AS time FROM products UNION ALL SELECT changed_at FROM edits)
)
SELECT {month("first_day")} AS month, category, count(*) AS active_listings,
    count(DISTINCT seller_id) AS active_sellers, {total("v.price")} AS inventory_value
FROM ({LISTING_HISTORY}) v
JOIN products USING (product_id)
JOIN months ON v.valid_from < first_day + INTERVAL 1 MONTH
    AND coalesce(v.valid_to, 'infinity') >= first_day + INTERVAL 1 MONTH
WHERE v.status = 'active'
GROUP BY 1, 2
"""


def _column_diff_sql(
    table: str, key: str, updated_table: str, *column_names: str
) -> str:
    def format_as_string(alias: str, name: str) -> str:
        is_timestamp = name.endswith("_at")
        return (
            f"strftime({alias}.{name}, '%Y-%m-%d %X.%f')"
            if is_timestamp
            else f"{alias}.{name}::TEXT"
        )

    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, {key} AS row_key, '{name}' AS column_name,
            {format_as_string("a", name)} AS old_value, {format_as_string("b", name)} AS new_value
        FROM {table} a JOIN {updated_table} b USING ({key}) WHERE a.{name} IS DISTINCT FROM b.{name}"""
        for name in column_names
    )


NIGHTLY_CHANGES = f"""
WITH deals AS {PURCHASES_AFTER_EVENTS}, listings AS (
    SELECT product_id, m.price, m.condition, m.status = 'active' AND sold_at IS NOT NULL AS closed,
        if(closed, 'sold', m.status) AS status,
        if(closed, greatest(sold_at, created_at, m.updated_at), m.updated_at) AS updated_at
    FROM ({MERGED_LISTINGS}) m JOIN products USING (product_id) LEFT JOIN (
        SELECT product_id, min(created_at) AS sold_at
        FROM deals JOIN (SELECT purchase_id, product_id FROM purchases) USING (purchase_id)
        WHERE {IS_SALE} GROUP BY product_id
    ) USING (product_id)
), people AS (SELECT user_id, new_rating AS rating FROM ({REFRESHED_USER_RATINGS}))
{_column_diff_sql("users", "user_id", "people", "rating")} UNION ALL
{_column_diff_sql("products", "product_id", "listings", "price", "condition", "status", "updated_at")}
UNION ALL {_column_diff_sql("purchases", "purchase_id", "deals", "status", "paid_at", "delivered_at")}
"""


def _reference_count_sql(table: str, column: str) -> str:
    return f"(SELECT count(*) FROM {table} JOIN fates f ON f.was = {column} WHERE f.now = u.now)"


MERGED_ACCOUNTS = f"""
WITH members AS ({DUPLICATE_ACCOUNTS}), blocked_groups AS (
    SELECT DISTINCT a.main_user_id, true AS stays FROM purchases
    JOIN members a ON a.user_id = buyer_id JOIN members b ON b.user_id = seller_id
    WHERE a.main_user_id = b.main_user_id
), fates AS (
    SELECT user_id AS was, coalesce(stays, false) AS blocked,
        if(blocked, user_id, coalesce(main_user_id, user_id)) AS now
    FROM users LEFT JOIN members USING (user_id) LEFT JOIN blocked_groups USING (main_user_id)
)
SELECT now AS user_id, accounts, blocked, {_reference_count_sql("products", "seller_id")} AS listings,
    {_reference_count_sql("purchases", "buyer_id")} AS purchases_made,
    {_reference_count_sql("purchases", "seller_id")} AS orders_received,
    {_reference_count_sql("reviews", "reviewer_id")} AS reviews_written,
    {_reference_count_sql("reviews", "reviewed_id")} AS reviews_received
FROM (SELECT now, blocked, count(*) AS accounts FROM fates GROUP BY ALL) u
"""

ARCHIVED_ROWS = f"""
WITH deals AS (
    FROM purchases WHERE status IN ('delivered', 'cancelled')
        AND greatest(created_at, paid_at, delivered_at) < '2024-01-01'
        AND purchase_id NOT IN (
            SELECT purchase_id FROM payments WHERE status = 'pending' OR created_at >= '2024-01-01'
            UNION SELECT purchase_id FROM reviews WHERE created_at >= '2024-01-01')
), moved(table_name, row_key, created_at) AS (
    SELECT 'purchases', purchase_id, created_at FROM deals
    UNION ALL SELECT 'payments', payment_id, created_at FROM payments
        SEMI JOIN deals USING (purchase_id)
    UNION ALL SELECT 'reviews', review_id, created_at FROM reviews
        SEMI JOIN deals USING (purchase_id)
    UNION ALL SELECT 'products', product_id, created_at FROM products
    WHERE status IN ('sold', 'archived') AND greatest(created_at, updated_at) < '2024-01-01'
        AND product_id NOT IN (SELECT product_id FROM purchases ANTI JOIN deals USING (purchase_id))
)
SELECT table_name, row_key, {month("created_at")} AS month FROM moved
"""

# The retention action for each account. Does not cover the anonymized contact details.
ACCOUNT_RETENTION_ACTIONS = """
WITH mentions(user_id, time, busy) AS (
    SELECT seller_id, created_at, status = 'active' FROM products
    UNION ALL SELECT buyer_id, created_at, status IN ('pending', 'paid', 'shipped') FROM purchases
    UNION ALL SELECT seller_id, created_at, status IN ('pending', 'paid', 'shipped') FROM purchases
    UNION ALL SELECT reviewer_id, created_at, false FROM reviews
    UNION ALL SELECT reviewed_id, NULL, false FROM reviews
)
SELECT user_id, max(greatest(created_at, updated_at, time)) AS last_active_at,
    CASE WHEN last_active_at >= '2024-01-01' OR bool_or(busy) THEN 'kept'
        WHEN count(busy) = 0 THEN 'deleted' ELSE 'anonymized' END AS action
FROM users LEFT JOIN mentions USING (user_id) GROUP BY user_id
"""
