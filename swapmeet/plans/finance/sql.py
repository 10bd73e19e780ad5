"""DuckDB reference queries for the finance jobs."""

from swapmeet.plans.sql import IS_SALE, mean, month, percent, total

_COMPLETED_PAYMENTS = "(SELECT * FROM payments WHERE status = 'completed')"

PAYMENT_RECONCILIATION = f"""
WITH totals AS (
    SELECT purchase_id, due, count(payment_id) AS attempts,
        {total("amount", "status = 'completed'")} AS completed_total,
        {total("amount", "status = 'refunded'")} AS refunded_total
    FROM (SELECT purchase_id, if({IS_SALE}, amount, 0)::DECIMAL(10,2) AS due FROM purchases)
    LEFT JOIN payments USING (purchase_id) GROUP BY 1, 2
)
SELECT *, (completed_total - due)::DECIMAL(20,2) AS difference,
    CASE WHEN completed_total = due THEN 'settled'
        WHEN completed_total > due THEN 'overpaid'
        WHEN purchase_id IN (SELECT purchase_id FROM {_COMPLETED_PAYMENTS}) THEN 'underpaid'
        ELSE 'unpaid'
    END AS verdict
FROM totals
"""

DUPLICATE_PAYMENTS = f"""
SELECT payment_id, purchase_id, amount, previous_payment_id, gap // 1000000 AS gap_seconds
FROM (
    SELECT *, lag(payment_id) OVER alike AS previous_payment_id,
        epoch_us(created_at) - epoch_us(lag(created_at) OVER alike) AS gap
    FROM {_COMPLETED_PAYMENTS}
    WINDOW alike AS (PARTITION BY purchase_id, amount, method ORDER BY created_at, payment_id)
)
WHERE gap <= 600 * 1000000
"""

PAYMENT_METHOD_PERFORMANCE = f"""
SELECT {month("created_at")} AS month, lower(trim(method, ' ')) AS method, count(*) AS attempts,
    count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'refunded') AS refunded,
    {total("amount", "status = 'completed'")} AS completed_amount,
    {percent("count(*) FILTER (status = 'failed')", "count(*)", 5)} AS failure_percent,
    count(*) FILTER (status = 'failed' AND paid_later) AS recovered
FROM (
    SELECT *, EXISTS (
        FROM {_COMPLETED_PAYMENTS} c WHERE c.purchase_id = a.purchase_id AND c.created_at >= a.created_at
    ) AS paid_later
    FROM payments a
)
GROUP BY 1, 2
"""

SELLER_LEDGER = f"""
SELECT payment_id, seller_id, c.created_at, c.amount, row_number() OVER entries AS entry_no,
    (sum(c.amount) OVER entries)::DECIMAL(20,2) AS running_total
FROM {_COMPLETED_PAYMENTS} c JOIN purchases USING (purchase_id)
WINDOW entries AS (PARTITION BY seller_id ORDER BY c.created_at, payment_id)
"""

PURCHASE_FACTS = f"""
SELECT purchase_id, {month("d.created_at")} AS month, d.status, d.amount, title, category,
    price AS listed_price, s.name AS seller, b.name AS buyer,
    (SELECT count(*) FROM payments a WHERE a.purchase_id = d.purchase_id) AS payment_attempts,
    (SELECT {total("c.amount")} FROM {_COMPLETED_PAYMENTS} c WHERE c.purchase_id = d.purchase_id)
        AS completed_total,
    (SELECT count(*) FROM reviews r WHERE r.purchase_id = d.purchase_id) AS review_count,
    (SELECT {mean("r.rating")} FROM reviews r WHERE r.purchase_id = d.purchase_id)
        AS avg_review_rating
FROM purchases d
LEFT JOIN products USING (product_id)
LEFT JOIN users s ON s.user_id = d.seller_id
LEFT JOIN users b ON b.user_id = d.buyer_id
"""

_DELIVERY_COUNT = (
    "(SELECT count(*) FROM purchases WHERE product_id = l.product_id AND {})".format(
        "purchases.status = 'delivered'"
    )
)
_PURCHASES_WITH_PRODUCTS = "purchases d JOIN products l USING (product_id)"
_PAYMENTS_WITH_PURCHASES = "payments a JOIN purchases d USING (purchase_id)"
_REVIEWS_WITH_PURCHASES = "reviews r JOIN purchases d USING (purchase_id)"

CONSISTENCY_AUDIT = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {table[:-1]}_id AS row_key, '{rule}' AS rule FROM {from_clause}"
    for table, rule, from_clause in (
        ("products", "delivered_twice", f"products l WHERE {_DELIVERY_COUNT} >= 2"),
        (
            "products",
            "active_but_delivered",
            f"products l WHERE l.status = 'active' AND {_DELIVERY_COUNT} >= 1",
        ),
        (
            "purchases",
            "seller_mismatch",
            f"{_PURCHASES_WITH_PRODUCTS} WHERE d.seller_id != l.seller_id",
        ),
        (
            "purchases",
            "before_listing",
            f"{_PURCHASES_WITH_PRODUCTS} WHERE d.created_at < l.created_at",
        ),
        (
            "purchases",
            "missing_paid_at",
            f"purchases WHERE {IS_SALE} AND paid_at IS NULL",
        ),
        (
            "purchases",
            "delivery_mismatch",
            "purchases WHERE (status = 'delivered') != (delivered_at IS NOT NULL)",
        ),
        (
            "purchases",
            "delivered_before_paid",
            "purchases WHERE delivered_at < paid_at",
        ),
        (
            "payments",
            "amount_mismatch",
            f"{_PAYMENTS_WITH_PURCHASES} WHERE a.status = 'completed' AND a.amount != d.amount",
        ),
        (
            "payments",
            "before_purchase",
            f"{_PAYMENTS_WITH_PURCHASES} WHERE a.created_at < d.created_at",
        ),
        ("reviews", "self_review", "reviews WHERE reviewer_id = reviewed_id"),
        (
            "reviews",
            "outsider",
            f"{_REVIEWS_WITH_PURCHASES} WHERE NOT [reviewer_id, reviewed_id] <@ [buyer_id, seller_id]",
        ),
        (
            "reviews",
            "before_purchase",
            f"{_REVIEWS_WITH_PURCHASES} WHERE r.created_at < d.created_at",
        ),
    )
)

PRICE_OUTLIERS = """
WITH peers AS (
    SELECT category, condition, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM products WHERE price > 0 GROUP BY 1, 2
)
SELECT product_id, category, condition, price, median_price,
    if(price > median_price, 'high', 'low') AS direction
FROM products JOIN peers USING (category, condition)
WHERE status = 'active' AND (price > 20 * median_price OR 20 * price < median_price)
"""

DUPLICATE_ORDERS = """
SELECT purchase_id, product_id, buyer_id, seller_id, amount, status, previous_purchase_id,
    gap // 1000000 AS gap_seconds
FROM (
    SELECT *, lag(purchase_id) OVER alike AS previous_purchase_id,
        epoch_us(created_at) - epoch_us(lag(created_at) OVER alike) AS gap
    FROM purchases
    WINDOW alike AS (
        PARTITION BY product_id, buyer_id, seller_id, amount ORDER BY created_at, purchase_id
    )
)
WHERE gap <= 600 * 1000000
"""
