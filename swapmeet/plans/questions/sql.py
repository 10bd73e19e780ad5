"""DuckDB SQL equivalents of the common analytical queries."""

from swapmeet.plans.sql import (
    AWAITS_DELIVERY,
    IS_SALE,
    SALES,
    mean,
    month,
    percent,
    total,
)

ALL_PURCHASES = "SELECT * FROM purchases"

PRICE_LIST = (
    "SELECT product_id, title AS product_name, price AS listed_price FROM products"
)

ACTIVE_LISTINGS = (
    "SELECT product_id, category, title, price FROM products WHERE status = 'active'"
)

EXTREME_REVIEWS = (
    "SELECT review_id, reviewed_id, rating FROM reviews WHERE rating NOT IN (3, 4)"
)

ALL_SALES = f"SELECT purchase_id, status, amount FROM {SALES}"

PURCHASES_WITHOUT_DELIVERY = """
SELECT purchase_id, status, paid_at FROM purchases WHERE delivered_at IS NULL
"""

PURCHASES_AWAITING_DELIVERY = f"""
SELECT purchase_id, status, delivered_at FROM purchases WHERE {AWAITS_DELIVERY}
"""

PURCHASES_BY_PAYMENT_TIME = """
SELECT purchase_id, status, paid_at FROM purchases ORDER BY paid_at DESC NULLS FIRST, purchase_id
"""

MOST_EXPENSIVE_LISTINGS = f"{ACTIVE_LISTINGS} ORDER BY price DESC, product_id LIMIT 5"

ROUNDED_PRICES = (
    "SELECT product_id, price, round(price)::DECIMAL(9,0) AS whole_price FROM products"
)

EARNED_AMOUNTS = (
    f"SELECT purchase_id, status, if({IS_SALE}, amount, NULL) AS earned FROM purchases"
)

ACCOUNT_AGES = """
SELECT user_id, DATE '2025-01-01' AS as_of, (as_of - created_at::DATE)::INTEGER AS age_days
FROM users
"""

DAYS_TO_DELIVERY = """
SELECT purchase_id, (delivered_at::DATE - created_at::DATE)::INTEGER AS days FROM purchases
"""

LISTINGS_WITH_SELLER = """
SELECT product_id, title, name AS seller FROM products JOIN users ON user_id = seller_id
"""

PURCHASE_PARTIES = """
SELECT purchase_id, s.name AS seller, b.name AS buyer
FROM purchases JOIN users s ON s.user_id = seller_id JOIN users b ON b.user_id = buyer_id
"""

PAYMENT_DETAILS = f"""
SELECT payment_id, payments.amount, title, seller, buyer
FROM payments
JOIN purchases USING (purchase_id)
JOIN products USING (product_id)
JOIN ({PURCHASE_PARTIES}) USING (purchase_id)
"""

PURCHASES_WITH_REVIEWS = """
SELECT purchase_id, status, review_id, rating FROM purchases LEFT JOIN reviews USING (purchase_id)
"""

USERS_WITH_ACTIVE_LISTINGS = """
SELECT user_id, name, product_id, price
FROM users LEFT JOIN products ON seller_id = user_id AND status = 'active'
"""

PURCHASES_ABOVE_LIST_PRICE = """
SELECT purchase_id, amount, price FROM purchases JOIN products USING (product_id)
WHERE amount > price
"""

PRICE_GAPS = f"""
SELECT purchase_id, price - amount AS gap, {percent("price - amount", "price")} AS gap_percent
FROM purchases JOIN products USING (product_id)
"""

LISTINGS_WITH_CATEGORY_MEAN = f"""
SELECT product_id, category, price,
    (SELECT {mean("peer.price")} FROM products peer WHERE peer.category = l.category)
        AS avg_category_price
FROM products l
"""

PURCHASES_ABOVE_SELLER_MEAN = """
SELECT purchase_id, seller_id, amount FROM purchases
WINDOW seller AS (PARTITION BY seller_id)
QUALIFY amount::DECIMAL(30,2) * count(*) OVER seller > sum(amount) OVER seller
"""

LISTING_COUNTS = """
SELECT category, condition, status, count(*) AS listings FROM products GROUP BY ALL
"""

USERS_PER_STAR = (
    "SELECT floor(rating)::INTEGER AS stars, count(*) AS users FROM users GROUP BY 1"
)

COMMENTS_PER_USER = """
SELECT user_id, count(review_id) AS reviews, count(comment) AS comments
FROM users LEFT JOIN reviews ON reviewer_id = user_id GROUP BY user_id
"""

PARTICIPANTS_PER_STATUS = """
SELECT status, count(DISTINCT buyer_id) AS buyers, count(DISTINCT seller_id) AS sellers,
    count(DISTINCT product_id) AS listings
FROM purchases GROUP BY status
"""

ACTIVE_SELLERS_PER_CATEGORY = """
SELECT category, count(DISTINCT seller_id) FILTER (status = 'active') AS active_sellers
FROM products GROUP BY category
"""

PAYMENT_AMOUNTS_PER_STATUS = f"""
SELECT status, {total("amount")} AS total_amount FROM payments GROUP BY status
"""

MEAN_SCORE_RECEIVED = (
    f"SELECT reviewed_id, {mean('rating')} AS avg_rating FROM reviews GROUP BY 1"
)

REPEAT_BUYERS = """
SELECT buyer_id AS user_id, count(*) AS purchases_made FROM purchases GROUP BY 1 HAVING count(*) > 1
"""

PURCHASE_FREQUENCIES = """
SELECT purchases_made, count(*) AS buyers
FROM (SELECT count(*) AS purchases_made FROM purchases GROUP BY buyer_id) GROUP BY 1
"""

ORDERS_PER_DAY = (
    "SELECT created_at::DATE AS day, count(*) AS orders FROM purchases GROUP BY 1"
)

SIGNUPS_PER_MONTH = """
SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS signups
FROM users GROUP BY 1
"""

REVIEWS_PER_MONTH = f"""
SELECT {month("created_at")} AS month, count(*) AS reviews FROM reviews GROUP BY 1
"""
