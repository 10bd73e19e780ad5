"""The standard reports in DuckDB's SQL, rows in the same order."""

from swapmeet.plans.sql import (
    AWAITS_DELIVERY,
    SALES_WITH_LISTINGS,
    SALES,
    mean,
    month,
    percent,
    total,
)

_PURCHASE_DETAILS = """(
    SELECT d.*, l.title, l.category, l.price, s.name AS seller, b.name AS buyer
    FROM purchases d, products l, users s, users b
    WHERE l.product_id = d.product_id AND s.user_id = d.seller_id AND b.user_id = d.buyer_id
)"""

_ACTIVE_COUNT = (
    "(SELECT count(*) FROM products WHERE seller_id = user_id AND status = 'active')"
)
_PURCHASE_COUNT = "(SELECT count(*) FROM purchases WHERE buyer_id = user_id)"

ABOVE_CATEGORY_AVERAGE = f"""
WITH categories AS (
    SELECT category, count(*) AS n, sum(price) AS prices, {mean("price")} AS avg_category_price
    FROM products GROUP BY category
)
SELECT title, category, price, name AS seller_name, avg_category_price
FROM products JOIN categories USING (category) JOIN users ON user_id = seller_id
WHERE status = 'active' AND price::DECIMAL(30,2) * n > prices
ORDER BY category, price DESC, product_id
"""

TWO_SIDED_USERS = f"""
SELECT *, products_for_sale + purchases_made AS total_activity
FROM (
    SELECT user_id, name, email, rating,
        {_ACTIVE_COUNT} AS products_for_sale, {_PURCHASE_COUNT} AS purchases_made
    FROM users
)
WHERE least(products_for_sale, purchases_made) > 0
ORDER BY total_activity DESC, user_id
"""

TOP_SALES = f"""
SELECT title, category, amount AS sold_price, seller, buyer, created_at AS sold_date
FROM {_PURCHASE_DETAILS} WHERE status = 'delivered'
ORDER BY amount DESC, purchase_id LIMIT 5
"""

SELLER_INVENTORY = f"""
SELECT user_id, name, rating, count(*) AS active_products,
    {mean("price")} AS avg_product_price, {total("price")} AS total_inventory_value
FROM users JOIN products ON seller_id = user_id WHERE status = 'active'
GROUP BY ALL ORDER BY active_products DESC, user_id
"""

DELIVERY_BACKLOG = f"""
SELECT purchase_id, title AS product_name, seller, buyer, amount, paid_at,
    date_diff('day', paid_at::DATE, DATE '2025-01-01')::INTEGER AS days_waiting
FROM {_PURCHASE_DETAILS} WHERE {AWAITS_DELIVERY}
ORDER BY days_waiting DESC NULLS FIRST, purchase_id
"""

CATEGORY_SALES = f"""
SELECT category, count(*) AS total_sales, {total("amount")} AS total_revenue,
    {mean("amount")} AS avg_sale_price, count(DISTINCT product_id) AS unique_products_sold
FROM {SALES_WITH_LISTINGS} GROUP BY category ORDER BY total_sales DESC, category
"""

TOP_RATED_USER_ACTIVITY = f"""
SELECT user_id, name, rating,
    {_ACTIVE_COUNT} AS products_on_sale,
    {_PURCHASE_COUNT} AS total_purchases,
    (SELECT count(*) FROM reviews WHERE reviewer_id = user_id) AS reviews_written,
    (SELECT {mean("r.rating")} FROM reviews r WHERE reviewer_id = user_id) AS avg_rating_given
FROM users WHERE rating >= 4.8 ORDER BY rating DESC, user_id
"""

DISCOUNTED_SALES = f"""
SELECT title, price AS listed_price, amount AS sold_price,
    {percent("price - amount", "price")} AS discount_percent, seller, buyer
FROM {_PURCHASE_DETAILS} WHERE status = 'delivered' AND amount < price
ORDER BY discount_percent DESC NULLS FIRST, purchase_id
"""

NEGATIVE_REVIEW_ALERTS = """
SELECT review_id, r.rating, comment, author.name AS reviewer, subject.name AS reviewed_user,
    title AS product_name, r.created_at
FROM reviews r
JOIN purchases USING (purchase_id)
JOIN products USING (product_id)
JOIN users author ON author.user_id = reviewer_id
JOIN users subject ON subject.user_id = reviewed_id
WHERE r.rating <= 2
"""

NEGATIVE_REVIEWS = f"""
SELECT * EXCLUDE (review_id) FROM ({NEGATIVE_REVIEW_ALERTS})
ORDER BY rating, created_at DESC, review_id
"""

MONTHLY_METRICS = f"""
    {month("created_at")} AS month, count(*) AS total_orders, {total("amount")} AS revenue,
    {mean("amount")} AS avg_order_value,
    count(DISTINCT buyer_id) AS unique_buyers, count(DISTINCT seller_id) AS active_sellers
"""

MONTHLY_SALES = f"SELECT {MONTHLY_METRICS} FROM {SALES} GROUP BY 1 ORDER BY 1 DESC"

PUBLISHED_CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count,
        coalesce(sum({column}), 0)::DECIMAL(28,2) AS control_total
    FROM ({statement})
    """
    for name, column, statement in (
        ("above_category_average", "price", ABOVE_CATEGORY_AVERAGE),
        ("two_sided_users", "total_activity", TWO_SIDED_USERS),
        ("top_sales", "sold_price", TOP_SALES),
        ("seller_inventory", "total_inventory_value", SELLER_INVENTORY),
        ("delivery_backlog", "days_waiting", DELIVERY_BACKLOG),
        ("category_sales", "total_revenue", CATEGORY_SALES),
        ("top_rated_user_activity", "reviews_written", TOP_RATED_USER_ACTIVITY),
        ("discounted_sales", "discount_percent", DISCOUNTED_SALES),
        ("negative_reviews", "rating", NEGATIVE_REVIEWS),
        ("monthly_sales", "revenue", MONTHLY_SALES),
    )
)
