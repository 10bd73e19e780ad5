"""DuckDB SQL implementations of the market analyses."""

from swapmeet.plans.sql import (
    AWAITS_DELIVERY,
    IS_SALE,
    SALES_WITH_LISTINGS,
    SALES,
    mean,
    month,
    percent,
    ratio,
    total,
)
from swapmeet.plans.upkeep.sql import EDITS_CTE

SELLER_CONCENTRATION = f"""
WITH sellers AS (
    SELECT seller_id, count(*) AS total_sales, {total("amount")} AS revenue
    FROM {SALES} GROUP BY seller_id
)
SELECT *, row_number() OVER ranking AS position,
    (sum(revenue) OVER ranking)::DECIMAL(20,2) AS cumulative_revenue,
    {percent("sum(revenue) OVER ranking", "sum(revenue) OVER ()")} AS cumulative_percent
FROM sellers WINDOW ranking AS (ORDER BY revenue DESC, seller_id)
"""

SELLER_SCORECARD = f"""
SELECT user_id, name, stock.*, trade.*, standing.*
FROM users,
LATERAL (
    SELECT count(*) AS active_products FROM products WHERE seller_id = user_id AND status = 'active'
) stock,
LATERAL (
    SELECT count(*) FILTER ({IS_SALE}) AS total_sales, {total("amount", IS_SALE)} AS revenue,
        count(DISTINCT buyer_id) FILTER ({IS_SALE}) AS unique_buyers,
        count(*) FILTER (status = 'cancelled') AS cancelled_orders,
        count(*) FILTER ({AWAITS_DELIVERY}) AS backlog_orders
    FROM purchases WHERE seller_id = user_id
) trade,
LATERAL (
    SELECT count(*) AS reviews_received, count(*) FILTER (r.rating <= 2) AS negative_reviews,
        {mean("r.rating")} AS avg_rating_received
    FROM reviews r WHERE reviewed_id = user_id
) standing
WHERE user_id IN (SELECT seller_id FROM products UNION SELECT seller_id FROM purchases)
"""

DELIVERY_TIMES = """
SELECT seller_id, deliveries, seconds[(deliveries + 1) // 2] AS median_seconds,
    seconds[(9 * deliveries + 9) // 10] AS p90_seconds, seconds[deliveries] AS max_seconds
FROM (
    SELECT seller_id, count(*) AS deliveries,
        list_sort(list((epoch_us(delivered_at) - epoch_us(paid_at)) // 1000000)) AS seconds
    FROM purchases WHERE status = 'delivered' AND delivered_at >= paid_at GROUP BY seller_id
)
"""

TOP_SELLERS_PER_CATEGORY = f"""
WITH sellers AS (
    SELECT {month("created_at")} AS month, category, seller_id, count(*) AS total_sales,
        {total("amount")} AS revenue
    FROM {SALES_WITH_LISTINGS} GROUP BY 1, 2, 3
)
SELECT month, category,
    (row_number() OVER (PARTITION BY month, category ORDER BY revenue DESC, seller_id))::INTEGER
        AS position,
    seller_id, name AS seller, total_sales, revenue,
    {percent("revenue", "sum(revenue) OVER (PARTITION BY month, category)")} AS share_percent
FROM sellers LEFT JOIN users ON user_id = seller_id
QUALIFY position <= 5
"""

PURCHASE_FUNNEL = f"""
WITH deals AS (
    SELECT d.*, category,
        EXISTS (FROM reviews r WHERE r.purchase_id = d.purchase_id AND reviewer_id = buyer_id)
            AS has_review
    FROM purchases d JOIN products USING (product_id)
)
SELECT {month("created_at")} AS month, category, count(*) AS total_orders,
    count(*) FILTER ({IS_SALE}) AS reached_paid,
    count(*) FILTER (status IN ('shipped', 'delivered')) AS reached_shipped,
    count(*) FILTER (status = 'delivered') AS delivered,
    count(*) FILTER (status = 'delivered' AND has_review) AS reviewed,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    {percent("count(*) FILTER (status = 'delivered')", "count(*)", 5)} AS delivered_percent
FROM deals GROUP BY 1, 2
"""

LISTING_SELL_THROUGH = f"""
WITH listed AS (
    SELECT *, (
        SELECT min(greatest(s.created_at::DATE - l.created_at::DATE, 0))
        FROM {SALES} s WHERE s.product_id = l.product_id
    ) AS wait
    FROM products l
)
SELECT {month("created_at")} AS month, category, count(*) AS listings,
    count(wait) AS sold_listings, count(*) FILTER (wait <= 30) AS sold_in_30_days,
    {mean("wait")} AS avg_days_to_sale,
    {percent("count(wait)", "count(*)", 5)} AS sell_through_percent
FROM listed GROUP BY 1, 2
"""

DAILY_BACKLOG = f"""
WITH taken AS (
    FROM {SALES} WHERE paid_at IS NOT NULL AND (status != 'delivered' OR delivered_at IS NOT NULL)
), days AS (
    SELECT unnest(generate_series(min(paid_at)::DATE, DATE '2025-01-01', INTERVAL 1 DAY))::DATE
        AS day
    FROM taken
)
SELECT day, count(purchase_id) AS open_orders, {total("amount")} AS open_amount
FROM days LEFT JOIN taken ON paid_at::DATE <= day AND coalesce(delivered_at::DATE, 'infinity') > day
GROUP BY day
"""

DAILY_SALES_TREND = f"""
WITH sales AS (SELECT *, created_at::DATE AS sold_on FROM {SALES_WITH_LISTINGS}), days AS (
    SELECT category,
        unnest(
            generate_series(min(sold_on), (SELECT max(sold_on) FROM sales), INTERVAL 1 DAY)
        )::DATE AS day
    FROM sales GROUP BY category
)
SELECT d.category, day, count(*) FILTER (sold_on = day) AS total_orders,
    {total("amount", "sold_on = day")} AS revenue, count(purchase_id) AS orders_28d,
    {total("amount")} AS revenue_28d, count(DISTINCT buyer_id) AS buyers_28d
FROM days d LEFT JOIN sales s ON s.category = d.category AND sold_on >= day - 27 AND sold_on <= day
GROUP BY 1, 2
"""

SALES_CUBE = f"""
SELECT grouping(s.month, s.category, s.condition)::INTEGER AS level,
    coalesce(s.month, 'ALL') AS month, coalesce(s.category, 'ALL') AS category,
    coalesce(s.condition, 'ALL') AS condition, count(*) AS total_sales,
    {total("amount")} AS revenue, {mean("amount")} AS avg_sale_price,
    count(DISTINCT buyer_id) AS unique_buyers
FROM (SELECT *, {month("created_at")} AS month FROM {SALES_WITH_LISTINGS}) s
GROUP BY CUBE (s.month, s.category, s.condition) HAVING count(*) > 0
"""

BUYER_COHORTS = f"""
WITH sales AS (
    SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY buyer_id)) AS cohort
    FROM {SALES}
), cohorts AS (
    SELECT cohort, count(DISTINCT buyer_id) AS cohort_size FROM sales GROUP BY cohort
)
SELECT {month("cohort")} AS cohort_month,
    date_diff('month', cohort, created_at)::INTEGER AS months_since, cohort_size,
    count(DISTINCT buyer_id) AS active_buyers, {total("amount")} AS revenue,
    {percent("count(DISTINCT buyer_id)", "cohort_size", 5)} AS retention_percent
FROM sales JOIN cohorts USING (cohort) GROUP BY 1, 2, 3
"""

BOUGHT_TOGETHER = f"""
WITH bought AS (SELECT DISTINCT buyer_id, product_id FROM {SALES})
SELECT a.product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER
        AS position,
    b.product_id AS other_product_id, count(*) AS shared_buyers
FROM bought a JOIN bought b ON a.buyer_id = b.buyer_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
QUALIFY position <= 5
"""

OVERDUE_DELIVERIES = f"""
SELECT purchase_id, seller_id, amount, paid_at,
    (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(paid_at)) // 1000000 AS waited_seconds,
    p90_seconds, deliveries
FROM purchases JOIN ({DELIVERY_TIMES}) USING (seller_id)
WHERE {AWAITS_DELIVERY} AND waited_seconds > p90_seconds
"""

PRICE_CHANGE_EFFECT = f"""
WITH {EDITS_CTE}, closing AS (
    SELECT product_id, changed_at::DATE AS day,
        last(price ORDER BY changed_at, change_id) AS new_price
    FROM edits WHERE price IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT category, product_id, day, day - created_at::DATE AS age,
        coalesce((SELECT max(created_at)::DATE FROM purchases) - day, 0) AS days_left,
        new_price - coalesce(lag(new_price) OVER (PARTITION BY product_id ORDER BY day), price) step
    FROM closing JOIN products USING (product_id)
), counted AS (
    SELECT category, if(step < 0, 'cut', 'raise') AS direction,
        count(DISTINCT (product_id, day)) AS repricings,
        count(*) FILTER (day - created_at::DATE BETWEEN 1 AND 14) AS sales_before,
        count(*) FILTER (created_at::DATE - day BETWEEN 1 AND 14) AS sales_after
    FROM steps LEFT JOIN {SALES} USING (product_id) WHERE step != 0 GROUP BY ALL
), observed AS (
    SELECT category, if(step < 0, 'cut', 'raise') AS direction,
        sum(greatest(least(age, 14), 0))::BIGINT AS days_before,
        sum(greatest(least(days_left, 14), 0))::BIGINT AS days_after
    FROM steps WHERE step != 0 GROUP BY ALL
)
SELECT counted.*, {percent("sales_after - sales_before", "sales_before")} AS change_percent,
    days_before, days_after, {ratio("100 * sales_before", "days_before")} AS per_100_days_before,
    {ratio("100 * sales_after", "days_after")} AS per_100_days_after
FROM counted JOIN observed USING (category, direction)
"""
