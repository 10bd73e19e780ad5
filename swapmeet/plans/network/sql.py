"""Exact network results in DuckDB SQL. These compute transitive closures: small data only."""

from swapmeet.plans.sql import SALES

TRADE_COMPONENTS = f"""
WITH RECURSIVE deals AS (
    SELECT buyer_id, seller_id FROM {SALES}
    WHERE buyer_id IN (SELECT user_id FROM users) AND seller_id IN (SELECT user_id FROM users)
), links(here, there) AS (
    SELECT buyer_id, seller_id FROM deals UNION SELECT seller_id, buyer_id FROM deals
), reach(origin, user_id) AS (
    SELECT user_id, user_id FROM users
    WHERE user_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION SELECT origin, there FROM reach JOIN links ON here = user_id WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT user_id, min(origin) AS component_id FROM reach GROUP BY user_id)
"""

CIRCULAR_TRADES = f"""
WITH links AS (
    SELECT buyer_id, seller_id, count(*) AS sales, sum(amount) AS amount
    FROM {SALES} WHERE buyer_id != seller_id GROUP BY 1, 2
)
SELECT a.buyer_id AS user_a, b.buyer_id AS user_b, c.buyer_id AS user_c,
    a.sales + b.sales + c.sales AS sale_count,
    (a.amount + b.amount + c.amount)::DECIMAL(20,2) AS total_amount
FROM links a
JOIN links b ON b.buyer_id = a.seller_id
JOIN links c ON c.buyer_id = b.seller_id AND c.seller_id = a.buyer_id
WHERE a.buyer_id < b.buyer_id AND a.buyer_id < c.buyer_id
"""

REVIEW_RINGS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT reviewer_id, reviewed_id FROM reviews
    WHERE rating = 5 AND reviewer_id != reviewed_id
), reach(origin, target) AS (
    FROM links UNION SELECT origin, reviewed_id FROM reach JOIN links ON reviewer_id = target
), rings AS (
    SELECT origin AS user_id, min(target) AS ring_id, count(*) AS ring_size
    FROM (FROM reach INTERSECT SELECT target, origin FROM reach) GROUP BY origin
)
SELECT r.*, count(*) FILTER (giver.ring_id = r.ring_id) AS inside_links,
    count(*) FILTER (giver.ring_id IS DISTINCT FROM r.ring_id) AS outside_links
FROM rings r
JOIN links ON reviewed_id = r.user_id
LEFT JOIN rings giver ON giver.user_id = reviewer_id
GROUP BY ALL
"""

DUPLICATE_ACCOUNTS = """
WITH RECURSIVE contacts AS (
    SELECT user_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM users
    UNION ALL
    SELECT user_id, 'phone', ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') FROM users
), links AS (
    SELECT a.user_id AS here, b.user_id AS there
    FROM contacts a JOIN contacts b USING (kind, contact) WHERE contact != ''
), reach(origin, member) AS (
    FROM links UNION SELECT origin, there FROM reach JOIN links ON here = member
)
SELECT origin AS user_id, first(member ORDER BY created_at, member) AS main_user_id,
    count(*) AS group_size
FROM reach JOIN users ON users.user_id = member GROUP BY origin HAVING count(*) > 1
"""
