"""DuckDB queries for the expected results of streaming jobs that have no batch equivalent."""

from swapmeet.plans.sql import AWAITS_DELIVERY, total
from swapmeet.plans.upkeep.sql import PURCHASES_AFTER_EVENTS

BACKLOG_AFTER_EVENTS = f"""
SELECT purchase_id, seller_id, amount, status, paid_at,
    (DATE '2025-02-01' - paid_at::DATE)::INTEGER AS days_waiting
FROM {PURCHASES_AFTER_EVENTS} WHERE {AWAITS_DELIVERY}
"""

MATCHED_PAYMENTS = f"""
SELECT d.purchase_id, d.amount, count(payment_id) AS matched_payments,
    {total("a.amount")} AS matched_total,
    first(payment_id ORDER BY a.created_at, payment_id) AS first_payment_id,
    {total("a.amount")} >= d.amount AS covered
FROM purchases d
LEFT JOIN (FROM payments WHERE status = 'completed') a ON a.purchase_id = d.purchase_id
    AND a.created_at >= d.created_at AND a.created_at <= d.created_at + INTERVAL 72 HOUR
GROUP BY 1, 2
"""

HOURLY_STATUS_COUNTS = """
SELECT date_trunc('hour', changed_at) AS window_start, status,
    count(*) FILTER (received_at <= changed_at + INTERVAL 24 HOUR) AS on_time_events,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_events
FROM (SELECT DISTINCT * FROM purchase_changes)
WHERE changed_at IS NOT NULL AND status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
GROUP BY 1, 2
"""

FAILED_PAYMENT_BURSTS = f"""
WITH failed AS (
    SELECT buyer_id, a.amount, a.created_at AS time,
        lag(a.created_at) OVER (PARTITION BY buyer_id ORDER BY a.created_at) AS previous
    FROM payments a JOIN purchases USING (purchase_id) WHERE a.status = 'failed'
), numbered AS (
    SELECT *, sum(if(time <= previous + INTERVAL 30 MINUTE, 0, 1))
        OVER (PARTITION BY buyer_id ORDER BY time) AS burst
    FROM failed
)
SELECT buyer_id, min(time) AS burst_start, max(time) AS burst_end, count(*) AS failures,
    {total("amount")} AS attempted_amount
FROM numbered GROUP BY buyer_id, burst HAVING count(*) >= 3
"""
