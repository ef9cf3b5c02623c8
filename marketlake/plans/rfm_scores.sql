-- rfm_scores: per person, whole days from the last purchase to 2025-01-01 UTC,
-- distinct orders, and the sum of their order totals.
-- uses: buyer_orders, order_revenue
SELECT b.customer_unique_id,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(MAX(b.order_purchase_timestamp))) / 86400000000.0) AS BIGINT) AS recency_days,
       CAST(COUNT(DISTINCT b.order_id) AS BIGINT) AS frequency,
       CAST(COALESCE(SUM(r.order_total), 0) AS DECIMAL(38, 9)) AS monetary
FROM buyer_orders b LEFT JOIN order_revenue r ON r.order_id = b.order_id
WHERE b.order_purchase_timestamp IS NOT NULL
GROUP BY b.customer_unique_id
