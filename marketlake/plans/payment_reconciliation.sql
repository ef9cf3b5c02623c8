-- payment_reconciliation: orders of the revenue mart whose valid payments do not
-- add up to the order total, labelled unpaid, unknown_total, underpaid or overpaid.
-- uses: order_revenue, silver_payments
WITH paid AS (
    SELECT order_id, CAST(SUM(payment_value) AS DECIMAL(38, 9)) AS payments_total
    FROM silver_payments WHERE is_valid GROUP BY order_id
), joined AS (
    SELECT r.order_id, r.order_total, p.payments_total,
           CAST(p.payments_total - r.order_total AS DECIMAL(38, 9)) AS difference,
           CASE WHEN p.payments_total IS NULL THEN 'unpaid'
                WHEN r.order_total IS NULL THEN 'unknown_total'
                WHEN p.payments_total < r.order_total THEN 'underpaid'
                WHEN p.payments_total > r.order_total THEN 'overpaid' END AS status
    FROM order_revenue r LEFT JOIN paid p ON p.order_id = r.order_id
)
SELECT * FROM joined WHERE status IS NOT NULL
