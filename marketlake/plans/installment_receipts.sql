-- installment_receipts: payments spread over monthly parts of whole cents, the first with the rest.
-- uses: silver_payments, silver_orders
WITH paid AS (
    SELECT p.payment_type, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS start,
           greatest(p.payment_installments, 1) AS parts, CAST(p.payment_value * 1000000000 AS HUGEINT) AS nanos
    FROM silver_payments p JOIN silver_orders o USING (order_id)
    WHERE p.is_valid AND o.order_purchase_timestamp IS NOT NULL AND o.order_status <> 'canceled'
), due AS (
    SELECT payment_type, start, parts, nanos, nanos // parts // 10000000 * 10000000 AS part, unnest(range(parts)) AS after FROM paid
)
SELECT CAST(start + to_months(CAST(after AS INTEGER)) AS DATE) AS month, payment_type, COUNT(*) AS part_count,
       CAST(SUM(CASE WHEN after = 0 THEN nanos - part * (parts - 1) ELSE part END) AS DECIMAL(38, 0)) * 0.000000001 AS total_due
FROM due GROUP BY 1, 2
