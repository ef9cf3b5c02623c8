-- silver_payments: type 1 upserts of every src_payments batch, money exact.
WITH flagged AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments,
           CASE WHEN isnan(payment_value) THEN NULL
                ELSE CAST(payment_value AS DECIMAL(27, 9)) END AS payment_value,
           updated_at, landed_at
    FROM src_payments
), valid AS (
    SELECT *,
           order_id IS NOT NULL AND payment_sequential IS NOT NULL AND payment_type IS NOT NULL
           AND payment_installments IS NOT NULL AND payment_value IS NOT NULL
           AND updated_at IS NOT NULL AS is_valid
    FROM flagged
), keyed AS (
    SELECT *,
           LAG(landed_at) OVER w IS NULL
           OR payment_type IS DISTINCT FROM LAG(payment_type) OVER w
           OR payment_installments IS DISTINCT FROM LAG(payment_installments) OVER w
           OR payment_value IS DISTINCT FROM LAG(payment_value) OVER w
           AS changes
    FROM valid
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    WINDOW w AS (PARTITION BY order_id, payment_sequential ORDER BY landed_at)
)
SELECT * EXCLUDE (landed_at, changes) FROM keyed
WHERE changes
QUALIFY landed_at = MAX(landed_at) OVER (PARTITION BY order_id, payment_sequential)
UNION ALL
SELECT * EXCLUDE (landed_at) FROM valid WHERE order_id IS NULL OR payment_sequential IS NULL
