-- silver_orders: type 1 upserts of every src_orders batch, in landed_at order.
-- Per order_id the stored row is the last batch row that changed a tracked
-- column against the row before it; NULL ids are inserted every time.
WITH flagged AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date,
           order_estimated_delivery_date, updated_at, landed_at,
           order_id IS NOT NULL AND customer_id IS NOT NULL
               AND order_purchase_timestamp IS NOT NULL AS is_valid
    FROM src_orders
), keyed AS (
    SELECT *,
           LAG(landed_at) OVER w IS NULL
           OR customer_id IS DISTINCT FROM LAG(customer_id) OVER w
           OR order_status IS DISTINCT FROM LAG(order_status) OVER w
           OR order_purchase_timestamp IS DISTINCT FROM LAG(order_purchase_timestamp) OVER w
           OR order_approved_at IS DISTINCT FROM LAG(order_approved_at) OVER w
           OR order_delivered_carrier_date IS DISTINCT FROM LAG(order_delivered_carrier_date) OVER w
           OR order_delivered_customer_date IS DISTINCT FROM LAG(order_delivered_customer_date) OVER w
           OR order_estimated_delivery_date IS DISTINCT FROM LAG(order_estimated_delivery_date) OVER w
           AS changes
    FROM flagged
    WHERE order_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY landed_at)
)
SELECT * EXCLUDE (landed_at, changes) FROM keyed
WHERE changes
QUALIFY landed_at = MAX(landed_at) OVER (PARTITION BY order_id)
UNION ALL
SELECT * EXCLUDE (landed_at) FROM flagged WHERE order_id IS NULL
