-- change_detect: the orders batch landed at 2024-07-01 05:00 UTC labelled against
-- the orders stored from all earlier batches.
WITH earlier AS (
    SELECT * FROM src_orders WHERE landed_at < TIMESTAMPTZ '2024-07-01 05:00:00+00'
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
    FROM earlier
    WHERE order_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY landed_at)
), stored AS (
    SELECT * FROM keyed WHERE changes
    QUALIFY landed_at = MAX(landed_at) OVER (PARTITION BY order_id)
), batch AS (
    SELECT * FROM src_orders WHERE landed_at = TIMESTAMPTZ '2024-07-01 05:00:00+00'
)
SELECT b.order_id, b.updated_at,
       CASE WHEN s.order_id IS NULL THEN 'new'
            WHEN b.customer_id IS DISTINCT FROM s.customer_id
              OR b.order_status IS DISTINCT FROM s.order_status
              OR b.order_purchase_timestamp IS DISTINCT FROM s.order_purchase_timestamp
              OR b.order_approved_at IS DISTINCT FROM s.order_approved_at
              OR b.order_delivered_carrier_date IS DISTINCT FROM s.order_delivered_carrier_date
              OR b.order_delivered_customer_date IS DISTINCT FROM s.order_delivered_customer_date
              OR b.order_estimated_delivery_date IS DISTINCT FROM s.order_estimated_delivery_date
            THEN 'changed' ELSE 'unchanged' END AS change
FROM batch b LEFT JOIN stored s ON s.order_id = b.order_id
