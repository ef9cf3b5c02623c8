-- buyer_orders: valid, non-canceled orders with the person (customer_unique_id of the
-- active customer version) who placed them.
-- uses: silver_orders, silver_customers
SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id
FROM silver_orders o
JOIN silver_customers c ON c.customer_id = o.customer_id AND c.is_active
WHERE o.is_valid AND o.order_status <> 'canceled' AND c.customer_unique_id IS NOT NULL
