-- validity_flag: every landed order row, flagged valid when order id, customer id
-- and purchase time are all present.
SELECT *,
       order_id IS NOT NULL AND customer_id IS NOT NULL
       AND order_purchase_timestamp IS NOT NULL AS is_valid
FROM src_orders
