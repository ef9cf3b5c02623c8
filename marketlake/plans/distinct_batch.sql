-- distinct_batch: landed customer rows, exact repeats (batch stamp included) removed.
SELECT DISTINCT * FROM src_customers
