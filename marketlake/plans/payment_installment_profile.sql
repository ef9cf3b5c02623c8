-- payment_installment_profile: valid payments per type and installments.
-- uses: silver_payments
SELECT payment_type, payment_installments, CAST(COUNT(*) AS BIGINT) AS payment_count,
       CAST(SUM(payment_value) AS DECIMAL(38, 9)) AS total_value,
       CAST(SUM(payment_value) AS DOUBLE) / COUNT(*) AS avg_value
FROM silver_payments WHERE is_valid
GROUP BY payment_type, payment_installments
