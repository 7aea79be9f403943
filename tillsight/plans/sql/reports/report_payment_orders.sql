-- Orders against payment records per payment type.
SELECT
    payment_type,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_payment_records,
    round(sum(payment_value), 2)::DOUBLE AS total_payment_value,
    round(avg(payment_value)::DECIMAL(38, 12), 2)::DOUBLE AS average_payment_value,
    round(avg(payment_installments)::DECIMAL(38, 12), 2)::DOUBLE AS average_installments
FROM clean_payments
GROUP BY ALL
