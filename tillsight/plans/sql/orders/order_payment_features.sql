-- The payments of each order.
SELECT
    order_id,
    count(*) AS payment_count,
    sum(payment_value)::DOUBLE AS total_payment_value,
    max(payment_installments) AS max_installments,
    avg(payment_installments) AS average_installments,
    coalesce(string_agg(DISTINCT payment_type, '|' ORDER BY payment_type), '') AS payment_types
FROM clean_payments
GROUP BY order_id
