-- Volume, value and instalments per payment type.
SELECT
    payment_type,
    count(*) AS total_transactions,
    round(sum(payment_value), 2)::DOUBLE AS total_payment_value,
    round(avg(payment_value)::DECIMAL(38, 12), 2)::DOUBLE AS average_payment_value,
    round(avg(payment_installments)::DECIMAL(38, 12), 2)::DOUBLE AS average_installments,
    max(payment_installments) AS max_installments
FROM clean_payments
GROUP BY ALL
