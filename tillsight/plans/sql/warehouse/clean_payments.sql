-- Each exported payment once, with an exact amount and whole instalments.
SELECT * REPLACE (CASE WHEN payment_installments % 1 = 0 THEN TRY_CAST(payment_installments AS INT) END
    AS payment_installments)
FROM (
    SELECT
        order_id,
        payment_sequential,
        payment_type,
        CASE WHEN regexp_full_match(payment_installments, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(payment_installments AS DECIMAL(37, 12)) END AS payment_installments,
        CASE WHEN regexp_full_match(payment_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(payment_value AS DECIMAL(37, 12)) END AS payment_value
    FROM (SELECT DISTINCT * FROM raw_payments)
)
