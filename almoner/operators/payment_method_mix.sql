-- Donations per donor type and payment method; the share is of transaction counts.
WITH g AS (
    SELECT o.donor_type, d.payment_method, count(*) AS transaction_count, sum(d.amount) AS total_amount
    FROM donation d JOIN donor o ON o.donor_id = d.donor_id
    GROUP BY o.donor_type, d.payment_method
), w AS (SELECT *, sum(transaction_count) OVER (PARTITION BY donor_type) AS type_n FROM g)
SELECT donor_type, payment_method, transaction_count, total_amount,
       CASE WHEN (CAST(type_n AS HUGEINT)) <> 0 THEN CAST(sign(CAST(transaction_count AS HUGEINT) * 10000) * sign(CAST(type_n AS HUGEINT)) * ((2 * abs(CAST(transaction_count AS HUGEINT) * 10000) + abs(CAST(type_n AS HUGEINT))) // (2 * abs(CAST(type_n AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS pct_within_type
FROM w ORDER BY donor_type NULLS LAST, total_amount DESC NULLS FIRST, payment_method NULLS LAST
