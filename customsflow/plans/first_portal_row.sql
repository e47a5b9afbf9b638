-- First portal row per reference key and parsed amount.
WITH portal_keyed AS (
    SELECT * EXCLUDE (amount), replace(upper(trim(reference)), '/', '') AS reference_key,
           coalesce(CAST(round_even(TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount
    FROM portal_costs
),
portal_first AS (
    SELECT reference_key, amount, row_no, reference, goods, invoice_no, supplier, payment_date,
           count(*) OVER (PARTITION BY reference_key, amount) AS duplicates
    FROM portal_keyed
    QUALIFY row_number() OVER (PARTITION BY reference_key, amount ORDER BY row_no) = 1
)
SELECT reference_key, amount, row_no, reference, goods, invoice_no, supplier, payment_date, duplicates FROM portal_first
