-- Closed months with paid shipments whose latest run status is not done (as of 2027-01-01).
WITH months AS (
    SELECT strftime((CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END), '%Y-%m') AS month, count(*) AS layout_rows FROM shipments WHERE (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) IS NOT NULL GROUP BY 1
),
status AS (
    SELECT trim(period) AS month, arg_max(status, updated_at) AS prior_status FROM run_ledger
    WHERE regexp_full_match(trim(period), '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY 1
)
SELECT m.month, s.prior_status, m.layout_rows
FROM months m LEFT JOIN status s ON s.month = m.month
WHERE m.month < '2027-01' AND (s.prior_status IS NULL OR s.prior_status <> 'done')
