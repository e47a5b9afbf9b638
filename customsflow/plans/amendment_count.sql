-- Distinct references with an amended declaration among the paid rows (every payment month).
WITH paid AS (
    SELECT replace(upper(trim(reference)), '/', '') AS ref_key, coalesce(starts_with(upper(trim(declaration_code)), 'R'), false) AS amended
    FROM shipments WHERE (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) IS NOT NULL
)
SELECT count(DISTINCT CASE WHEN amended THEN ref_key END) AS amended, count(DISTINCT ref_key) AS "references" FROM paid
