-- Third-party costs paid and billed per broker invoice.
WITH paid AS (
    SELECT trim(invoice_key) AS k, count(*) AS cost_lines, sum(total) AS paid
    FROM (SELECT DISTINCT * FROM cost_payments) p WHERE trim(invoice_key) <> '' GROUP BY 1
),
billed AS (
    SELECT trim(invoice_no) AS k, sum(third_party) AS billed
    FROM (SELECT DISTINCT * FROM receivables) r
    WHERE trim(invoice_no) <> '' AND upper(trim(status)) IN ('FACTURADA', 'PAGADA') GROUP BY 1
),
joined AS (
    SELECT coalesce(p.k, b.k) AS invoice_key, coalesce(cost_lines, 0) AS cost_lines,
           CAST(coalesce(paid, 0) AS DECIMAL(28,2)) AS paid, CAST(coalesce(billed, 0) AS DECIMAL(28,2)) AS billed,
           b.k IS NULL AS unbilled, p.k IS NULL AS no_cost
    FROM paid p FULL JOIN billed b ON b.k = p.k
)
SELECT invoice_key, cost_lines, paid, billed, CAST(paid - billed AS DECIMAL(28,2)) AS gap,
       CASE WHEN unbilled THEN 'unbilled' WHEN no_cost THEN 'no_cost' WHEN paid > billed THEN 'short'
            WHEN paid < billed THEN 'over' ELSE 'even' END AS state
FROM joined
