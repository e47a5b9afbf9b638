-- Cost lines whose invoice key matches no shipment, grouped by key.
WITH keys AS (SELECT DISTINCT concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), '')) AS k FROM shipments s)
SELECT p.invoice_key, count(*) AS lines, CAST(sum(p.total) AS DECIMAL(28,2)) AS total,
       count(DISTINCT upper(trim(p.supplier))) AS suppliers
FROM cost_payments p
WHERE p.invoice_key IS NULL OR p.invoice_key = '' OR p.invoice_key NOT IN (SELECT k FROM keys WHERE k <> '')
GROUP BY 1
