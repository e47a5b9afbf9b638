-- First client name and first non-NULL credit days per client in date order.
WITH rows_ AS (
    SELECT upper(trim(client)) AS client_key, client, credit_days, invoice_no, (CASE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) AS d
    FROM receivables WHERE upper(trim(status)) = 'FACTURADA' AND client IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY d, invoice_no, client) AS rn,
           row_number() OVER (PARTITION BY client_key ORDER BY credit_days IS NULL, d, invoice_no, credit_days) AS rc
    FROM rows_
)
SELECT client_key, max(CASE WHEN rn = 1 THEN client END) AS client_name,
       max(CASE WHEN rc = 1 THEN credit_days END) AS credit_days, count(*) AS invoices
FROM ordered GROUP BY 1
