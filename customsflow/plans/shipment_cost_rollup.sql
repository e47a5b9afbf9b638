-- Per reference: distinct shipment rows, third-party costs, fees, taxes and total.
WITH dist AS (SELECT DISTINCT * FROM shipments),
tpc AS (
    SELECT s.operation, s.importer, (CASE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%Y-%m-%d')::DATE END) AS payment_date, s.customs_office, s.reference,
           s.declaration, s.goods, s.declaration_code, (CASE WHEN regexp_full_match(split_part(trim(p.detail_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(p.detail_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(p.detail_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(p.detail_date), ' ', 1), '%Y-%m-%d')::DATE END) AS invoice_date, p.invoice_no, p.supplier,
           p.concept, p.uuid, p.subtotal, p.vat, p.withholding, p.total
    FROM dist s JOIN cost_payments p ON p.invoice_key = concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), '')) AND concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), '')) <> ''
),
fees AS (
    SELECT s.operation, s.importer, (CASE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%Y-%m-%d')::DATE END) AS payment_date, s.customs_office, s.reference,
           s.declaration, s.goods, s.declaration_code, (CASE WHEN regexp_full_match(split_part(trim(s.invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) AS invoice_date, concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), '')) AS invoice_no,
           'AGENCIA ADUANAL' AS supplier, 'HONORARIOS DE AGENCIA' AS concept, z.uuid,
           e.subtotal, e.vat, CAST(0 AS DECIMAL(18,2)) AS withholding, coalesce(e.total, s.invoice_balance) AS total,
           e.invoice_id AS _iid
    FROM dist s
    LEFT JOIN expense_invoices e ON e.prefix || CAST(e.number AS VARCHAR) = concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), ''))
    LEFT JOIN invoice_seals z ON z.invoice_id = e.invoice_id
),
base AS (SELECT replace(upper(trim(reference)), '/', '') AS ref_key, count(*) AS shipment_rows, sum((coalesce(duty, 0) + coalesce(surcharge, 0) + coalesce(processing_fee, 0) + coalesce(vat, 0) + coalesce(prevalidation, 0) + coalesce(prevalidation_vat, 0))) AS taxes FROM dist GROUP BY 1),
t AS (SELECT replace(upper(trim(reference)), '/', '') AS ref_key, sum(total) AS v FROM tpc GROUP BY 1),
f AS (SELECT replace(upper(trim(reference)), '/', '') AS ref_key, sum(total) AS v FROM fees GROUP BY 1)
SELECT b.ref_key, b.shipment_rows, CAST(coalesce(t.v, 0) AS DECIMAL(28,2)) AS third_party,
       CAST(coalesce(f.v, 0) AS DECIMAL(28,2)) AS fees, CAST(coalesce(b.taxes, 0) AS DECIMAL(28,2)) AS taxes,
       CAST(coalesce(t.v, 0) + coalesce(f.v, 0) + coalesce(b.taxes, 0) AS DECIMAL(28,2)) AS total
FROM base b LEFT JOIN t ON t.ref_key = b.ref_key LEFT JOIN f ON f.ref_key = b.ref_key
