-- Third-party cost totals per supplier, concept and invoice month.
WITH tpc AS (
    SELECT s.operation, s.importer, (CASE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%Y-%m-%d')::DATE END) AS payment_date, s.customs_office, s.reference,
           s.declaration, s.goods, s.declaration_code, (CASE WHEN regexp_full_match(split_part(trim(p.detail_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(p.detail_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(p.detail_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(p.detail_date), ' ', 1), '%Y-%m-%d')::DATE END) AS invoice_date, p.invoice_no, p.supplier,
           p.concept, p.uuid, p.subtotal, p.vat, p.withholding, p.total
    FROM shipments s JOIN cost_payments p ON p.invoice_key = concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), '')) AND concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), '')) <> ''
)
SELECT upper(trim(supplier)) AS supplier, upper(trim(concept)) AS concept, strftime(invoice_date, '%Y-%m') AS month,
       count(*) AS lines, count(DISTINCT replace(upper(trim(reference)), '/', '')) AS "references",
       CAST(sum(coalesce(subtotal, 0)) AS DECIMAL(28,2)) AS subtotal, CAST(sum(coalesce(vat, 0)) AS DECIMAL(28,2)) AS vat,
       CAST(sum(coalesce(withholding, 0)) AS DECIMAL(28,2)) AS withholding, CAST(sum(coalesce(total, 0)) AS DECIMAL(28,2)) AS total
FROM tpc GROUP BY 1, 2, 3
