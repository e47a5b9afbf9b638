-- One agency-fee row per shipment row with invoice amounts and stamp UUID.
WITH fees AS (
    SELECT s.operation, s.importer, (CASE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%Y-%m-%d')::DATE END) AS payment_date, s.customs_office, s.reference,
           s.declaration, s.goods, s.declaration_code, (CASE WHEN regexp_full_match(split_part(trim(s.invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) AS invoice_date, concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), '')) AS invoice_no,
           'AGENCIA ADUANAL' AS supplier, 'HONORARIOS DE AGENCIA' AS concept, z.uuid,
           e.subtotal, e.vat, CAST(0 AS DECIMAL(18,2)) AS withholding, coalesce(e.total, s.invoice_balance) AS total,
           e.invoice_id AS _iid
    FROM shipments s
    LEFT JOIN expense_invoices e ON e.prefix || CAST(e.number AS VARCHAR) = concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), ''))
    LEFT JOIN invoice_seals z ON z.invoice_id = e.invoice_id
)
SELECT operation, importer, payment_date, customs_office, reference, declaration, goods, declaration_code, invoice_date, invoice_no, supplier, concept, uuid, subtotal, vat, withholding, total FROM fees
