-- Third-party costs and agency fees of partner-branch shipments, by invoice month.
WITH scoped AS (
    SELECT *, strftime((CASE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%Y-%m-%d')::DATE END), '%Y-%m') AS _month FROM shipments
    WHERE contains(upper(branch), 'CORRESPONSALIAS') AND (CASE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NOT NULL
),
tpc AS (
    SELECT s.operation, s.importer, (CASE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%Y-%m-%d')::DATE END) AS payment_date, s.customs_office, s.reference,
           s.declaration, s.goods, s.declaration_code, (CASE WHEN regexp_full_match(split_part(trim(p.detail_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(p.detail_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(p.detail_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(p.detail_date), ' ', 1), '%Y-%m-%d')::DATE END) AS invoice_date, p.invoice_no, p.supplier,
           p.concept, p.uuid, p.subtotal, p.vat, p.withholding, p.total, s._month AS month
    FROM scoped s JOIN cost_payments p ON p.invoice_key = concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), '')) AND concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), '')) <> ''
),
fees AS (
    SELECT s.operation, s.importer, (CASE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.declaration_payment_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.declaration_payment_date), ' ', 1), '%Y-%m-%d')::DATE END) AS payment_date, s.customs_office, s.reference,
           s.declaration, s.goods, s.declaration_code, (CASE WHEN regexp_full_match(split_part(trim(s.invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) AS invoice_date, concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), '')) AS invoice_no,
           'AGENCIA ADUANAL' AS supplier, 'HONORARIOS DE AGENCIA' AS concept, z.uuid,
           e.subtotal, e.vat, CAST(0 AS DECIMAL(18,2)) AS withholding, coalesce(e.total, s.invoice_balance) AS total,
           e.invoice_id AS _iid, s._month AS month
    FROM scoped s
    LEFT JOIN expense_invoices e ON e.prefix || CAST(e.number AS VARCHAR) = concat(coalesce(substr(trim(s.invoice_series), 1, 1), ''), coalesce(trim(s.invoice_folio), ''))
    LEFT JOIN invoice_seals z ON z.invoice_id = e.invoice_id
),
ledger AS (
    SELECT month, operation, importer, payment_date, customs_office, reference, declaration, goods, declaration_code, invoice_date, invoice_no, supplier, concept, uuid, subtotal, vat, withholding, total FROM tpc
    WHERE NOT coalesce(contains(upper(supplier), 'TESORERIA') OR contains(upper(concept), 'RECTIFICACION DE PEDIMENTO')
                       OR contains(upper(concept), 'SERVICIOS CORRESPONSALES'), true)
    UNION ALL
    SELECT month, operation, importer, payment_date, customs_office, reference, declaration, goods, declaration_code, invoice_date, invoice_no, supplier, concept, uuid, subtotal, vat, withholding, total FROM fees
),
expense_ledger AS (
    SELECT * FROM ledger
    WHERE NOT ((starts_with(upper(trim(reference)), 'MNS') OR starts_with(upper(trim(reference)), 'LT'))
               AND coalesce(contains(upper(concept), 'IMPUESTOS AL COMERCIO EXTERIOR'), false))
)
SELECT month, operation, importer, payment_date, customs_office, reference, declaration, goods, declaration_code, invoice_date, invoice_no, supplier, concept, uuid, subtotal, vat, withholding, total FROM expense_ledger
