-- Last non-NULL payment date and goods overwrite every row of a declaration.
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
),
portal_keyed AS (
    SELECT * EXCLUDE (amount), replace(upper(trim(reference)), '/', '') AS reference_key,
           coalesce(CAST(round_even(TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount
    FROM portal_costs
),
portal_first AS (
    SELECT reference_key, amount, row_no, reference, goods, invoice_no, supplier, payment_date,
           count(*) OVER (PARTITION BY reference_key, amount) AS duplicates
    FROM portal_keyed
    QUALIFY row_number() OVER (PARTITION BY reference_key, amount ORDER BY row_no) = 1
),
overlay AS (
    SELECT l.month, l.reference, l.declaration, l.operation, l.invoice_date,
           CASE WHEN p.reference_key IS NOT NULL AND trim(p.invoice_no) <> '' THEN p.invoice_no ELSE l.invoice_no END AS invoice_no,
           l.uuid,
           CASE WHEN p.reference_key IS NOT NULL AND trim(p.supplier) <> '' THEN p.supplier ELSE l.supplier END AS supplier,
           l.concept,
           CASE WHEN p.reference_key IS NOT NULL AND (CASE WHEN regexp_full_match(split_part(trim(p.payment_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(p.payment_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(p.payment_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(p.payment_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NOT NULL THEN (CASE WHEN regexp_full_match(split_part(trim(p.payment_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(p.payment_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(p.payment_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(p.payment_date), ' ', 1), '%Y-%m-%d')::DATE END) ELSE l.payment_date END AS payment_date,
           CASE WHEN p.reference_key IS NOT NULL AND trim(p.goods) <> '' THEN p.goods ELSE l.goods END AS goods,
           l.total, p.reference_key IS NOT NULL AS overlaid
    FROM expense_ledger l
    LEFT JOIN portal_first p ON p.reference_key = replace(upper(trim(l.reference)), '/', '') AND p.amount = l.total
),
doc_lines AS (
    SELECT path, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS n
    FROM declaration_docs WHERE text IS NOT NULL
),
doc_items AS (
    SELECT a.path, string_agg(trim(b.line), ' / ' ORDER BY a.n) AS goods
    FROM doc_lines a JOIN doc_lines b ON b.path = a.path AND b.n = a.n + 1
    WHERE regexp_matches(a.line, '^[0-9]+ [0-9]{8}([^0-9]|$)')
    GROUP BY a.path
),
documents AS (
    SELECT d.path AS file,
           CASE WHEN regexp_extract(regexp_extract(d.path, '[^/]*$'), '^([A-Za-z]+[0-9]+)', 1) <> ''
                THEN upper(regexp_extract(regexp_extract(d.path, '[^/]*$'), '^([A-Za-z]+[0-9]+)', 1))
                ELSE regexp_replace(regexp_extract(d.path, '[^/]*$'), '(?i)\.pdf$', '') END AS reference,
           nullif(regexp_replace(regexp_extract(d.text, '(?i)(?:NUM\. PEDIMENTO|PEDIMENTO:)[ \t]*([0-9][0-9 \t]*)', 1), '[ \t]', '', 'g'), '') AS declaration,
           nullif(regexp_extract(d.text, '(?i)ADUANA:?[ \t]*([0-9]+)', 1), '') AS customs_office,
           nullif(regexp_extract(d.text, '(?i)PATENTE:?[ \t]*([0-9]+)', 1), '') AS licence,
           try_strptime(nullif(regexp_extract(d.text, '(?i)ENTRADA:?[ \t]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), ''), '%d/%m/%Y')::DATE AS entry_date,
           try_strptime(nullif(regexp_extract(d.text, '(?i)PAGO:?[ \t]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), ''), '%d/%m/%Y')::DATE AS payment_date,
           TRY_CAST(replace(nullif(regexp_extract(d.text, '(?i)(?:IMPORTE PAGADO:|TOTAL EFECTIVO)[ \t]*\$?[ \t]*([0-9][0-9,]*(?:\.[0-9]+)?)', 1), ''), ',', '') AS DECIMAL(18,2)) AS amount,
           nullif(trim(regexp_extract(d.text, '(?i)PROVEEDOR:([^\n]*)', 1)), '') AS supplier,
           i.goods, d.error
    FROM declaration_docs d LEFT JOIN doc_items i ON i.path = d.path
),
first_doc AS (
    SELECT reference, payment_date, goods FROM documents WHERE reference IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reference ORDER BY file) = 1
),
filled AS (
    SELECT o.month, o.reference, o.declaration, o.operation, o.invoice_date, o.invoice_no, o.uuid, o.supplier, o.concept,
           coalesce(o.payment_date, f.payment_date) AS payment_date,
           coalesce(CASE WHEN trim(o.goods) <> '' THEN o.goods END, f.goods) AS goods,
           o.total
    FROM overlay o LEFT JOIN first_doc f ON f.reference = replace(upper(trim(o.reference)), '/', '')
),
w_payment_date AS (
    SELECT month, k, payment_date AS v FROM (SELECT *, upper(trim(declaration)) AS k FROM filled) x
    WHERE k IS NOT NULL AND k <> '' AND payment_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, k ORDER BY reference DESC NULLS FIRST, operation DESC NULLS FIRST,
        invoice_date DESC NULLS FIRST, invoice_no DESC NULLS FIRST, total DESC NULLS FIRST, payment_date DESC) = 1
),
w_goods AS (
    SELECT month, k, goods AS v FROM (SELECT *, upper(trim(declaration)) AS k FROM filled) x
    WHERE k IS NOT NULL AND k <> '' AND goods IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, k ORDER BY reference DESC NULLS FIRST, operation DESC NULLS FIRST,
        invoice_date DESC NULLS FIRST, invoice_no DESC NULLS FIRST, total DESC NULLS FIRST, goods DESC) = 1
),
propagated AS (
    SELECT f.month, f.reference, f.declaration, f.operation, f.invoice_date, f.invoice_no, f.uuid,
           f.supplier, f.concept, coalesce(wp.v, f.payment_date) AS payment_date,
           coalesce(wg.v, f.goods) AS goods, f.total
    FROM filled f
    LEFT JOIN w_payment_date wp ON wp.month = f.month AND wp.k = upper(trim(f.declaration))
    LEFT JOIN w_goods wg ON wg.month = f.month AND wg.k = upper(trim(f.declaration))
)
SELECT * FROM propagated
