-- Outcome counts per text date column and parsed dates before entry.
WITH cells AS (
    SELECT 'entry_date' AS column_name,
       CASE WHEN entry_date IS NULL THEN 'null' WHEN trim(entry_date) = '' THEN 'blank' WHEN (CASE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NOT NULL THEN 'parsed' ELSE 'invalid' END AS outcome,
       0 AS b FROM shipments
    UNION ALL SELECT 'declaration_payment_date' AS column_name,
       CASE WHEN declaration_payment_date IS NULL THEN 'null' WHEN trim(declaration_payment_date) = '' THEN 'blank' WHEN (CASE WHEN regexp_full_match(split_part(trim(declaration_payment_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(declaration_payment_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(declaration_payment_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(declaration_payment_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NOT NULL THEN 'parsed' ELSE 'invalid' END AS outcome,
       CASE WHEN (CASE WHEN regexp_full_match(split_part(trim(declaration_payment_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(declaration_payment_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(declaration_payment_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(declaration_payment_date), ' ', 1), '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%Y-%m-%d')::DATE END) THEN 1 ELSE 0 END AS b FROM shipments
    UNION ALL SELECT 'crossing_date' AS column_name,
       CASE WHEN crossing_date IS NULL THEN 'null' WHEN trim(crossing_date) = '' THEN 'blank' WHEN (CASE WHEN regexp_full_match(split_part(trim(crossing_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(crossing_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(crossing_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(crossing_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NOT NULL THEN 'parsed' ELSE 'invalid' END AS outcome,
       CASE WHEN (CASE WHEN regexp_full_match(split_part(trim(crossing_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(crossing_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(crossing_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(crossing_date), ' ', 1), '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%Y-%m-%d')::DATE END) THEN 1 ELSE 0 END AS b FROM shipments
    UNION ALL SELECT 'delivery_date' AS column_name,
       CASE WHEN delivery_date IS NULL THEN 'null' WHEN trim(delivery_date) = '' THEN 'blank' WHEN (CASE WHEN regexp_full_match(split_part(trim(delivery_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(delivery_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(delivery_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(delivery_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NOT NULL THEN 'parsed' ELSE 'invalid' END AS outcome,
       CASE WHEN (CASE WHEN regexp_full_match(split_part(trim(delivery_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(delivery_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(delivery_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(delivery_date), ' ', 1), '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%Y-%m-%d')::DATE END) THEN 1 ELSE 0 END AS b FROM shipments
    UNION ALL SELECT 'billing_receipt_date' AS column_name,
       CASE WHEN billing_receipt_date IS NULL THEN 'null' WHEN trim(billing_receipt_date) = '' THEN 'blank' WHEN (CASE WHEN regexp_full_match(split_part(trim(billing_receipt_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(billing_receipt_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(billing_receipt_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(billing_receipt_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NOT NULL THEN 'parsed' ELSE 'invalid' END AS outcome,
       CASE WHEN (CASE WHEN regexp_full_match(split_part(trim(billing_receipt_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(billing_receipt_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(billing_receipt_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(billing_receipt_date), ' ', 1), '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%Y-%m-%d')::DATE END) THEN 1 ELSE 0 END AS b FROM shipments
    UNION ALL SELECT 'stamp_date' AS column_name,
       CASE WHEN stamp_date IS NULL THEN 'null' WHEN trim(stamp_date) = '' THEN 'blank' WHEN (CASE WHEN regexp_full_match(split_part(trim(stamp_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(stamp_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(stamp_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(stamp_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NOT NULL THEN 'parsed' ELSE 'invalid' END AS outcome,
       CASE WHEN (CASE WHEN regexp_full_match(split_part(trim(stamp_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(stamp_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(stamp_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(stamp_date), ' ', 1), '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%Y-%m-%d')::DATE END) THEN 1 ELSE 0 END AS b FROM shipments
    UNION ALL SELECT 'invoice_date' AS column_name,
       CASE WHEN invoice_date IS NULL THEN 'null' WHEN trim(invoice_date) = '' THEN 'blank' WHEN (CASE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NOT NULL THEN 'parsed' ELSE 'invalid' END AS outcome,
       CASE WHEN (CASE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%Y-%m-%d')::DATE END) THEN 1 ELSE 0 END AS b FROM shipments
)
SELECT column_name, outcome, count(*) AS "values", CAST(sum(b) AS BIGINT) AS before_entry FROM cells GROUP BY 1, 2
