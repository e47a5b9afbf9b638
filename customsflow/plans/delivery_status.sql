-- Delivery completeness and payment day relative to 2027-01-01 per shipment row.
SELECT reference, branch, delivery_date, invoice_date,
       CAST(CASE WHEN delivery_date IS NULL OR trim(delivery_date) = '' THEN 0
            WHEN (CASE WHEN regexp_full_match(split_part(trim(substr(delivery_date, 1, 10)), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(substr(delivery_date, 1, 10)), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(substr(delivery_date, 1, 10)), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(substr(delivery_date, 1, 10)), ' ', 1), '%Y-%m-%d')::DATE END) IS NULL AND invoice_date IS NOT NULL THEN 0
            WHEN invoice_date IS NOT NULL THEN 1 ELSE 2 END AS INTEGER) AS completeness,
       CASE WHEN (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) IS NULL THEN NULL WHEN (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) < DATE '2027-01-01' THEN 'ANTERIOR'
            WHEN (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) = DATE '2027-01-01' THEN 'HOY' ELSE 'POSTERIOR' END AS relative_day
FROM shipments
