-- Typed shipment rows with validity and first failing check.
WITH t AS (
    SELECT replace(upper(trim(reference)), '/', '') AS ref_key, right(regexp_replace(declaration, '\s+', '', 'g'), 7) AS decl7, branch, client,
           (CASE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(entry_date), ' ', 1), '%Y-%m-%d')::DATE END) AS entry, (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) AS pay_date, (CASE WHEN regexp_full_match(split_part(trim(crossing_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(crossing_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(crossing_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(crossing_date), ' ', 1), '%Y-%m-%d')::DATE END) AS crossing,
           (CASE WHEN regexp_full_match(split_part(trim(delivery_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(delivery_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(delivery_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(delivery_date), ' ', 1), '%Y-%m-%d')::DATE END) AS delivery, (CASE WHEN regexp_full_match(split_part(trim(stamp_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(stamp_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(stamp_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(stamp_date), ' ', 1), '%Y-%m-%d')::DATE END) AS stamp, loaded_at
    FROM shipments
),
r AS (
    SELECT *, CASE WHEN coalesce(ref_key, '') = '' THEN 'no_reference' WHEN entry IS NULL THEN 'no_entry'
                   WHEN pay_date IS NULL THEN 'no_payment'
                   WHEN NOT coalesce(regexp_full_match(decl7, '[0-9]{7}'), false) THEN 'bad_declaration' END AS reason
    FROM t
)
SELECT ref_key, decl7, branch, client, entry, pay_date, crossing, delivery, stamp, reason IS NULL AS valid, reason, loaded_at FROM r
