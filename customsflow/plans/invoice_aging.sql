-- Ageing of every receivable as of 2027-01-01.
WITH aged AS (
    SELECT *, CASE WHEN days_overdue IS NULL THEN 'SIN FECHA' WHEN days_overdue >= 0 THEN 'VENCIDO' ELSE 'CORRIENTE' END AS status_,
           CASE WHEN days_overdue >= 0 THEN 'VENCIDA' WHEN days_overdue BETWEEN -6 AND -1 THEN 'POR VENCER' END AS alert,
           CAST(CASE WHEN days_overdue >= 0 THEN days_overdue WHEN days_overdue < 0 THEN 0 END AS INTEGER) AS shown_days
    FROM (SELECT *, CAST(DATE '2027-01-01' - due_date AS INTEGER) AS days_overdue
          FROM (SELECT * EXCLUDE (invoice_date), (CASE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) AS invoice_date,
                       (CASE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) + coalesce(credit_days, 0) AS due_date FROM receivables) a) b
)
SELECT invoice_no, client, upper(trim(status)) AS record_status, invoice_date, credit_days,
       CAST(due_date AS DATE) AS due_date, days_overdue, status_ AS status, alert, shown_days, balance
FROM aged
