-- Invoiced receivables per client and class with ageing and running balance.
WITH inv AS (SELECT row_number() OVER () AS rid, * FROM (SELECT * FROM receivables WHERE upper(trim(status)) = 'FACTURADA')),
inv_rule AS (
    SELECT i.rid, arg_min(r.label, r.priority) AS label, min(r.priority) AS prio
    FROM inv i JOIN goods_rules r ON r.ruleset = 'invoice_class' AND (CASE r.match WHEN 'contains' THEN contains(upper(trim((CASE r.field WHEN 'operation' THEN i.operation WHEN 'goods' THEN i.goods END))), upper(r.pattern)) WHEN 'prefix' THEN starts_with(upper(trim((CASE r.field WHEN 'operation' THEN i.operation WHEN 'goods' THEN i.goods END))), upper(r.pattern)) WHEN 'suffix' THEN ends_with(upper(trim((CASE r.field WHEN 'operation' THEN i.operation WHEN 'goods' THEN i.goods END))), upper(r.pattern)) WHEN 'equals' THEN upper(trim((CASE r.field WHEN 'operation' THEN i.operation WHEN 'goods' THEN i.goods END))) = upper(r.pattern) WHEN 'like' THEN upper(trim((CASE r.field WHEN 'operation' THEN i.operation WHEN 'goods' THEN i.goods END))) LIKE upper(r.pattern) END)
    GROUP BY i.rid
),
classed AS (
    SELECT i.*, coalesce(x.label, 'SIN UBICACIÓN') AS class, x.prio AS rule_priority
    FROM inv i LEFT JOIN inv_rule x ON x.rid = i.rid
),
aged AS (
    SELECT *, CASE WHEN days_overdue IS NULL THEN 'SIN FECHA' WHEN days_overdue >= 0 THEN 'VENCIDO' ELSE 'CORRIENTE' END AS status_,
           CASE WHEN days_overdue >= 0 THEN 'VENCIDA' WHEN days_overdue BETWEEN -6 AND -1 THEN 'POR VENCER' END AS alert,
           CAST(CASE WHEN days_overdue >= 0 THEN days_overdue WHEN days_overdue < 0 THEN 0 END AS INTEGER) AS shown_days
    FROM (SELECT *, CAST(DATE '2027-01-01' - due_date AS INTEGER) AS days_overdue
          FROM (SELECT * EXCLUDE (invoice_date), (CASE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) AS invoice_date,
                       (CASE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(invoice_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(invoice_date), ' ', 1), '%Y-%m-%d')::DATE END) + coalesce(credit_days, 0) AS due_date FROM classed) a) b
),
statement AS (
    SELECT client, class, invoice_no, reference, invoice_date, credit_days, CAST(due_date AS DATE) AS due_date,
           days_overdue, status_ AS status, alert, shown_days, balance,
           CASE WHEN balance IS NOT NULL THEN CAST(sum(balance) OVER (
               PARTITION BY client, class ORDER BY invoice_date, invoice_no, balance, reference, credit_days
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) END AS running_balance
    FROM aged
)
SELECT * FROM statement
