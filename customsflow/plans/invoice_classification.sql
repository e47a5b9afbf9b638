-- Class of every receivables row by the ordered invoice rules.
WITH inv AS (SELECT row_number() OVER () AS rid, * FROM receivables),
inv_rule AS (
    SELECT i.rid, arg_min(r.label, r.priority) AS label, min(r.priority) AS prio
    FROM inv i JOIN goods_rules r ON r.ruleset = 'invoice_class' AND (CASE r.match WHEN 'contains' THEN contains(upper(trim((CASE r.field WHEN 'operation' THEN i.operation WHEN 'goods' THEN i.goods END))), upper(r.pattern)) WHEN 'prefix' THEN starts_with(upper(trim((CASE r.field WHEN 'operation' THEN i.operation WHEN 'goods' THEN i.goods END))), upper(r.pattern)) WHEN 'suffix' THEN ends_with(upper(trim((CASE r.field WHEN 'operation' THEN i.operation WHEN 'goods' THEN i.goods END))), upper(r.pattern)) WHEN 'equals' THEN upper(trim((CASE r.field WHEN 'operation' THEN i.operation WHEN 'goods' THEN i.goods END))) = upper(r.pattern) WHEN 'like' THEN upper(trim((CASE r.field WHEN 'operation' THEN i.operation WHEN 'goods' THEN i.goods END))) LIKE upper(r.pattern) END)
    GROUP BY i.rid
),
classed AS (
    SELECT i.*, coalesce(x.label, 'SIN UBICACIÓN') AS class, x.prio AS rule_priority
    FROM inv i LEFT JOIN inv_rule x ON x.rid = i.rid
)
SELECT invoice_no, reference, client, operation, goods, class, rule_priority FROM classed
