-- Mean entry-to-crossing and billing days per month and branch, half to even.
WITH eg AS (
    SELECT replace(upper(trim(reference)), '/', '') AS ref_key, right(trim(declaration), 7) AS decl7, trim(goods) AS g
    FROM entry_goods WHERE goods IS NOT NULL AND trim(goods) <> ''
),
fine AS (
    SELECT ref_key, decl7, arg_max(g, upper(g) || chr(1) || g) AS value, count(DISTINCT g) AS variants
    FROM eg WHERE decl7 IS NOT NULL GROUP BY ref_key, decl7
),
coarse AS (
    SELECT ref_key, arg_max(g, upper(g) || chr(1) || g) AS value, count(DISTINCT g) AS variants
    FROM eg GROUP BY ref_key
),
paid AS (
    SELECT *, (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) AS pay_date FROM shipments
    WHERE (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) IS NOT NULL  
),
resolved AS (
    SELECT s.*,
           coalesce(CASE WHEN (upper(trim(s.branch)) = 'CORRESPONSALIAS' OR contains(upper(s.reference), 'LT') OR contains(upper(s.reference), 'MNS')) THEN coalesce(f.value, CASE WHEN trim(s.goods) <> '' THEN trim(s.goods) END, c.value)
                         ELSE coalesce(CASE WHEN trim(s.goods) <> '' THEN trim(s.goods) END, f.value, c.value) END, s.goods) AS goods_final,
           CASE WHEN (upper(trim(s.branch)) = 'CORRESPONSALIAS' OR contains(upper(s.reference), 'LT') OR contains(upper(s.reference), 'MNS')) THEN
                    CASE WHEN f.value IS NOT NULL THEN 'fine' WHEN CASE WHEN trim(s.goods) <> '' THEN trim(s.goods) END IS NOT NULL THEN 'own'
                         WHEN c.value IS NOT NULL THEN 'coarse' ELSE 'raw' END
                ELSE CASE WHEN CASE WHEN trim(s.goods) <> '' THEN trim(s.goods) END IS NOT NULL THEN 'own' WHEN f.value IS NOT NULL THEN 'fine'
                          WHEN c.value IS NOT NULL THEN 'coarse' ELSE 'raw' END END AS source
    FROM paid s
    LEFT JOIN fine f ON f.ref_key = replace(upper(trim(s.reference)), '/', '') AND f.decl7 = right(trim(s.declaration), 7)
    LEFT JOIN coarse c ON c.ref_key = replace(upper(trim(s.reference)), '/', '')
),
texts AS (SELECT DISTINCT goods_final AS goods_text FROM resolved),
catalog AS (
    SELECT upper(trim(description)) AS key,
           CASE WHEN bool_or(upper(trim(class)) = 'PRODUCTIVO') THEN 'PRODUCTIVO' ELSE 'NO PRODUCTIVO' END AS class,
           count(*) AS listed,
           bool_or(upper(trim(class)) = 'PRODUCTIVO') AND bool_or(upper(trim(class)) = 'NO PRODUCTIVO') AS in_both
    FROM goods_catalog
    WHERE description IS NOT NULL AND trim(description) <> ''
    GROUP BY 1
),
class_rule AS (
    SELECT t.goods_text, arg_min(r.label, r.priority) AS label, min(r.priority) AS prio
    FROM texts t JOIN goods_rules r ON r.ruleset = 'goods_class' AND (CASE r.match WHEN 'contains' THEN contains(upper(trim(t.goods_text)), upper(r.pattern)) WHEN 'prefix' THEN starts_with(upper(trim(t.goods_text)), upper(r.pattern)) WHEN 'suffix' THEN ends_with(upper(trim(t.goods_text)), upper(r.pattern)) WHEN 'equals' THEN upper(trim(t.goods_text)) = upper(r.pattern) WHEN 'like' THEN upper(trim(t.goods_text)) LIKE upper(r.pattern) END)
    GROUP BY t.goods_text
),
classified AS (
    SELECT t.goods_text,
           coalesce(cr.label, cat.class, 'SIN CLASIFICACION') AS goods_class,
           CASE WHEN cr.label IS NOT NULL THEN 'rule' WHEN cat.class IS NOT NULL THEN 'catalog' ELSE 'none' END AS source,
           cr.prio AS rule_priority
    FROM texts t
    LEFT JOIN class_rule cr ON cr.goods_text IS NOT DISTINCT FROM t.goods_text
    LEFT JOIN catalog cat ON cat.key = upper(trim(t.goods_text))
),
family_rule AS (
    SELECT t.goods_text, arg_min(r.label, r.priority) AS family, min(r.priority) AS prio
    FROM classified t JOIN goods_rules r ON r.ruleset = 'goods_family' AND (CASE r.match WHEN 'contains' THEN contains(upper(trim(t.goods_text)), upper(r.pattern)) WHEN 'prefix' THEN starts_with(upper(trim(t.goods_text)), upper(r.pattern)) WHEN 'suffix' THEN ends_with(upper(trim(t.goods_text)), upper(r.pattern)) WHEN 'equals' THEN upper(trim(t.goods_text)) = upper(r.pattern) WHEN 'like' THEN upper(trim(t.goods_text)) LIKE upper(r.pattern) END)
    WHERE t.goods_class <> 'NO PRODUCTIVO'
    GROUP BY t.goods_text
),
text_info AS (
    SELECT c.goods_text, c.goods_class, c.source, c.rule_priority, f.family, f.prio AS family_priority
    FROM classified c LEFT JOIN family_rule f ON f.goods_text IS NOT DISTINCT FROM c.goods_text
),
channel_of AS (
    SELECT k.branch, k.reference,
           coalesce(arg_min(r.label, r.priority) FILTER (WHERE (CASE r.match WHEN 'contains' THEN contains(upper(trim((CASE r.field WHEN 'branch' THEN k.branch WHEN 'reference' THEN k.reference END))), upper(r.pattern)) WHEN 'prefix' THEN starts_with(upper(trim((CASE r.field WHEN 'branch' THEN k.branch WHEN 'reference' THEN k.reference END))), upper(r.pattern)) WHEN 'suffix' THEN ends_with(upper(trim((CASE r.field WHEN 'branch' THEN k.branch WHEN 'reference' THEN k.reference END))), upper(r.pattern)) WHEN 'equals' THEN upper(trim((CASE r.field WHEN 'branch' THEN k.branch WHEN 'reference' THEN k.reference END))) = upper(r.pattern) WHEN 'like' THEN upper(trim((CASE r.field WHEN 'branch' THEN k.branch WHEN 'reference' THEN k.reference END))) LIKE upper(r.pattern) END)),
                    'CORRESPONSALIAS') AS channel
    FROM (SELECT DISTINCT branch, reference FROM shipments) k
    LEFT JOIN goods_rules r ON r.ruleset = 'channel'
    GROUP BY k.branch, k.reference
),
report AS (
    SELECT s.reference, s.declaration, s.branch, ch.channel, s.client, s.pay_date, s.goods_final,
           ti.goods_class, ti.family,
           CASE WHEN upper(trim(s.delay_reason)) = 'OTRO' THEN s.delay_detail ELSE s.delay_reason END AS delay_reason_full,
           (CAST((s.pay_date - (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor(((s.pay_date - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek(s.pay_date) = 6 THEN 1 ELSE 0 END) AS INTEGER)) AS entry_to_payment,
           (CASE WHEN (CAST((s.pay_date - (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor(((s.pay_date - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek(s.pay_date) = 6 THEN 1 ELSE 0 END) AS INTEGER)) IS NULL OR (CAST((s.pay_date - (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor(((s.pay_date - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek(s.pay_date) = 6 THEN 1 ELSE 0 END) AS INTEGER)) < 0 THEN 'S/D' WHEN (CAST((s.pay_date - (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor(((s.pay_date - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek(s.pay_date) = 6 THEN 1 ELSE 0 END) AS INTEGER)) <= 1 THEN '0-1' WHEN (CAST((s.pay_date - (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor(((s.pay_date - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek(s.pay_date) = 6 THEN 1 ELSE 0 END) AS INTEGER)) <= 3 THEN '2-3' WHEN (CAST((s.pay_date - (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor(((s.pay_date - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek(s.pay_date) = 6 THEN 1 ELSE 0 END) AS INTEGER)) <= 5 THEN '4-5' WHEN (CAST((s.pay_date - (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor(((s.pay_date - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek(s.pay_date) = 6 THEN 1 ELSE 0 END) AS INTEGER)) <= 10 THEN '6-10' WHEN (CAST((s.pay_date - (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor(((s.pay_date - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek(s.pay_date) = 6 THEN 1 ELSE 0 END) AS INTEGER)) <= 15 THEN '11-15' ELSE '16+' END) AS payment_band,
           CASE WHEN (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NULL OR (CASE WHEN regexp_full_match(split_part(trim(s.crossing_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.crossing_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.crossing_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.crossing_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NULL THEN NULL
                ELSE greatest((CAST(((CASE WHEN regexp_full_match(split_part(trim(s.crossing_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.crossing_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.crossing_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.crossing_date), ' ', 1), '%Y-%m-%d')::DATE END) - (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor((((CASE WHEN regexp_full_match(split_part(trim(s.crossing_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.crossing_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.crossing_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.crossing_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.crossing_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.crossing_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.crossing_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.crossing_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 6 THEN 1 ELSE 0 END) AS INTEGER)) - 1, 0) END AS entry_to_crossing,
           ((CASE WHEN regexp_full_match(split_part(trim(s.delivery_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.delivery_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.delivery_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.delivery_date), ' ', 1), '%Y-%m-%d')::DATE END) - (CASE WHEN regexp_full_match(split_part(trim(s.crossing_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.crossing_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.crossing_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.crossing_date), ' ', 1), '%Y-%m-%d')::DATE END)) AS crossing_to_delivery,
           CASE WHEN (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) IS NULL THEN 0 ELSE (CAST(((CASE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%Y-%m-%d')::DATE END) - (CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor((((CASE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.entry_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.entry_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 6 THEN 1 ELSE 0 END) AS INTEGER)) END AS entry_to_invoice,
           (CAST(((CASE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%Y-%m-%d')::DATE END) - (CASE WHEN regexp_full_match(split_part(trim(s.billing_receipt_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.billing_receipt_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.billing_receipt_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.billing_receipt_date), ' ', 1), '%Y-%m-%d')::DATE END)) + 1 - 2 * (floor((((CASE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0) - floor((((CASE WHEN regexp_full_match(split_part(trim(s.billing_receipt_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.billing_receipt_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.billing_receipt_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.billing_receipt_date), ' ', 1), '%Y-%m-%d')::DATE END) - DATE '1970-01-01') + 4) / 7.0)) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.billing_receipt_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.billing_receipt_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.billing_receipt_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.billing_receipt_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 0 THEN 1 ELSE 0 END) - (CASE WHEN dayofweek((CASE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%d/%m/%Y')::DATE WHEN regexp_full_match(split_part(trim(s.stamp_date), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(split_part(trim(s.stamp_date), ' ', 1), '%Y-%m-%d')::DATE END)) = 6 THEN 1 ELSE 0 END) AS INTEGER)) AS billing_days,
           s.declaration_code, s.entry_date, s.crossing_date, s.delivery_date
    FROM resolved s
    LEFT JOIN text_info ti ON ti.goods_text IS NOT DISTINCT FROM s.goods_final
    LEFT JOIN channel_of ch ON ch.branch IS NOT DISTINCT FROM s.branch AND ch.reference IS NOT DISTINCT FROM s.reference
),
kpi AS (
    SELECT *, strftime(pay_date, '%Y-%m') AS month, replace(upper(trim(reference)), '/', '') AS ref_key,
           coalesce(entry_to_crossing <= CASE WHEN channel IN ('AÉREO CAPITAL', 'AÉREO NORTE') THEN 3 ELSE 5 END, false) AS on_time
    FROM report
)
SELECT month, trim(branch) AS branch, CAST(round_even(avg(entry_to_crossing), 0) AS BIGINT) AS avg_entry_to_crossing,
       CAST(round_even(avg(billing_days), 0) AS BIGINT) AS avg_billing
FROM kpi WHERE branch IS NOT NULL AND trim(branch) <> '' GROUP BY 1, 2
