-- Class of every distinct resolved goods text.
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
resolved AS (
    SELECT s.*,
           coalesce(CASE WHEN (upper(trim(s.branch)) = 'CORRESPONSALIAS' OR contains(upper(s.reference), 'LT') OR contains(upper(s.reference), 'MNS')) THEN coalesce(f.value, CASE WHEN trim(s.goods) <> '' THEN trim(s.goods) END, c.value)
                         ELSE coalesce(CASE WHEN trim(s.goods) <> '' THEN trim(s.goods) END, f.value, c.value) END, s.goods) AS goods_final,
           CASE WHEN (upper(trim(s.branch)) = 'CORRESPONSALIAS' OR contains(upper(s.reference), 'LT') OR contains(upper(s.reference), 'MNS')) THEN
                    CASE WHEN f.value IS NOT NULL THEN 'fine' WHEN CASE WHEN trim(s.goods) <> '' THEN trim(s.goods) END IS NOT NULL THEN 'own'
                         WHEN c.value IS NOT NULL THEN 'coarse' ELSE 'raw' END
                ELSE CASE WHEN CASE WHEN trim(s.goods) <> '' THEN trim(s.goods) END IS NOT NULL THEN 'own' WHEN f.value IS NOT NULL THEN 'fine'
                          WHEN c.value IS NOT NULL THEN 'coarse' ELSE 'raw' END END AS source
    FROM shipments s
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
)
SELECT goods_text, goods_class, source, rule_priority FROM text_info
