-- Resolved goods text of every shipment row.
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
)
SELECT reference, declaration, branch, goods, goods_final, source FROM resolved
