-- Greatest non-blank entry goods per reference and declaration suffix, and per reference.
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
)
SELECT 'reference_declaration' AS grain, ref_key, decl7, value, variants FROM fine
UNION ALL
SELECT 'reference' AS grain, ref_key, NULL AS decl7, value, variants FROM coarse
