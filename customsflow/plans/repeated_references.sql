-- References found on more than one shipment row.
WITH s AS (SELECT *, replace(upper(trim(reference)), '/', '') AS ref_key FROM shipments),
d AS (SELECT ref_key, count(*) AS n FROM (SELECT DISTINCT * FROM s) x GROUP BY 1)
SELECT s.ref_key, count(*) AS rows,
       count(DISTINCT regexp_replace(declaration, '\s+', '', 'g')) AS declarations,
       sum(CASE WHEN starts_with(upper(trim(declaration_code)), 'R') THEN 1 ELSE 0 END) AS amended,
       count(*) - max(d.n) AS exact_repeats, count(DISTINCT reference) AS spellings
FROM s JOIN d ON d.ref_key IS NOT DISTINCT FROM s.ref_key
GROUP BY 1 HAVING count(*) >= 2
