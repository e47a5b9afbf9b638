-- Distinct partner references needing documents, by legal entity.
WITH wl_rows AS (
    SELECT client, replace(upper(trim(reference)), '/', '') AS ref FROM shipments
    WHERE upper(trim(branch)) = 'CORRESPONSALIAS' AND contains(upper(trim(reference)), 'LT')
),
entity_of AS (
    SELECT k.client,
           arg_min(r.label, r.priority) FILTER (WHERE (CASE r.match WHEN 'contains' THEN contains(upper(trim(k.client)), upper(r.pattern)) WHEN 'prefix' THEN starts_with(upper(trim(k.client)), upper(r.pattern)) WHEN 'suffix' THEN ends_with(upper(trim(k.client)), upper(r.pattern)) WHEN 'equals' THEN upper(trim(k.client)) = upper(r.pattern) WHEN 'like' THEN upper(trim(k.client)) LIKE upper(r.pattern) END)) AS entity
    FROM (SELECT DISTINCT client FROM wl_rows) k
    LEFT JOIN goods_rules r ON r.ruleset = 'entity' AND r.field = 'client'
    GROUP BY k.client
),
worklist AS (
    SELECT e.entity, list_sort(list(DISTINCT w.ref)) AS refs, count(DISTINCT w.ref) AS ref_count
    FROM wl_rows w JOIN entity_of e ON e.client IS NOT DISTINCT FROM w.client
    GROUP BY 1
)
SELECT entity, refs, ref_count FROM worklist
