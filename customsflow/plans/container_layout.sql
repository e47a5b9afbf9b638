-- Containerised import and export layout rows with parsed packaging.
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
paid AS (SELECT *, (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) AS pay_date FROM shipments WHERE (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) IS NOT NULL),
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
channel_of AS (
    SELECT k.branch, k.reference,
           coalesce(arg_min(r.label, r.priority) FILTER (WHERE (CASE r.match WHEN 'contains' THEN contains(upper(trim((CASE r.field WHEN 'branch' THEN k.branch WHEN 'reference' THEN k.reference END))), upper(r.pattern)) WHEN 'prefix' THEN starts_with(upper(trim((CASE r.field WHEN 'branch' THEN k.branch WHEN 'reference' THEN k.reference END))), upper(r.pattern)) WHEN 'suffix' THEN ends_with(upper(trim((CASE r.field WHEN 'branch' THEN k.branch WHEN 'reference' THEN k.reference END))), upper(r.pattern)) WHEN 'equals' THEN upper(trim((CASE r.field WHEN 'branch' THEN k.branch WHEN 'reference' THEN k.reference END))) = upper(r.pattern) WHEN 'like' THEN upper(trim((CASE r.field WHEN 'branch' THEN k.branch WHEN 'reference' THEN k.reference END))) LIKE upper(r.pattern) END)),
                    'CORRESPONSALIAS') AS channel
    FROM (SELECT DISTINCT branch, reference FROM shipments) k
    LEFT JOIN goods_rules r ON r.ruleset = 'channel'
    GROUP BY k.branch, k.reference
),
layout AS (
    SELECT strftime(s.pay_date, '%Y-%m') AS month, s.reference, ch.channel, s.client,
           CASE WHEN s.declaration_code IS NOT NULL AND NOT starts_with(s.declaration_code, 'R') THEN s.declaration END AS original_declaration,
           CASE WHEN starts_with(s.declaration_code, 'R') THEN s.declaration END AS amended_declaration,
           s.operation, s.declaration_code, s.customs_office,
           CAST(CASE WHEN s.containers IS NULL OR s.containers = '' THEN 0
                ELSE length(s.containers) - length(replace(s.containers, ',', '')) + 1 END AS INTEGER) AS container_count,
           s.goods_final,
           CASE WHEN s.rented_unit IS NULL OR s.rented_unit = '' THEN s.express_unit ELSE s.rented_unit END AS unit,
           CASE WHEN s.rented_plate IS NULL OR s.rented_plate = '' THEN s.express_plate ELSE s.rented_plate END AS plate,
           CAST((coalesce(s.duty, 0) + coalesce(s.surcharge, 0) + coalesce(s.processing_fee, 0) + coalesce(s.vat, 0) + coalesce(s.prevalidation, 0) + coalesce(s.prevalidation_vat, 0)) AS DECIMAL(18,2)) AS taxes,
           (CASE WHEN (coalesce(s.duty, 0) + coalesce(s.surcharge, 0) + coalesce(s.processing_fee, 0) + coalesce(s.vat, 0) + coalesce(s.prevalidation, 0) + coalesce(s.prevalidation_vat, 0)) >= 1 AND (coalesce(s.duty, 0) + coalesce(s.surcharge, 0) + coalesce(s.processing_fee, 0) + coalesce(s.vat, 0) + coalesce(s.prevalidation, 0) + coalesce(s.prevalidation_vat, 0)) < 25000 THEN 'FINANCIADO' WHEN (coalesce(s.duty, 0) + coalesce(s.surcharge, 0) + coalesce(s.processing_fee, 0) + coalesce(s.vat, 0) + coalesce(s.prevalidation, 0) + coalesce(s.prevalidation_vat, 0)) >= 25000 THEN 'PECE' ELSE 'SIN CLASIFICAR' END) AS tier,
           CASE WHEN upper(trim(s.delay_reason)) = 'OTRO' THEN s.delay_detail ELSE s.delay_reason END AS delay_reason_full,
           s.packaging
    FROM resolved s
    LEFT JOIN channel_of ch ON ch.branch IS NOT DISTINCT FROM s.branch AND ch.reference IS NOT DISTINCT FROM s.reference
),
typed AS (
    SELECT *, CASE WHEN contains(upper(operation), 'IMPORT') THEN 'IMPORT'
                   WHEN contains(upper(operation), 'EXPORT') THEN 'EXPORT' END AS kind
    FROM layout WHERE container_count > 0
),
parsed AS (SELECT *, CASE WHEN coalesce((contains(upper(trim(packaging)), 'BULT') AND NOT contains(upper(trim(packaging)), 'CONTENEDOR')), false) THEN trim(packaging) END AS loose_packages,
           CASE WHEN (NOT coalesce((contains(upper(trim(packaging)), 'BULT') AND NOT contains(upper(trim(packaging)), 'CONTENEDOR')), false) AND regexp_matches(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$')) THEN TRY_CAST(regexp_extract(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$', 1) AS INTEGER) END AS packaged_count,
           CASE WHEN (NOT coalesce((contains(upper(trim(packaging)), 'BULT') AND NOT contains(upper(trim(packaging)), 'CONTENEDOR')), false) AND regexp_matches(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$')) THEN nullif(trim(regexp_extract(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$', 2)), '') END AS container_type,
           CASE WHEN (NOT coalesce((contains(upper(trim(packaging)), 'BULT') AND NOT contains(upper(trim(packaging)), 'CONTENEDOR')), false) AND regexp_matches(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$')) AND ends_with(trim(packaging), ')') THEN trim(regexp_extract(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$', 3)) END AS pallets,
           (CASE WHEN (NOT coalesce((contains(upper(trim(packaging)), 'BULT') AND NOT contains(upper(trim(packaging)), 'CONTENEDOR')), false) AND regexp_matches(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$')) THEN TRY_CAST(regexp_extract(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$', 1) AS INTEGER) END) <> container_count AS count_mismatch FROM typed WHERE kind IS NOT NULL)
SELECT month, kind, reference, original_declaration, amended_declaration, container_count, container_type, pallets,
       loose_packages, packaged_count, count_mismatch
FROM parsed
