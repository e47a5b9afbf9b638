-- Packaging parse of every shipment row.
WITH base AS (SELECT reference, packaging, CAST(CASE WHEN containers IS NULL OR containers = '' THEN 0 ELSE length(containers) - length(replace(containers, ',', '')) + 1 END AS INTEGER) AS container_count FROM shipments)
SELECT reference, packaging, container_count, CASE WHEN coalesce((contains(upper(trim(packaging)), 'BULT') AND NOT contains(upper(trim(packaging)), 'CONTENEDOR')), false) THEN trim(packaging) END AS loose_packages,
           CASE WHEN (NOT coalesce((contains(upper(trim(packaging)), 'BULT') AND NOT contains(upper(trim(packaging)), 'CONTENEDOR')), false) AND regexp_matches(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$')) THEN TRY_CAST(regexp_extract(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$', 1) AS INTEGER) END AS packaged_count,
           CASE WHEN (NOT coalesce((contains(upper(trim(packaging)), 'BULT') AND NOT contains(upper(trim(packaging)), 'CONTENEDOR')), false) AND regexp_matches(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$')) THEN nullif(trim(regexp_extract(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$', 2)), '') END AS container_type,
           CASE WHEN (NOT coalesce((contains(upper(trim(packaging)), 'BULT') AND NOT contains(upper(trim(packaging)), 'CONTENEDOR')), false) AND regexp_matches(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$')) AND ends_with(trim(packaging), ')') THEN trim(regexp_extract(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$', 3)) END AS pallets,
           (CASE WHEN (NOT coalesce((contains(upper(trim(packaging)), 'BULT') AND NOT contains(upper(trim(packaging)), 'CONTENEDOR')), false) AND regexp_matches(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$')) THEN TRY_CAST(regexp_extract(trim(packaging), '^([0-9]+) +[Cc][Oo][Nn][Tt][Ee][Nn][Ee][Dd][Oo][Rr](?:[Ee][Ss])? +([^()]+?)(?: +\(([^()]*)\))?$', 1) AS INTEGER) END) <> container_count AS count_mismatch FROM base
