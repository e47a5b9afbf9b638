-- One catalog row per description key; productive wins.
WITH catalog AS (
    SELECT upper(trim(description)) AS key,
           CASE WHEN bool_or(upper(trim(class)) = 'PRODUCTIVO') THEN 'PRODUCTIVO' ELSE 'NO PRODUCTIVO' END AS class,
           count(*) AS listed,
           bool_or(upper(trim(class)) = 'PRODUCTIVO') AND bool_or(upper(trim(class)) = 'NO PRODUCTIVO') AS in_both
    FROM goods_catalog
    WHERE description IS NOT NULL AND trim(description) <> ''
    GROUP BY 1
)
SELECT key, class, listed, in_both FROM catalog
