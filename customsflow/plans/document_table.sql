-- Labelled fields of each decoded declaration document.
WITH doc_lines AS (
    SELECT path, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS n
    FROM declaration_docs WHERE text IS NOT NULL
),
doc_items AS (
    SELECT a.path, string_agg(trim(b.line), ' / ' ORDER BY a.n) AS goods
    FROM doc_lines a JOIN doc_lines b ON b.path = a.path AND b.n = a.n + 1
    WHERE regexp_matches(a.line, '^[0-9]+ [0-9]{8}([^0-9]|$)')
    GROUP BY a.path
),
documents AS (
    SELECT d.path AS file,
           CASE WHEN regexp_extract(regexp_extract(d.path, '[^/]*$'), '^([A-Za-z]+[0-9]+)', 1) <> ''
                THEN upper(regexp_extract(regexp_extract(d.path, '[^/]*$'), '^([A-Za-z]+[0-9]+)', 1))
                ELSE regexp_replace(regexp_extract(d.path, '[^/]*$'), '(?i)\.pdf$', '') END AS reference,
           nullif(regexp_replace(regexp_extract(d.text, '(?i)(?:NUM\. PEDIMENTO|PEDIMENTO:)[ \t]*([0-9][0-9 \t]*)', 1), '[ \t]', '', 'g'), '') AS declaration,
           nullif(regexp_extract(d.text, '(?i)ADUANA:?[ \t]*([0-9]+)', 1), '') AS customs_office,
           nullif(regexp_extract(d.text, '(?i)PATENTE:?[ \t]*([0-9]+)', 1), '') AS licence,
           try_strptime(nullif(regexp_extract(d.text, '(?i)ENTRADA:?[ \t]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), ''), '%d/%m/%Y')::DATE AS entry_date,
           try_strptime(nullif(regexp_extract(d.text, '(?i)PAGO:?[ \t]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), ''), '%d/%m/%Y')::DATE AS payment_date,
           TRY_CAST(replace(nullif(regexp_extract(d.text, '(?i)(?:IMPORTE PAGADO:|TOTAL EFECTIVO)[ \t]*\$?[ \t]*([0-9][0-9,]*(?:\.[0-9]+)?)', 1), ''), ',', '') AS DECIMAL(18,2)) AS amount,
           nullif(trim(regexp_extract(d.text, '(?i)PROVEEDOR:([^\n]*)', 1)), '') AS supplier,
           i.goods, d.error
    FROM declaration_docs d LEFT JOIN doc_items i ON i.path = d.path
)
SELECT * FROM documents
