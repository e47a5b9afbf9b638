-- Shipment rows of the default client scope paid in 2025-2026.
SELECT reference, declaration, branch, client, business_unit, (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) AS pay_date
FROM shipments
WHERE coalesce((contains(upper(trim(client)), 'ORIONTEC') AND starts_with(upper(trim(business_unit)), 'GENERICOS'))
            OR (contains(upper(trim(client)), 'ORIONTEC') AND starts_with(upper(trim(business_unit)), 'CONSUMO')), false)
  AND (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
