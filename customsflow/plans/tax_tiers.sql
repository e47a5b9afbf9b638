-- Declarations and taxes per payment month, office and financing tier.
WITH rows_ AS (
    SELECT strftime((CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END), '%Y-%m') AS month, trim(customs_office) AS customs_office, (coalesce(duty, 0) + coalesce(surcharge, 0) + coalesce(processing_fee, 0) + coalesce(vat, 0) + coalesce(prevalidation, 0) + coalesce(prevalidation_vat, 0)) AS taxes
    FROM shipments WHERE (CASE WHEN upper(trim(branch)) = 'CORRESPONSALIAS' THEN partner_payment_date ELSE payment_date END) IS NOT NULL
),
agg AS (
    SELECT month, customs_office, (CASE WHEN taxes >= 1 AND taxes < 25000 THEN 'FINANCIADO' WHEN taxes >= 25000 THEN 'PECE' ELSE 'SIN CLASIFICAR' END) AS tier, count(*) AS declarations,
           CAST(sum(taxes) AS DECIMAL(28,2)) AS taxes
    FROM rows_ GROUP BY 1, 2, 3
)
SELECT month, customs_office, tier, declarations, taxes,
       CASE WHEN sum(taxes) OVER w = 0 THEN 0.0
            ELSE CAST(sum(CASE WHEN tier = 'PECE' THEN taxes ELSE 0 END) OVER w AS DOUBLE) / CAST(sum(taxes) OVER w AS DOUBLE) END AS pece_share
FROM agg WINDOW w AS (PARTITION BY month, customs_office)
