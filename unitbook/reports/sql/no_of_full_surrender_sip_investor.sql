WITH held AS (
    SELECT account_id,
           sum(CASE WHEN lower(rtrim(kind, ' ')) IN ('sell', 'div') THEN units ELSE 0 END)
           - sum(CASE WHEN lower(rtrim(kind, ' ')) = 'surr' THEN units ELSE 0 END) AS units
    FROM unit_orders WHERE business_date <= DATE '2024-12-31' GROUP BY account_id
)
SELECT count(DISTINCT account_id) AS no_of_full_surrender_sip_investor
FROM held JOIN accounts USING (account_id) JOIN investors USING (investor_id)
JOIN unit_orders o USING (account_id) JOIN unit_stock USING (order_id)
WHERE held.units = 0 AND plan_type_id = 1
  AND o.business_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
