WITH snapshots AS (
    SELECT o.account_id, s.stock_id, s.order_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE s.business_date <= DATE '2024-12-31' AND o.account_id IS NOT NULL
    QUALIFY s.stock_id = max(s.stock_id) OVER (PARTITION BY o.account_id)
), held AS (
    SELECT investor_id, plan_type_id, occupation,
           2025 - year(birth_date) - (dayofyear(birth_date) > 1)::INT AS age,
           CASE WHEN gender[1] IN ('m', 'M') THEN 'M'
                WHEN gender[1] IN ('f', 'F') THEN 'F' END AS gender
    FROM snapshots JOIN accounts USING (account_id) JOIN investors USING (investor_id)
    LEFT JOIN occupations USING (occupation_id)
    WHERE remaining_units > 0 AND lower(rtrim(status, ' ')) = 'approved'
      AND registered_on <= DATE '2024-12-31'
)
SELECT (floor(age / 10) * 10)::INT AS age_band, gender, occupation,
       count(DISTINCT investor_id) AS holders, count(*) AS holder_accounts,
       count(*) FILTER (plan_type_id = 1) AS sip_accounts,
       count(DISTINCT investor_id) / (SELECT count(DISTINCT investor_id) FROM held) AS holder_share
FROM held GROUP BY age_band, gender, occupation
