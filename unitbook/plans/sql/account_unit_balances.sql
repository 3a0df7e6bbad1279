WITH nets AS (
    SELECT account_id,
           sum(CASE WHEN lower(rtrim(kind, ' ')) = 'sell' THEN units ELSE 0 END)
           - sum(CASE WHEN lower(rtrim(kind, ' ')) = 'surr' THEN units ELSE 0 END) AS net
    FROM unit_orders WHERE account_id IS NOT NULL GROUP BY account_id
), held AS (
    SELECT account_id,
           sum(CASE WHEN lower(rtrim(kind, ' ')) IN ('sell', 'div') THEN units ELSE 0 END)
           - sum(CASE WHEN lower(rtrim(kind, ' ')) = 'surr' THEN units ELSE 0 END) AS units
    FROM unit_orders WHERE business_date <= DATE '2024-12-31' GROUP BY account_id
)
SELECT account_id, net::DECIMAL(28,4) AS net_units, units::DECIMAL(28,4) AS units_held
FROM nets LEFT JOIN held USING (account_id)
