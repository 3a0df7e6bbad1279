WITH nets AS (
    SELECT account_id,
           sum(CASE WHEN lower(rtrim(kind, ' ')) = 'sell' THEN units ELSE 0 END)
           - sum(CASE WHEN lower(rtrim(kind, ' ')) = 'surr' THEN units ELSE 0 END) AS net
    FROM unit_orders WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT account_id, net::DECIMAL(28,4) AS net_units FROM nets WHERE net < 0
