WITH snapshots AS (
    SELECT o.account_id, s.stock_id, s.order_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE s.business_date <= DATE '2024-12-31' AND o.account_id IS NOT NULL
    QUALIFY s.stock_id = max(s.stock_id) OVER (PARTITION BY o.account_id)
), holdings AS (
    SELECT fund_id, investor_id, sum(remaining_units)::DECIMAL(28,4) AS units
    FROM snapshots JOIN accounts USING (account_id)
    WHERE remaining_units > 0 AND fund_id IS NOT NULL
    GROUP BY fund_id, investor_id
)
SELECT fund_id,
       row_number() OVER (PARTITION BY fund_id ORDER BY units DESC, investor_id)::INT
           AS holder_rank,
       investor_id, coalesce(investor_name, institution_name) AS client_name, units,
       units::DOUBLE / (sum(units) OVER (PARTITION BY fund_id))::DOUBLE AS fund_share
FROM holdings LEFT JOIN investors USING (investor_id)
QUALIFY holder_rank <= 10
