WITH normalised_orders AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(status, ' ')) AS status, lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders
)
SELECT coalesce(sum(units) FILTER (kind = 'sell'), 0)::DECIMAL(28,4) AS sold_units,
       coalesce(sum(units) FILTER (kind = 'div'), 0)::DECIMAL(28,4) AS dividend_units,
       coalesce(sum(units) FILTER (kind = 'surr'), 0)::DECIMAL(28,4) AS surrendered_units
FROM normalised_orders
