WITH snapshots AS (
    SELECT o.account_id, s.stock_id, s.order_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE s.business_date <= DATE '2024-12-31' AND o.account_id IS NOT NULL
    QUALIFY s.stock_id = max(s.stock_id) OVER (PARTITION BY o.account_id)
), holdings AS (
    SELECT fund_id, investor_id, sum(remaining_units) AS units
    FROM snapshots JOIN accounts USING (account_id)
    WHERE remaining_units > 0 AND fund_id IS NOT NULL
    GROUP BY fund_id, investor_id
), ranked AS (
    SELECT *, row_number() OVER largest_first AS place, sum(units) OVER largest_first AS so_far,
           sum(units) OVER (PARTITION BY fund_id) AS total
    FROM holdings
    WINDOW largest_first AS (PARTITION BY fund_id ORDER BY units DESC, investor_id)
), differences AS (
    SELECT fund_id, sum(abs(a.units - b.units)) AS spread
    FROM holdings a JOIN holdings b USING (fund_id) GROUP BY fund_id
)
SELECT fund_id, count(*) AS holders, median(units::DOUBLE) AS median_units,
       min(place) FILTER (2 * so_far >= total) AS holders_for_half,
       spread::DOUBLE / (2 * count(*) * total::DOUBLE) AS gini
FROM ranked JOIN differences USING (fund_id)
GROUP BY fund_id, spread, total
