WITH last_changes AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
), versions AS (
    SELECT business_date, kind, amount, status, settlement, true AS is_original,
           order_id NOT IN (SELECT order_id FROM order_changes) AS is_current
    FROM unit_orders
    UNION ALL
    SELECT business_date, kind, amount, status, settlement, false, true
    FROM last_changes WHERE change_type <> 'delete'
), dealt AS (
    SELECT *, lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h' AS is_sale,
           lower(rtrim(kind, ' ')) = 'surr' AS is_surrender
    FROM versions
    WHERE lower(rtrim(status, ' ')) = 'approved' AND business_date IS NOT NULL
      AND (is_sale OR is_surrender)
), totals AS (
    SELECT date_trunc('month', business_date)::DATE AS month_start,
           coalesce(sum(amount) FILTER (is_current AND is_sale), 0) AS sold,
           coalesce(sum(amount) FILTER (is_current AND is_surrender), 0) AS surrendered,
           coalesce(sum(amount) FILTER (is_original AND is_sale), 0) AS first_sold,
           coalesce(sum(amount) FILTER (is_original AND is_surrender), 0) AS first_surrendered
    FROM dealt GROUP BY month_start
)
SELECT month_start, sold::DECIMAL(28,2) AS total_sell_amount,
       surrendered::DECIMAL(28,2) AS total_surrender_amount,
       (sold - first_sold)::DECIMAL(28,2) AS sell_revision,
       (surrendered - first_surrendered)::DECIMAL(28,2) AS surrender_revision
FROM totals
