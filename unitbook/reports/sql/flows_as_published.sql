WITH runs AS (
    SELECT run_date, max(business_date) AS period_end,
           timezone('UTC', run_date + TIME '15:45:00') AS run_at
    FROM (SELECT DATE '2025-04-01' + days::INT AS run_date FROM range(30) AS offsets(days))
    JOIN business_days ON business_date < run_date
    GROUP BY run_date
), states AS (
    SELECT * FROM order_changes
    UNION ALL BY NAME
    SELECT *, 'insert' AS change_type FROM unit_orders
), seen AS (
    SELECT * FROM runs, states, (VALUES (true), (false)) AS views(is_published)
    WHERE NOT is_published OR change_id IS NULL OR changed_at <= run_at
    QUALIFY row_number() OVER (
        PARTITION BY run_date, is_published, order_id ORDER BY change_id DESC NULLS LAST) = 1
), parts AS (
    SELECT run_date, order_id, is_published,
           if(lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h', amount, 0)
               AS sell,
           if(lower(rtrim(kind, ' ')) = 'surr', amount, 0) AS surrender
    FROM seen
    WHERE change_type <> 'delete' AND lower(rtrim(status, ' ')) = 'approved'
      AND business_date BETWEEN date_trunc('month', period_end) AND period_end
), orders AS (
    SELECT run_date, order_id,
           coalesce(sum(sell) FILTER (is_published), 0) AS sell_then,
           coalesce(sum(surrender) FILTER (is_published), 0) AS surrender_then,
           coalesce(sum(sell) FILTER (NOT is_published), 0) AS sell_now,
           coalesce(sum(surrender) FILTER (NOT is_published), 0) AS surrender_now
    FROM parts
    GROUP BY ALL
)
SELECT run_date, period_end,
       coalesce(sum(sell_then), 0)::DECIMAL(28,2) AS published_sell,
       coalesce(sum(surrender_then), 0)::DECIMAL(28,2) AS published_surrender,
       coalesce(sum(sell_now), 0)::DECIMAL(28,2) AS current_sell,
       coalesce(sum(surrender_now), 0)::DECIMAL(28,2) AS current_surrender,
       count(*) FILTER (sell_then <> sell_now OR surrender_then <> surrender_now) AS restated_orders
FROM runs LEFT JOIN orders USING (run_date)
GROUP BY run_date, period_end
