WITH booked AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) IN ('div', 'surr')
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), posted AS (
    SELECT *, (SELECT min(business_date) FROM unit_stock WHERE order_id = b.order_id) AS posted_on
    FROM booked b WHERE business_date IS NOT NULL
), delays AS (
    SELECT date_trunc('month', business_date)::DATE AS month_start, kind,
           CASE WHEN posted_on IS NOT NULL THEN
               (SELECT count(*) FROM business_days d
                WHERE d.business_date > p.business_date AND d.business_date <= posted_on)
           END AS delay
    FROM posted p
)
SELECT month_start, kind, count(*) AS order_count, count(*) - count(delay) AS unposted,
       avg(delay) AS mean_delay,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 95 + 99) // 100]::INT AS p95_delay,
       max(delay)::INT AS max_delay
FROM delays GROUP BY month_start, kind
