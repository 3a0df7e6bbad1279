WITH dealt AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) = 'surr'
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), monthly AS (
    SELECT account_id, date_trunc('month', business_date)::DATE AS month_start,
           coalesce(sum(amount) FILTER (kind = 'sell'), 0) AS sold,
           coalesce(sum(amount) FILTER (kind = 'surr'), 0) AS surrendered,
           max(business_date) AS last_date
    FROM dealt WHERE account_id IS NOT NULL AND business_date IS NOT NULL GROUP BY ALL
), digits AS (
    SELECT *, sold - surrendered AS net,
           reverse(split_part(abs(net)::VARCHAR, '.', 1)) AS backwards,
           split_part(net::VARCHAR, '.', 2) AS fraction
    FROM monthly
)
SELECT account_id, month_start, floor(sold + 0.5)::BIGINT AS sell_rounded,
       floor(surrendered + 0.5)::BIGINT AS surrender_rounded,
       floor(net + 0.5)::BIGINT AS net_rounded,
       CASE WHEN net < 0 THEN '-' ELSE '' END
       || reverse(backwards[:3] || regexp_replace(backwards[4:], '(\d\d?)', ',\1', 'g'))
       || rtrim('.' || rtrim(fraction, '0'), '.') AS net_text,
       strftime(last_date, '%d-%m-%Y') AS last_date_text
FROM digits
