SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, change_type,
       count(*) AS change_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM (SELECT DISTINCT * FROM order_changes)
GROUP BY hour_start, change_type
