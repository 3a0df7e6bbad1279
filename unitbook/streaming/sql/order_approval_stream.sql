SELECT e.change_id, e.order_id, e.changed_at AS entered_at, min(a.changed_at) AS approved_at
FROM order_changes e
LEFT JOIN order_changes a
       ON a.order_id = e.order_id AND a.change_id > e.change_id
      AND a.change_type = 'update' AND lower(rtrim(a.status, ' ')) = 'approved'
      AND a.changed_at BETWEEN e.changed_at AND e.changed_at + INTERVAL 72 HOUR
WHERE e.change_type = 'insert' AND lower(rtrim(e.status, ' ')) = 'pending'
GROUP BY e.change_id, e.order_id, e.changed_at
