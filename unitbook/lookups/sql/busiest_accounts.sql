SELECT row_number() OVER (ORDER BY count(*) DESC, account_id) AS serial_no, account_id,
       count(*) AS order_count
FROM unit_orders WHERE account_id IS NOT NULL GROUP BY account_id
