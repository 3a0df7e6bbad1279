SELECT order_id, business_date,
       (SELECT max(d.business_date) FROM business_days d WHERE d.business_date < o.business_date)
           AS previous_business_date
FROM unit_orders o
