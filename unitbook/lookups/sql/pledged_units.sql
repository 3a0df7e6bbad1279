SELECT stock_id, business_date AS stock_date,
       (remaining_units::DECIMAL(19,4) - free_units)::DECIMAL(19,4) AS pledged_units
FROM unit_stock
