SELECT stock_id, coalesce(remaining_units, 0) AS remaining_units,
       coalesce(free_units, 0) AS free_units
FROM unit_stock
