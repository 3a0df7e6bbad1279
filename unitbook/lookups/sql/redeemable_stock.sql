SELECT * FROM unit_stock WHERE coalesce(free_units, 0) > 0
